"""Compare the graph algorithms with a breadth-first search reference on pathological graphs."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from countersign.operators import graphs
from tests.support import physical_plan, rows_of


def tangle() -> set[tuple[int, int]]:
    """Return edges for sparse and dense random graphs, a hub, and a chain of two-node cycles."""
    rng = random.Random(3)
    sparse = {(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(100)}
    dense = {(rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(150)}
    hub = {(200, n) for n in range(201, 260)} | {(n, 200) for n in range(255, 270)}
    cycle_chain = {
        *pairwise(range(300, 312)),
        *((n + 1, n) for n in range(300, 312, 2)),
    }
    return {(src, dst) for src, dst in sparse | dense | hub | cycle_chain if src != dst}


def long_ways() -> set[tuple[int, int]]:
    """Return edges for a chain leading into a cycle, both far longer than the iteration limits."""
    return {*pairwise(range(300)), (299, 150)}


parametrize_graphs = pytest.mark.parametrize(
    "edges", [tangle(), long_ways()], ids=["tangle", "long_ways"]
)


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record the DataFrames that a graph algorithm materializes."""
    materialized_dfs = []
    original_materialize = graphs.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    return materialized_dfs


def create_edges_df(spark, edges):
    return spark.createDataFrame(sorted(edges), "src bigint, dst bigint")


def reference_distances(edges) -> dict[tuple[int, int], int]:
    children = defaultdict(set)
    for src, dst in edges:
        children[src].add(dst)
    distances = {}
    for start in list(children):
        visited, frontier, hops = {start}, {start}, 0
        while frontier:
            hops += 1
            frontier = {
                child for node in frontier for child in children[node]
            } - visited
            visited |= frontier
            distances.update({(start, node): hops for node in frontier})
    return distances


def reference_strong_components(edges) -> list[tuple[int, int, int]]:
    distances = reference_distances(edges)
    components = defaultdict(set)
    for src, dst in distances:
        if (dst, src) in distances:
            components[src] |= {src, dst}
    return sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


@parametrize_graphs
def test_reachable_pairs_have_shortest_path_distances(spark, edges, passes):
    expected = sorted(
        (*pair, hops) for pair, hops in reference_distances(edges).items()
    )
    assert (
        rows_of(graphs.find_reachable_pairs(create_edges_df(spark, edges))) == expected
    )
    assert len(passes) <= 12


@parametrize_graphs
def test_connected_components_ignore_edge_direction(spark, edges, passes):
    expected = reference_strong_components(edges | {(dst, src) for src, dst in edges})
    assert (
        rows_of(graphs.connected_components(create_edges_df(spark, edges))) == expected
    )
    assert len(passes) <= 20


@parametrize_graphs
def test_cycle_groups_exclude_nodes_outside_cycles(spark, edges, passes):
    assert rows_of(
        graphs.cycle_groups(create_edges_df(spark, edges))
    ) == reference_strong_components(edges)
    assert len(passes) <= 60


@pytest.mark.parametrize("walk", [graphs.cycle_groups, graphs.connected_components])
def test_grouping_does_not_broadcast_small_intermediate_tables(
    spark, monkeypatch, walk
):
    original_materialize = graphs.materialize
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    groups = walk(create_edges_df(spark, {(1, 2), (2, 3), (3, 1)}))
    assert rows_of(groups) == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    assert not any("Broadcast" in plan for plan in [*plans, physical_plan(groups)])


def test_find_chain_ends_returns_terminal_node_or_null_for_cycles(spark, passes):
    acyclic = {**dict(pairwise(range(130))), 129: None, 500: None}
    cyclic = {1000: 1000, 1001: 1000, 2000: 2001, 2001: 2002, 2002: 2000, 2003: 2001}
    nodes = spark.createDataFrame(
        list((acyclic | cyclic).items()), "node bigint, next bigint"
    )
    assert rows_of(graphs.find_chain_ends(nodes)) == [
        *((node, 129, 129 - node) for node in range(130)),
        (500, 500, 0),
        *((node, None, None) for node in cyclic),
    ]
    assert len(passes) <= 10
