"""Iterative graph algorithms with no depth limit.

Each iteration runs a few joins and aggregations and materializes the result to scratch, so the
lineage stays short and losing an executor recomputes at most one iteration. The algorithms use
shortcut edges, so a chain of length n takes roughly log(n) iterations. Adjacency lists are never
collected.

Some algorithms run randomized trials (the ``draw`` column), which rank nodes by a seeded hash and
pick the minimum. The seeds affect only the speed of convergence, never the result.

Edges must be distinct rows of non-null 64-bit ``src`` and ``dst``, with no self-loops.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    when,
    xxhash64,
)

from countersign.operators.changes import union_all
from countersign.operators.joins import join_summary
from countersign.sources.scratch import materialize

# Maximum join size of a doubling iteration, relative to the single-hop iterations it replaces.
_DOUBLING_COST_FACTOR = 4
# Trimming is only an optimization: deeper sources and sinks are removed by a later trial.
_TRIM_PASSES = 4
# Batched trials share iterations, which outweighs the cost of their extra rows.
_FIRST_DRAWS, _MOST_DRAWS = 4, 32
_PASSES_BEFORE_SHORTCUTS = 6


def find_reachable_pairs(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as ``src``, ``dst`` and minimum ``hops``, without self-pairs.

    Each iteration extends the frontier by all known shortest paths, which doubles the distance,
    or by single edges when doubling would produce too many duplicate pairs.
    """
    paths = frontier = single_hops = materialize(edges.withColumn("hops", lit(1)))
    distance = 1
    while True:
        use_doubling = distance > 1 and _should_double(frontier, paths, distance)
        extensions = paths if use_doubling else single_hops
        candidates = (
            frontier.join(
                extensions.selectExpr("src AS dst", "dst AS further", "hops AS more"),
                "dst",
            )
            .filter(col("src") != col("further"))
            .groupBy("src", col("further").alias("dst"))
            .agg(F.min(col("hops") + col("more")).alias("hops"))
        )
        new_paths = materialize(candidates.join(paths, ["src", "dst"], "anti"))
        paths = paths.unionByName(new_paths)
        distance += distance if use_doubling else 1
        frontier = new_paths.filter(col("hops") == distance)
        if frontier.isEmpty():
            return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``node``, ``group_id`` and ``group_size``.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each iteration relabels every
    node with the minimum-hash node in its neighborhood, shrinking the graph by a constant factor
    until no edges remain.
    """
    undirected_edges = materialize(edges.union(_reversed(edges)).distinct())
    label_mappings = []
    for seed in count():
        label_mappings.append(
            materialize(_min_hash_within_two_hops(undirected_edges, seed))
        )
        undirected_edges = materialize(
            _contract_edges(undirected_edges, label_mappings[-1])
        )
        if undirected_edges.isEmpty():
            break
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = _merge_join(mapping, final_labels, ["label"], "left").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return _assign_component_ids(materialize(labels))


def cycle_groups(edges: DataFrame) -> DataFrame:
    """Return multi-node strongly connected components as ``node``, ``group_id``, ``group_size``.

    In every trial, the nodes of a component share the same minimum-hash upstream and downstream
    nodes. If those two are the same node, the component is complete. Edges between nodes with
    different labels cannot be on a cycle and are dropped. More trials are batched together as the
    graph shrinks.
    """
    remaining_edges = _trim_sources_and_sinks(edges)
    edge_count = remaining_edges.count()
    row_budget = _FIRST_DRAWS * edge_count
    components = [remaining_edges.limit(0).selectExpr("src AS node", "src AS label")]
    seeds = range(0)
    while edge_count:
        seeds = range(
            seeds.stop, seeds.stop + min(row_budget // edge_count, _MOST_DRAWS)
        )
        upstream = col("upstream")
        downstream = col("downstream")
        # A hash collision between different trial results only keeps an edge for one more round.
        node_labels = materialize(
            _min_hash_up_and_downstream(remaining_edges, seeds)
            .groupBy("node")
            .agg(
                F.min(when(upstream == downstream, upstream)).alias("member"),
                bit_xor(xxhash64("draw", upstream, downstream)).alias("label"),
            )
        )
        components.append(node_labels.selectExpr("node", "member AS label").dropna())
        unresolved_edges = _with_labels(
            remaining_edges, node_labels.filter(col("member").isNull())
        )
        remaining_edges = _trim_sources_and_sinks(
            unresolved_edges.filter("src_label = dst_label")
        )
        edge_count = remaining_edges.count()
    return _assign_component_ids(union_all(components)).filter(col("group_size") > 1)


def find_chain_ends(nodes: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each ``node`` to the end of its chain.

    ``next`` must be an existing node or null. Returns ``node``, the terminal node as ``end`` and
    the ``hops`` to it; both are null if the chain enters a cycle. Pointer jumping doubles the
    distance covered in each iteration. If an iteration finishes no chain, no longer chain can
    finish either.
    """
    paths = materialize(
        nodes.selectExpr(
            "node",
            "coalesce(next, node) AS end",
            "CAST(next IS NOT NULL AS bigint) AS hops",
            "next IS NULL AS finished",
        )
    )
    finished = paths.filter("finished")
    while not paths.filter("finished").isEmpty():
        unfinished = paths.filter("NOT finished")
        successors = finished.union(unfinished).selectExpr(
            "node AS end", "end AS further", "hops AS more_hops", "finished"
        )
        extended_paths = unfinished.drop("finished").join(successors, "end")
        paths = materialize(
            extended_paths.selectExpr(
                "node", "further AS end", "hops + more_hops AS hops", "finished"
            )
        )
        finished = finished.union(paths.filter("finished"))
    non_terminating = paths.select("node")
    return union_all([finished.drop("finished"), non_terminating])


def _should_double(frontier: DataFrame, paths: DataFrame, distance: int) -> bool:
    """Compare doubling and single-hop join sizes from node degrees, without running either join."""
    in_degrees = frontier.groupBy(col("dst").alias("src")).agg(
        F.sum(lit(1.0)).alias("arriving")
    )
    out_degrees = paths.groupBy("src").agg(
        F.count("*").alias("paths"), count_if(col("hops") == 1).alias("edges")
    )
    degrees = in_degrees.join(out_degrees, "src")
    join_sizes = degrees.selectExpr("sum(arriving * paths)", "sum(arriving * edges)")
    doubling_size, single_hop_size = join_sizes.fillna(0).first()
    return doubling_size <= _DOUBLING_COST_FACTOR * distance * single_hop_size


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def _min_hash_node(node_col: str, seed: int | Column) -> Column:
    """Aggregate to the node with the minimum hash. Hashes of 64-bit values cannot collide."""
    return min_by(node_col, xxhash64(lit(seed), node_col))


def _merge_join(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``join_summary`` as a sort-merge join, never a broadcast join.

    ID tables compress so well that Spark treats a million rows as a small table and would
    collect them on the driver again in every iteration.
    """
    return join_summary(df, summary_df.hint("merge"), keys, how)


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    src_labels = labels.selectExpr("node AS src", "label AS src_label")
    dst_labels = labels.selectExpr("node AS dst", "label AS dst_label")
    return _merge_join(_merge_join(edges, src_labels, ["src"]), dst_labels, ["dst"])


def _min_hash_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    neighbors = edges.selectExpr("src AS dst", "explode(array(src, dst)) AS label")
    one_hop = neighbors.groupBy("dst").agg(_min_hash_node("label", seed).alias("label"))
    candidates = _merge_join(edges, one_hop, ["dst"])
    return candidates.groupBy(col("src").alias("node")).agg(
        _min_hash_node("label", seed).alias("label")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabeled_edges = _with_labels(edges, labels).selectExpr(
        "src_label AS src", "dst_label AS dst"
    )
    return relabeled_edges.filter(col("src") != col("dst")).distinct()


def _bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, for passing messages from ``giver`` to ``node``."""
    return edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forwards, giver, node)"
    )


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Remove nodes with no incoming or no outgoing edges, for a fixed number of iterations."""
    edges = materialize(edges.select("src", "dst"))
    if edges.isEmpty():
        return edges
    arcs = active_arcs = _bidirectional_arcs(edges)
    has_in_and_out_edges = expr("min(forwards) != max(forwards) AS label")
    for _ in range(_TRIM_PASSES):
        internal_nodes = (
            active_arcs.groupBy("node").agg(has_in_and_out_edges).filter("label")
        )
        active_arcs = _merge_join(
            arcs, internal_nodes.selectExpr("node AS giver"), ["giver"], "semi"
        )
    return materialize(_with_labels(edges, internal_nodes).select("src", "dst"))


def _min_hash_up_and_downstream(edges: DataFrame, seeds: range) -> DataFrame:
    """Find each node's minimum-hash ancestor and descendant per seed, including the node itself."""
    seed_col = explode(sequence(lit(seeds[0]), lit(seeds[-1])))
    traversal_keys = ["draw", "forwards"]
    min_hash_label = _min_hash_node("label", col("draw")).alias("label")
    neighbor_labels = _bidirectional_arcs(edges).withColumnRenamed("giver", "label")
    self_labels = neighbor_labels.selectExpr(
        "explode(array(true, false))", "node AS label", "node"
    )
    candidates = neighbor_labels.union(self_labels).withColumn("draw", seed_col)
    labels = candidates.groupBy(*traversal_keys, "node").agg(min_hash_label)
    for arcs in _iter_arcs_with_shortcuts(edges):
        # Each node receives labels along its arcs and, as a shortcut, from its current label node.
        shortcuts = labels.selectExpr(*traversal_keys, "label AS giver", "node")
        all_arcs = shortcuts.unionByName(arcs.withColumn("draw", seed_col))
        sender_labels = labels.selectExpr(*traversal_keys, "node AS giver", "label")
        messages = _merge_join(
            all_arcs, sender_labels, [*traversal_keys, "giver"]
        ).drop("giver")
        current_labels = labels.selectExpr(
            *traversal_keys, "node", "label", "label AS before"
        )
        labels = materialize(
            union_all([current_labels, messages])
            .groupBy(*traversal_keys, "node")
            .agg(min_hash_label, F.max("before").alias("before"))
        )
        if labels.filter("label != before").isEmpty():
            break
    return labels.groupBy("draw", "node").agg(
        max_by("label", "forwards").alias("upstream"),
        min_by("label", "forwards").alias("downstream"),
    )


def _iter_arcs_with_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the arcs for each iteration, adding shortcuts of 2, 4, 8... hops for deep graphs."""
    arcs = _bidirectional_arcs(edges)
    yield from repeat(arcs, _PASSES_BEFORE_SHORTCUTS)
    shortcuts = arcs.groupBy("forwards", "node").agg(F.min("giver").alias("giver"))
    for _ in range(edges.count().bit_length()):
        extensions = shortcuts.selectExpr(
            "forwards", "node AS giver", "giver AS further"
        )
        doubled = _merge_join(shortcuts, extensions, ["forwards", "giver"])
        shortcuts = materialize(
            doubled.selectExpr("forwards", "further AS giver", "node")
        )
        arcs = arcs.union(shortcuts)
        yield arcs
    yield from repeat(arcs)


def _assign_component_ids(labels: DataFrame) -> DataFrame:
    """Replace each label with its component's minimum node ID and node count."""
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return _merge_join(labels, components, ["label"]).drop("label")
