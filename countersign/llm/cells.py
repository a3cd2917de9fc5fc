"""Compare items that share a bucket, in size-limited cells, without materializing candidate pairs.

Each bucket (``place``) is split into blocks, and a cell contains one or two blocks. To find
connected components, a first pass searches small blocks independently, which merges a large cluster
of similar items in linear time. Only items outside a bucket's largest component are then compared
against all of its other blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    zeroifnull,
)

from countersign.llm.batches import run_indices, get_row_sizes
from countersign.llm.shipping import with_shipped_package
from countersign.operators.graphs import connected_components
from countersign.operators.joins import join_summary
from countersign.sources.scratch import materialize

# Takes a cell's contents and a boolean matrix of candidate pairs. Returns the matching pairs as two
# index arrays, optionally followed by arrays of per-pair metrics.
Compare = Callable[[pa.Array, np.ndarray], tuple[np.ndarray, ...]]

# One in this many items is replicated to the next block, to merge components that span both.
_NUM_REPRESENTATIVES = 8


@dataclass(frozen=True)
class CellSearch:
    """Blocked similarity search that uses ``compare`` to match items with ``id`` and ``content``.

    ``visits`` holds the bucket assignments: one row with an item's ``id`` and ``size`` for each
    bucket (``place``) it is compared in. Blocks are limited to roughly ``block_items`` items or a
    total size of ``block_size``. The first pass splits each into ``first_split`` smaller blocks.
    """

    items: DataFrame
    visits: DataFrame
    compare: Compare
    block_items: int
    block_size: int
    first_split: int = 1

    def classes(self) -> DataFrame:
        """Return each matched item as a ``node`` with its connected component's ``group_id``."""
        block_counts = self.visits.groupBy("place").agg(
            self._blocks(lit(True), self.first_split).alias("blocks")
        )
        members = join_summary(self.visits, block_counts, ["place"], "inner")
        edges = self._forest(
            _assign_single_block_cells(members.withColumn("class_id", col("id")))
        )
        components = connected_components(edges)

        multi_block = materialize(
            with_class(members.filter(col("blocks") > 1).drop("blocks"), components)
        )
        if multi_block.isEmpty():
            return components
        new_edges = self._forest(self._block_pairs(_with_majority_flag(multi_block)))
        return (
            components
            if new_edges.isEmpty()
            else connected_components(edges.union(new_edges))
        )

    def links(self, *metric_cols: str) -> DataFrame:
        """Return each matching pair once, as ``src`` < ``dst``, with its ``metric_cols``.

        Large clusters of similar items produce very many pairs.
        """
        compare = self.compare
        columns = ["src", "dst", *metric_cols]

        def find_edges(cell: pa.Table) -> pa.Table:
            left, right, *metrics = _search(compare, cell)
            ids = cell["id"].to_numpy()
            return pa.table(
                [*np.sort([ids[left], ids[right]], axis=0), *metrics], columns
            )

        return self._in_cells(self._all_block_pairs(), find_edges, columns)

    def link_weights(self, weights: DataFrame) -> DataFrame:
        """Return each matched ``id`` with its neighbors' total ``weight``, given per-item weights.

        Two items may share several buckets. They are compared only in the lowest one, so each cell
        can aggregate its matches locally without emitting pairs.
        """
        compare = self.compare
        columns = ["place", "cell", "id", "weight"]

        def sum_neighbor_weights(cell: pa.Table) -> pa.Table:
            left, right, *_ = _search(compare, cell, ~_shares_lower_bucket(cell))
            item_weights = cell["weight"].to_numpy()
            totals = np.zeros(len(cell), np.int64)
            np.add.at(totals, left, item_weights[right])
            np.add.at(totals, right, item_weights[left])
            return pa.table(
                [*cell.select(columns[:-1]).columns, totals], columns
            ).filter(totals > 0)

        item_buckets = self.visits.groupBy("id").agg(
            collect_list("place").alias("places")
        )
        metadata = item_buckets.join(weights.select("id", "weight"), "id")
        by_cell = self._in_cells(
            self._all_block_pairs(), sum_neighbor_weights, columns, metadata
        )
        return by_cell.groupBy("id").agg(F.sum("weight").alias("weight"))

    def _all_block_pairs(self) -> DataFrame:
        singletons = self.visits.withColumns(
            {"class_id": col("id"), "united": lit(False)}
        )
        return self._block_pairs(singletons)

    def _blocks(self, condition: Column, splits: int = 1) -> Column:
        """Build an aggregate counting the blocks needed for the items that satisfy ``condition``.

        An item counts as at most half a block, so any two items fit in one.
        """
        fraction = (
            greatest(col("size") / self.block_size, lit(1 / self.block_items)) * splits
        )
        capped_fraction = least(fraction, lit(0.5)).cast("decimal(10, 9)")
        return zeroifnull(ceil(F.sum(when(condition, capped_fraction)))).cast("int")

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Assign a cell to each pair of blocks in a bucket, unless both hold ``united`` items."""
        in_largest = col("united")
        block = col("block")
        num_other = col("apart")
        num_largest = col("together")
        block_counts = members.groupBy("place").agg(
            self._blocks(~in_largest).alias("apart"),
            self._blocks(in_largest).alias("together"),
        )
        assigned_block = when(in_largest, num_other + _block_id(num_largest)).otherwise(
            _block_id(num_other)
        )
        paired_blocks = sequence(
            lit(0), when(in_largest, num_other).otherwise(num_other + num_largest) - 1
        )
        return (
            join_summary(
                members, block_counts.filter(num_other > 0), ["place"], "inner"
            )
            .withColumn("block", assigned_block)
            .withColumn(
                "cells", transform(paired_blocks, lambda other: _cell_id(block, other))
            )
        )

    def _forest(self, members: DataFrame) -> DataFrame:
        """Build a spanning forest of each cell's matches, with fewer edges than cell members."""
        compare = self.compare

        def find_spanning_edges(cell: pa.Table) -> pa.Table:
            left, right, *_ = _search(compare, cell)
            class_ids, inverse = np.unique(
                cell["class_id"].to_numpy(), return_inverse=True
            )
            roots = class_ids[
                _min_reachable_nodes(len(class_ids), inverse[left], inverse[right])
            ]
            return pa.table(
                {"src": class_ids[roots != class_ids], "dst": roots[roots != class_ids]}
            )

        return materialize(self._in_cells(members, find_spanning_edges, ["src", "dst"]))

    def _in_cells(
        self,
        members: DataFrame,
        search_fn: Callable,
        columns: list[str],
        metadata: DataFrame | None = None,
    ) -> DataFrame:
        assignments = members.select("place", "id", "class_id", "block", "cells")
        items = self.items.select("id", "content")
        joined = assignments.join(
            items.join(metadata, "id") if metadata else items, "id"
        )
        exploded = joined.withColumn("cell", explode("cells")).drop("cells")
        # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        cells = exploded.repartition(num_partitions, "place", "cell").groupBy(
            "place", "cell"
        )
        schema = ", ".join(f"{name} bigint" for name in columns)
        return cells.applyInArrow(with_shipped_package(search_fn), schema).distinct()


def with_class(items: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``class_id`` from the output of ``CellSearch.classes``, defaulting to ``id``."""
    joined = items.join(components.selectExpr("node AS id", "group_id"), "id", "left")
    return joined.withColumn("class_id", coalesce("group_id", "id")).drop("group_id")


def _assign_single_block_cells(members: DataFrame) -> DataFrame:
    """Assign one cell per block, replicating a sample of representatives to the next cell.

    The item whose ``id`` equals the bucket key, if any, is replicated to every cell in the bucket.
    """
    num_blocks = col("blocks")
    block = _block_id(col("blocks"))
    is_representative = (num_blocks > 1) & (F.hash("id") % _NUM_REPRESENTATIVES == 0)
    cells = (
        when(col("id") == col("place"), sequence(lit(0), num_blocks - 1))
        .when(is_representative, array(block, (block + 1) % num_blocks))
        .otherwise(array(block))
    )
    return members.withColumns({"block": lit(0), "cells": cells})


def _with_majority_flag(members: DataFrame) -> DataFrame:
    """Add a ``united`` flag marking the items in their bucket's largest component."""
    sizes = members.groupBy("place", "class_id").count()
    largest = sizes.groupBy("place").agg(
        F.max(struct("count", "class_id")).alias("largest")
    )
    in_largest = col("class_id") == col("largest.class_id")
    return join_summary(members, largest, ["place"], "inner").withColumn(
        "united", in_largest
    )


def _search(
    compare: Compare, cell: pa.Table, pair_mask: np.ndarray | bool = True
) -> tuple[np.ndarray, ...]:
    """Find matches between components, across a cell's two blocks or within its single block."""
    block = cell["block"].to_numpy()
    class_ids = cell["class_id"].to_numpy()
    side = block if block.min() < block.max() else np.arange(len(block))
    candidates = (side[:, None] < side) & (class_ids[:, None] != class_ids) & pair_mask
    return compare(cell["content"].combine_chunks(), candidates)


def _shares_lower_bucket(cell: pa.Table) -> np.ndarray:
    """Return a boolean matrix of item pairs sharing a bucket with a lower key than this cell's."""
    bucket_lists = cell["places"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    item_indices = run_indices(get_row_sizes(bucket_lists))
    lower = np.flatnonzero(buckets < cell["place"][0].as_py())
    lower = lower[np.argsort(buckets[lower])]
    shares_bucket = np.zeros((len(cell), len(cell)), bool)
    for members in np.split(
        item_indices[lower], np.flatnonzero(np.diff(buckets[lower])) + 1
    ):
        shares_bucket[np.ix_(members, members)] = True
    return shares_bucket


def _min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _block_id(num_blocks: Column) -> Column:
    return pmod(F.hash("place", "id"), num_blocks)


def _cell_id(block: Column, other: Column) -> Column:
    return shiftleft(least(block, other).cast("bigint"), 32) + greatest(block, other)
