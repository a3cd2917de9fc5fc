"""Row numbers, running totals and lag/lead for groups of any size.

A standard window sorts each group in one task. This module range-partitions the rows instead, so a
skewed group can span as many partitions as it needs. Each partition is aggregated independently,
then combined with carry values from the group's other partitions, which take at most two small
rows per partition.

Rows that tie on every sort column stay in one partition, so end the sort order with a tiebreaker.
The partitions are eagerly materialized to scratch because their bounds are sampled and could
differ between evaluations.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from countersign.operators.joins import join_summary
from countersign.sources.scratch import materialize

_PARTITION_ID = "_slice"
_ROW_INDEX = "_index"
# The bits of monotonically_increasing_id that hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the preceding rows in a group, or the following rows if ``backwards``.

    ``combine`` merges the aggregate from the row's own partition with that from other partitions.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    with_own_row: bool = True
    backwards: bool = False


def running_total(value: Column, backwards: bool = False) -> WindowAggregate:
    """Build a cumulative sum including the current row; 0 until the first non-null value."""
    return WindowAggregate(value, F.sum, _null_safe_add, backwards=backwards)


def running_max(value: Column) -> WindowAggregate:
    """Build a maximum over the current and preceding rows, ignoring nulls."""
    return WindowAggregate(value, F.max, greatest)


def reverse_running_min(value: Column) -> WindowAggregate:
    """Build a minimum over the current and following rows, ignoring nulls."""
    return WindowAggregate(value, F.min, least, backwards=True)


def lag_value(value: Column) -> WindowAggregate:
    """Build an aggregate for the previous row's value; null for a group's first row."""
    return WindowAggregate(
        _tag_with_position(value), F.max, _coalesce_neighbor_value, with_own_row=False
    )


def lead_value(value: Column) -> WindowAggregate:
    """Build an aggregate for the next row's value; null for a group's last row."""
    return WindowAggregate(
        _tag_with_position(value),
        F.min,
        _coalesce_neighbor_value,
        with_own_row=False,
        backwards=True,
    )


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate, grouped by ``keys`` and ordered by ``order_by``."""
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by])
    carried = broadcast(_compute_partition_carries(sorted_df, keys, aggregates))
    output_cols = []
    for name, agg in aggregates.items():
        window = _build_window_spec(
            [*keys, _PARTITION_ID], _ROW_INDEX, agg.backwards, agg.with_own_row
        )
        partition_agg = agg.aggregate(agg.value).over(window)
        output_cols.append(
            agg.combine(partition_agg, col(_carry_column_name(name))).alias(name)
        )
    # One task per range partition. Hashing could send several of a skewed group's to the same task.
    partitioned_df = sorted_df.repartitionById(
        len(_collect_partition_sizes(sorted_df)), _PARTITION_ID
    )
    return join_summary(partitioned_df, carried, [*keys, _PARTITION_ID]).select(
        *df.columns, *output_cols
    )


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add 64-bit row numbers 1..N ordered by ``order_by``, per group of ``keys`` or globally."""
    if keys:
        return with_window_aggregates(
            df, keys, order_by, **{output_col: running_total(lit(1))}
        )
    sorted_df = _range_partition_and_sort(df, order_by)
    offsets = list(accumulate(_collect_partition_sizes(sorted_df), initial=0))
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col(_PARTITION_ID)]
    return sorted_df.select(
        *df.columns, (offset + col(_ROW_INDEX) + 1).alias(output_col)
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **probabilities: Fraction
) -> DataFrame:
    """Return each group's ``value_count`` (n) and the value at rank ceil(p * n) per probability p.

    Nulls are ignored, and groups with only nulls are omitted.
    """
    frequency = col("count")
    histogram_df = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    ranked_df = with_window_aggregates(
        histogram_df,
        keys,
        [value_col],
        at_most=running_total(frequency),
        at_least=running_total(frequency, backwards=True),
    )
    group_size = col("at_most") + col("at_least") - frequency
    quantiles = []
    for name, probability in probabilities.items():
        reaches_rank = (
            col("at_most") * probability.denominator
            >= group_size * probability.numerator
        )
        quantiles.append(F.min(when(reaches_rank, col(value_col))).alias(name))
    return ranked_df.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"), *quantiles
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns({_PARTITION_ID: spark_partition_id(), _ROW_INDEX: index})
    )


def _collect_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each partition. Only these counts are collected to the driver."""
    sizes = dict(df.groupBy(_PARTITION_ID).count().collect())
    return [
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0) + 1)
    ]


def _compute_partition_carries(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """Aggregate the preceding or following partitions of each group that may span several.

    A group can span partitions only if it holds the first row of one, so there are at most as many
    such groups as partitions, and twice as many result rows. The result is therefore small enough
    to broadcast regardless of the input size.
    """
    boundary_keys_df = df.filter(col(_ROW_INDEX) == 0).select(*keys)
    spanning_df = join_summary(df, broadcast(boundary_keys_df), keys, "semi")
    carried = [
        agg.aggregate(agg.aggregate(agg.value))
        .over(
            _build_window_spec(keys, _PARTITION_ID, agg.backwards, with_own_row=False)
        )
        .alias(_carry_column_name(name))
        for name, agg in aggregates.items()
    ]
    return spanning_df.groupBy(*keys, _PARTITION_ID).agg(*carried)


def _build_window_spec(
    partition_cols: Sequence[str], order_col: str, backwards: bool, with_own_row: bool
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(
        desc(order_col) if backwards else asc(order_col)
    )
    return window.rowsBetween(Window.unboundedPreceding, 0 if with_own_row else -1)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _tag_with_position(value: Column) -> Column:
    return struct(_PARTITION_ID, _ROW_INDEX, value.alias("value"))


def _coalesce_neighbor_value(in_slice: Column, carried: Column) -> Column:
    return coalesce(in_slice, carried)["value"]


def _null_safe_add(in_slice: Column, carried: Column) -> Column:
    return zeroifnull(in_slice) + zeroifnull(carried)
