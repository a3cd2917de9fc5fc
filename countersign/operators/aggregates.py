"""Per-key aggregations. All use map-side aggregation to reduce hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from countersign.operators.joins import join_summary


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by`` ascending with nulls first."""
    return _select_row_per_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by`` ascending with nulls first."""
    return _select_row_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def count_by_key(
    target: DataFrame, df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add the per-key row count of ``df`` to ``target``. Unmatched and null keys get 0."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias(count_col))
    )
    return join_summary(target, counts, keys).fillna(0, [count_col])


def reindex_by_labels(labels: Sequence[str], key: str, summary: DataFrame) -> DataFrame:
    """Reindex a summary to one row per label, with nulls for labels missing from it."""
    labels_df = summary.sparkSession.range(1).select(
        explode(lit(list(labels))).alias(key)
    )
    return labels_df.join(summary, key, "left")


def concat_distinct(value: Column, separator: str) -> Column:
    """Concatenate a group's distinct non-null strings in code point order; null if it has none."""
    values = sort_array(collect_set(value))
    return when(size(values) > 0, array_join(values, separator))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a row hash that can be summed into an order-independent checksum."""
    null_flags = (isnull(name) for name in columns)
    return xxhash64(*columns, *null_flags).cast("decimal(28, 0)")


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("picked")).select(*keys, "picked.*")
