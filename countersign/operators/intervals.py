"""Count overlapping time intervals without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from countersign.operators.ordered import running_total, with_window_aggregates


def count_open_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count each group's open intervals at every interval start and end time.

    Intervals are half-open, ``[start_col, end_col)``, and unbounded if the end is null. An interval
    that ends at or before its start is never counted, but its start still appears in the output.
    Returns the keys, ``moment`` and ``open_count``.
    """
    delta = (col(end_col).isNull() | (col(end_col) > col(start_col))).cast("int")
    events = array(
        struct(col(start_col).alias("moment"), delta.alias("change")),
        struct(col(end_col).alias("moment"), (-delta).alias("change")),
    )
    deltas_df = (
        df.dropna(subset=[start_col])
        .select(*keys, inline(events))
        .dropna(subset=["moment"])
        .groupBy(*keys, "moment")
        .agg(F.sum("change").alias("change"))
    )
    counts_df = with_window_aggregates(
        deltas_df, keys, ["moment"], open_count=running_total(col("change"))
    )
    return counts_df.drop("change")
