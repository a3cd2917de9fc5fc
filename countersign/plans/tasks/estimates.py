"""Approximate task metrics using mergeable sketches, which bound the shuffle size per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from countersign.functions.times import month_start, seconds_between
from countersign.sources.inputs import Inputs, Source

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# Enough counters to keep the error in a user's count below 0.1% of the role's rows.
_MAX_TRACKED_USERS = 4096
# Midpoint between the 1% share that must be reported and the 0.5% share that must not.
_HEAVY_HITTER_THRESHOLD = 0.0075


def approx_active_assignees(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct assignees per workflow, by month and overall (period ``all``)."""
    tables = Inputs(spark, source)
    tasks = tables.tasks.dropna(subset=["start_date"]).join(
        tables.task_types, "task_type_id"
    )
    monthly_sketches = (
        tables.assignments.dropna(subset=["user_id"])
        .join(tasks.withColumn("month", month_start(col("start_date"))), "task_id")
        .groupBy("workflow_type", "month")
        .agg(
            count("*").alias("assignments"),
            hll_sketch_agg("user_id", _DISTINCT_SKETCH_BITS).alias("users"),
        )
    )
    # Merging a sketch with itself makes its estimate independent of row order.
    merged_sketch = hll_union(hll_union_agg("users"), hll_union_agg("users"))
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("workflow_type", "period")
        .agg(
            F.sum("assignments").alias("assignments"),
            hll_sketch_estimate(merged_sketch).alias("approx_users"),
        )
    )


def approx_task_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of finished tasks by task type."""
    start = col("start_date")
    end = col("end_date")
    probabilities = list(_QUANTILES.values())
    quantiles = percentile_approx(
        seconds_between(start, end), probabilities, _QUANTILE_ACCURACY
    )
    return (
        Inputs(spark, source)
        .tasks.filter(col("task_type_id").isNotNull() & (end >= start))
        .groupBy("task_type_id")
        .agg(
            count("*").alias("tasks"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_busiest_assignees(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters per role: all users with at least 1% of its rows, and none below 0.5%."""
    max_heavy_hitters = int(1 / _HEAVY_HITTER_THRESHOLD) + 1
    top_users = expr(
        f"approx_top_k(user_id, {max_heavy_hitters}, {_MAX_TRACKED_USERS})"
    )
    roles = (
        Inputs(spark, source)
        .assignments.dropna(subset=["user_id", "role_type_code"])
        .groupBy("role_type_code")
        .agg(count("*").alias("role_rows"), top_users.alias("busiest"))
    )
    return (
        roles.select("*", inline("busiest").alias("user_id", "approx_rows"))
        .filter(col("approx_rows") >= col("role_rows") * _HEAVY_HITTER_THRESHOLD)
        .select("role_type_code", "user_id", "role_rows", "approx_rows")
    )
