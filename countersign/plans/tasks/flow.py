"""Task metrics: timeliness, step transitions and progress per review."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from countersign.functions.labels import is_true
from countersign.functions.reviews import is_active, is_open_task, is_signoff_task
from countersign.functions.times import (
    days_between,
    hours_between,
    month_start,
    seconds_between,
)
from countersign.operators.ordered import (
    exact_quantiles,
    lag_value,
    with_window_aggregates,
)
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize


def task_timeliness(spark: SparkSession, source: Source) -> DataFrame:
    """Compare finished tasks with their due dates and allowed durations, by type and start month.

    A task that ends before it starts does not count as finished. Task types with a computed due
    date are exempt from the ``timeline_days`` limit.
    """
    tables = Inputs(spark, source)
    start = col("start_date")
    end = col("end_date")
    is_finished = end >= start
    has_timeline = ~is_true(col("is_computed") == "Y")
    exceeds_timeline = has_timeline & (days_between(start, end) > col("timeline_days"))
    return (
        tables.tasks.dropna(subset=["start_date"])
        .join(tables.task_types, "task_type_id")
        .groupBy("task_type_id", month_start(start).alias("start_month"))
        .agg(
            count("*").alias("tasks"),
            count_if(is_finished).alias("finished"),
            count_if(is_finished & (end > col("due_date"))).alias("late"),
            count_if(is_finished & exceeds_timeline).alias("over_timeline"),
            avg(when(is_finished, hours_between(start, end))).alias("mean_hours"),
        )
    )


def task_step_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between sign-off steps, including rework, with their median wait time.

    The wait time is negative if a step started before the previous one ended.
    """
    steps = (
        Inputs(spark, source)
        .tasks.filter(is_signoff_task())
        .select("generic_id", "task_id", "task_type_id", "start_date", "end_date")
        .dropna(subset=["generic_id", "task_type_id", "start_date"])
    )
    prev_step = lag_value(struct("task_type_id", "end_date"))
    lagged = with_window_aggregates(
        steps, ["generic_id"], ["start_date", "task_id"], earlier=prev_step
    )
    transitions = materialize(
        lagged.filter(col("earlier").isNotNull()).select(
            col("earlier.task_type_id").alias("from_type_id"),
            col("task_type_id").alias("to_type_id"),
            "generic_id",
            seconds_between(col("earlier.end_date"), col("start_date")).alias("wait"),
        )
    )
    group_cols = ["from_type_id", "to_type_id"]
    counts = transitions.groupBy(group_cols).agg(
        count("*").alias("transitions"), count_distinct("generic_id").alias("reviews")
    )
    waits = exact_quantiles(
        transitions, group_cols, "wait", median_wait_seconds=Fraction(1, 2)
    )
    return counts.join(waits.drop("value_count"), group_cols, "left")


def review_task_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize task progress per active review, and flag closed reviews with open tasks."""
    tables = Inputs(spark, source)
    step_stats = (
        tables.tasks.filter(is_signoff_task())
        .groupBy(col("generic_id").alias("dsr_id"), "task_type_id")
        .agg(
            count("*").alias("tasks"),
            count_if(is_open_task()).alias("open_tasks"),
            F.max(when(is_open_task(), struct("start_date", "task_id"))).alias(
                "latest_open"
            ),
        )
    )
    repeat_count = when(col("task_type_id").isNotNull(), col("tasks") - 1)
    progress = step_stats.groupBy("dsr_id").agg(
        F.sum("tasks").alias("tasks"),
        F.sum("open_tasks").alias("open_tasks"),
        F.sum(repeat_count).alias("repeated_steps"),
        F.max("latest_open")["task_id"].alias("current_task_id"),
    )
    closed_with_open_tasks = col("dsr_closure_date").isNotNull() & (
        col("open_tasks") > 0
    )
    return (
        tables.reviews.filter(is_active())
        .join(progress, "dsr_id", "left")
        .fillna(0, ["tasks", "open_tasks", "repeated_steps"])
        .select(*progress.columns, closed_with_open_tasks.alias("left_open"))
    )
