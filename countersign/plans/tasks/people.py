"""Task metrics by assignee. Assignments are deduplicated by task and user, regardless of status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    posexplode_outer,
    row_number,
    when,
    zeroifnull,
)

from countersign.functions.reviews import is_open_task
from countersign.functions.times import (
    SNAPSHOT_TIME,
    calendar_days_between,
    time_literal,
)
from countersign.operators.aggregates import concat_distinct, first_per_key
from countersign.operators.intervals import count_open_intervals
from countersign.operators.joins import join_summary
from countersign.plans.reports.tasks import NAME_SEPARATOR, derive_user_names
from countersign.sources.inputs import Inputs, Source


def task_assignees(spark: SparkSession, source: Source) -> DataFrame:
    """Count each task's assignees and concatenate their distinct names into one column."""
    tables = Inputs(spark, source)
    names = (
        derive_user_names(tables.users)
        .groupBy("user_id")
        .agg(collect_set("name").alias("names"))
    )
    assignees = (
        join_summary(_get_distinct_assignments(tables), names, ["user_id"])
        .select("task_id", posexplode_outer("names").alias("name_no", "name"))
        .groupBy("task_id")
        .agg(
            count_if(zeroifnull("name_no") == 0).alias("assignee_count"),
            concat_distinct(col("name"), NAME_SEPARATOR).alias("assignees"),
        )
    )
    all_tasks = tables.tasks.select("task_id").join(assignees, "task_id", "left")
    return all_tasks.fillna(0, ["assignee_count"])


def user_workload(
    spark: SparkSession, source: Source, as_of: str = SNAPSHOT_TIME
) -> DataFrame:
    """Count each user's tasks, bucketing overdue tasks by calendar days past due."""
    now, due = time_literal(as_of), col("due_date")
    days_overdue = when(is_open_task() & (due < now), calendar_days_between(due, now))
    return (
        _get_assigned_tasks(Inputs(spark, source))
        .groupBy("user_id")
        .agg(
            count("*").alias("tasks"),
            count_if(is_open_task()).alias("open_tasks"),
            count_if(days_overdue <= 30).alias("overdue_to_30"),
            count_if(days_overdue.between(31, 90)).alias("overdue_to_90"),
            count_if(days_overdue > 90).alias("overdue_over_90"),
            F.min(when(is_open_task(), due)).alias("oldest_due_date"),
        )
    )


def user_worklist(spark: SparkSession, source: Source, length: int = 5) -> DataFrame:
    """Return each user's top ``length`` open tasks by earliest due date, with nulls last.

    Spark applies the limit within each partition before the shuffle, so a shared queue with a
    large backlog shuffles only a few rows per partition.
    """
    tables = Inputs(spark, source)
    due_date_window = Window.partitionBy("user_id").orderBy(
        asc_nulls_last("due_date"), "task_id"
    )
    return (
        _get_assigned_tasks(tables)
        .filter(is_open_task())
        .withColumn("list_no", row_number().over(due_date_window))
        .filter(col("list_no") <= length)
        .join(tables.task_types, "task_type_id", "left")
        .select("user_id", "list_no", "task_id", "due_date", "task_type_name")
    )


def user_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Find each user's peak number of concurrent tasks and when it was first reached."""
    assigned_tasks = _get_assigned_tasks(Inputs(spark, source))
    intervals = assigned_tasks.filter(
        is_open_task() | (col("end_date") > col("start_date"))
    )
    open_counts = count_open_intervals(intervals, ["user_id"], "start_date", "end_date")
    peaks = first_per_key(open_counts, ["user_id"], [-col("open_count"), "moment"])
    return peaks.selectExpr("user_id", "open_count AS peak_tasks", "moment AS peak_at")


def _get_distinct_assignments(tables: Inputs) -> DataFrame:
    return tables.assignments.select("task_id", "user_id").dropna().distinct()


def _get_assigned_tasks(tables: Inputs) -> DataFrame:
    return _get_distinct_assignments(tables).join(tables.tasks, "task_id")
