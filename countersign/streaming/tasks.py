"""Streaming jobs for tasks and assignments."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
)

from countersign.functions.reviews import is_signoff_task
from countersign.functions.times import days_between, seconds_between
from countersign.operators.joins import prefilter
from countersign.plans.reports import tasks as report
from countersign.schemas import ASSIGNMENTS, REVIEWS, TASKS
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize
from countersign.sources.stored import StoredTable
from countersign.streaming.runner import (
    BATCH_BYTES,
    TableStream,
    run_available_now,
    job_folder,
)

_DAYS_PER_WEEK = 7


def stream_task_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append each new assignment to the stored task report once, however late duplicates arrive.

    Assignments are deduplicated against the report itself, so the stream is stateless. The other
    tables are resolved once per call, so a task must exist before its assignments arrive.
    """
    tables = Inputs(spark, source)
    assignments = tables.stream(ASSIGNMENTS, batch_bytes).dropna(
        subset=["user_id", "task_id"]
    )
    table = StoredTable(spark, job_folder(spark, output_dir, "task_report"), "rows")

    @cache
    def load_static_tables() -> dict[str, DataFrame]:
        views = (report.ENRICHED_TASKS_VIEW, report.ASSIGNEE_NAMES_VIEW)
        return {view.name: materialize(tables.read(view)) for view in views}

    def build_new_report_rows(batch_df: DataFrame) -> DataFrame:
        inputs = load_static_tables() | {
            "assignments": table.missing(batch_df, ["task_user_id"]).distinct()
        }
        inputs["described_tasks"] = prefilter(
            inputs["described_tasks"], batch_df, "task_id"
        )
        return report.STAGED_REPORT_VIEW.over(spark, inputs.get)

    return run_available_now(
        TableStream(assignments, table, finish=build_new_report_rows)
    )


def stream_review_task_match(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    salts: int = 8,
) -> DataFrame:
    """Join reviews to the sign-off tasks started in their first week, regardless of arrival order.

    The join key includes the calendar week of the task's start and one of ``salts`` salt values,
    which spreads a hot review's tasks across state stores. Each review is replicated for every salt
    in the two weeks it can match. Do not change ``salts`` for an existing ``output_dir``.
    """
    tables = Inputs(spark, source)
    created_at = col("audit_created_date_time")
    started_at = col("start_date")
    reviews = (
        tables.stream(REVIEWS, batch_bytes)
        .select("dsr_id", "model_id", created_at)
        .withColumn(
            "week", explode(array(_week_index(created_at), _week_index(created_at) + 1))
        )
        .withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
    )
    tasks = (
        tables.stream(TASKS, batch_bytes)
        .filter(is_signoff_task())
        .select(
            col("generic_id").alias("dsr_id"), "task_id", "task_type_id", started_at
        )
        .withColumns(
            {"week": _week_index(started_at), "salt": pmod(F.hash("task_id"), salts)}
        )
    )
    matches = (
        tasks.join(reviews, ["dsr_id", "week", "salt"])
        .filter(days_between(created_at, started_at).between(0, _DAYS_PER_WEEK))
        .withColumn("wait_seconds", seconds_between(created_at, started_at))
        .select("task_id", "dsr_id", "model_id", "task_type_id", "wait_seconds")
    )
    table = StoredTable(
        spark, job_folder(spark, output_dir, "review_task_match"), "matches"
    )
    return run_available_now(TableStream(matches, table))


def _week_index(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / _DAYS_PER_WEEK)
