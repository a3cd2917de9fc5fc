"""Publish both reports as persistent views and snapshot them before and after a day's updates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from countersign.functions.reviews import is_open_task, is_signoff_task
from countersign.plans.loading.inbox import merge_records, open_review_table
from countersign.plans.loading.maintenance import update_where
from countersign.plans.reports import signoff, tasks
from countersign.plans.tasks.workflow import end_open_tasks
from countersign.session import run_concurrently, create_sibling_session
from countersign.sources.inputs import SCHEMAS, Inputs, Source
from countersign.sources.publishing import publish_persistent_views
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import StoredTable

_COPIED_TABLES = (
    "associations",
    "child_links",
    "platform_links",
    "inventory",
    "codes",
    "users",
    "tasks",
    "assignments",
)


def live_report_views(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish both reports once over stored tables, update the tables, and return both snapshots.

    The updates merge incoming review records, deactivate old associations, and close tasks whose
    review is closed. The ``before`` and ``after`` snapshots are each read in a new session.
    Returns a summary of both reports per ``phase`` and review.
    """
    tables = Inputs(spark, source)
    folder = output_folder(spark, output_dir)
    stored_tables = {
        role: StoredTable(spark, folder, SCHEMAS[role].name) for role in _COPIED_TABLES
    }
    copy_jobs = [
        partial(table.create_if_absent, tables[role])
        for role, table in stored_tables.items()
    ]
    reviews, *_ = run_concurrently(
        spark, partial(open_review_table, tables, folder), *copy_jobs
    )
    superseded_tables = tables if output_dir else None
    views = publish_persistent_views(
        Inputs(spark),
        folder,
        signoff.REPORT_VIEW,
        tasks.REPORT,
        succeeds=superseded_tables,
    )

    def take_snapshot(phase: str) -> DataFrame:
        summary = _summarize_by_review(*map(create_sibling_session(spark).table, views))
        return materialize(summary.select(lit(phase).alias("phase"), "*"), spark)

    before_df = take_snapshot("before")
    run_concurrently(
        spark,
        partial(merge_records, tables.inbox, reviews),
        partial(update_where, spark, tables, folder),
        partial(end_open_tasks, stored_tables["tasks"], reviews.read()),
    )
    return before_df.union(take_snapshot("after"))


def _summarize_by_review(signoff_df: DataFrame, task_df: DataFrame) -> DataFrame:
    signoff_summary = signoff_df.groupBy(
        col("dsr_id").cast("bigint").alias("dsr_id")
    ).agg(
        count("*").alias("report_rows"),
        F.min("title").alias("title"),
        F.min("dsr_status").alias("dsr_status"),
        F.min("view_id").alias("first_view_id"),
    )
    review_tasks = task_df.filter(is_signoff_task()).dropna(subset=["generic_id"])
    assignment_summary = review_tasks.groupBy(col("generic_id").alias("dsr_id")).agg(
        count("*").alias("assignments"),
        count_if(is_open_task()).alias("open_assignments"),
    )
    count_cols = ["report_rows", "assignments", "open_assignments"]
    return signoff_summary.join(assignment_summary, "dsr_id", "full").fillna(
        0, count_cols
    )
