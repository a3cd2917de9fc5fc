"""Create and close review tasks in the sign-off workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    make_dt_interval,
    struct,
    when,
)

from countersign.functions.reviews import (
    SIGNOFF_TASK,
    is_active,
    is_open_task,
    is_signoff_task,
)
from countersign.operators.keys import KeySequence
from countersign.schemas import TASKS
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import StoredTable

# Review milestone columns, in the same order as the workflow task types they trigger.
MILESTONES = (
    "audit_created_date_time",
    "dsr_submission_date",
    "actual_deployment_date",
    "dsr_reviewer_approval_date",
)

_TASK_TABLE_DEFINITION = TableDefinition(TASKS, sequence=KeySequence("task_id"))


def raise_missing_tasks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Create the task for each open review's furthest milestone if it does not already exist.

    Finished tasks count as existing. New tasks are appended to the stored task table with
    sequential IDs and returned as stored, so a rerun creates none.
    """
    tables = Inputs(spark, source)
    table = _get_or_create_task_table(tables, output_dir).with_sequence("task_id")
    stored_tasks = table.read()
    join_keys = ["generic_id", "task_type_id"]
    existing = stored_tasks.filter(is_signoff_task()).select(join_keys).distinct()
    missing = _build_expected_tasks(tables).join(existing, join_keys, "anti")

    first_id = table.definition().sequence.next_key
    table.append_numbered(missing, "task_id", ["generic_id"])
    new_tasks = table.read().filter(col("task_id") >= first_id)
    return new_tasks.select(
        "task_id",
        "task_type_id",
        "generic_type",
        "generic_id",
        "tool_id",
        "start_date",
        "due_date",
    )


def close_tasks_of_closed_reviews(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Close the open sign-off tasks of closed reviews in the stored task table.

    Returns the full updated table. ``closed_now`` flags the tasks closed by this run, so a rerun
    flags none.
    """
    tables = Inputs(spark, source)
    table = _get_or_create_task_table(tables, output_dir)
    closed = end_open_tasks(table, tables.reviews).select(
        "task_id", lit(True).alias("closed_now")
    )
    return table.read().join(closed, "task_id", "left").fillna({"closed_now": False})


def end_open_tasks(tasks: StoredTable, reviews: DataFrame) -> DataFrame:
    """Set ``end_date`` to the closure date on closed reviews' open sign-off tasks, and return them.

    Only those rows are written, in a single upsert. Existing end dates are never overwritten.
    """
    closures = reviews.selectExpr(
        "dsr_id AS generic_id", "dsr_closure_date AS end_date"
    ).dropna()
    open_tasks = (
        tasks.read().filter(is_signoff_task() & is_open_task()).drop("end_date")
    )
    closed_tasks = materialize(open_tasks.join(closures, "generic_id"))
    if not closed_tasks.isEmpty():
        tasks.upsert(closed_tasks, TASKS.key, checked=["end_date"])
    return closed_tasks


def _get_or_create_task_table(tables: Inputs, output_dir: str | None) -> StoredTable:
    table = StoredTable(
        tables.spark, output_folder(tables.spark, output_dir), TASKS.name
    )
    return table.copy_if_absent(tables.tasks, _TASK_TABLE_DEFINITION)


def _build_expected_tasks(tables: Inputs) -> DataFrame:
    """Build the expected task for each active, open review. Computed due dates are left null."""
    signoff_types = tables.task_types.filter(col("workflow_type") == SIGNOFF_TASK)
    milestone_types = signoff_types.orderBy("task_type_id").limit(len(MILESTONES))
    type_ids = lit([row.task_type_id for row in milestone_types.collect()]).cast(
        "array<bigint>"
    )
    reached_steps = [
        when(col(name).isNotNull(), struct(get(type_ids, index), col(name))).cast(
            "struct<task_type_id: bigint, start_date: timestamp_ntz>"
        )
        for index, name in enumerate(MILESTONES)
    ]
    open_reviews = tables.reviews.filter(is_active() & col("dsr_closure_date").isNull())
    current_steps = open_reviews.withColumn(
        "step", coalesce(*reversed(reached_steps))
    ).selectExpr("dsr_id AS generic_id", "model_id AS tool_id", "step.*")
    due_date = col("start_date") + make_dt_interval(col("timeline_days"))
    return current_steps.join(broadcast(milestone_types), "task_type_id").select(
        *current_steps.columns,
        lit(SIGNOFF_TASK).alias("generic_type"),
        when(~col("is_computed").eqNullSafe("Y"), due_date).alias("due_date"),
    )
