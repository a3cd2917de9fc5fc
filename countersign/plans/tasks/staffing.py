"""Assign users to the roles required by each open task's type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    lit,
    split,
    struct,
    transform,
    trim,
    when,
)

from countersign.functions.reviews import is_open_task
from countersign.operators.changes import union_all
from countersign.operators.joins import join_summary, prefilter
from countersign.operators.keys import KeySequence
from countersign.operators.ordered import running_max, with_window_aggregates
from countersign.schemas import ASSIGNMENTS
from countersign.session import run_concurrently
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import StoredTable

VACANCY_TABLE = "vacant_roles"

_ASSIGNMENT_TABLE_DEFINITION = TableDefinition(
    ASSIGNMENTS, sequence=KeySequence("task_user_id")
)
_TASK_ROLE_KEY = ["task_id", "role_type_code"]
_SUBJECT_ROLE_KEY = ["generic_type", "tool_id", "role_type_code"]


def staff_open_tasks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Fill each unassigned role of an open task with its previous assignee on the same subject.

    New assignments are appended to the stored table with sequential IDs. Roles with no previous
    assignee are returned with nulls and stored as vacant. A rerun returns only those and appends
    nothing.
    """
    tables = Inputs(spark, source)
    folder = output_folder(spark, output_dir)
    assignments = StoredTable(spark, folder, ASSIGNMENTS.name)
    assignments.create_if_absent(tables.assignments, _ASSIGNMENT_TABLE_DEFINITION)

    grouped = (
        assignments.read()
        .dropna(subset=[*_TASK_ROLE_KEY, "user_id"])
        .groupBy(_TASK_ROLE_KEY)
    )
    assigned = materialize(grouped.agg(F.min("user_id").alias("user_id")))
    unassigned = materialize(
        get_required_roles(tables).join(assigned, _TASK_ROLE_KEY, "anti")
    )
    filled = materialize(
        _join_previous_assignees(unassigned, tables.tasks.join(assigned, "task_id"))
    )
    vacant = unassigned.select(_TASK_ROLE_KEY).join(filled, _TASK_ROLE_KEY, "anti")
    inserted, _ = run_concurrently(
        spark,
        lambda: assignments.append_numbered(
            filled, "task_user_id", _TASK_ROLE_KEY, ["from_task_id"]
        ),
        lambda: StoredTable(spark, folder, VACANCY_TABLE).replace(vacant),
    )
    return union_all(
        [inserted.select(*filled.columns, col("task_user_id").cast("bigint")), vacant]
    )


def get_required_roles(tables: Inputs) -> DataFrame:
    """Return one row per open task and required role, with the task's subject and start date."""
    role_codes = transform(split("task_recipient", ","), lambda code: trim(code))
    role = explode(array_remove(array_distinct(role_codes), "")).alias("role_type_code")
    roles = tables.task_types.select("task_type_id", role)
    required_roles = tables.tasks.filter(is_open_task()).join(roles, "task_type_id")
    return required_roles.select("task_id", *_SUBJECT_ROLE_KEY, "start_date")


def _join_previous_assignees(unassigned: DataFrame, assigned: DataFrame) -> DataFrame:
    """As-of join unassigned roles to their previous assignees, dropping unmatched roles.

    A single ordered scan over the union of both sides avoids pairing every task with all others
    on the same subject. A skewed subject is split across multiple slices.
    """
    as_of_cols = [*_SUBJECT_ROLE_KEY, "start_date"]
    requests = unassigned.dropna(subset=as_of_cols).withColumn("asks", lit(True))
    prefiltered = prefilter(assigned.dropna(subset=as_of_cols), requests, "tool_id")
    history = join_summary(
        prefiltered,
        requests.select(_SUBJECT_ROLE_KEY).distinct(),
        _SUBJECT_ROLE_KEY,
        "semi",
    )
    candidates = history.select(
        "task_id", *as_of_cols, "user_id", lit(False).alias("asks")
    )
    candidate = when(~col("asks"), struct("start_date", "task_id", "user_id"))
    windowed = with_window_aggregates(
        union_all([requests, materialize(candidates)]),
        _SUBJECT_ROLE_KEY,
        ["start_date", "asks", "task_id"],
        precedent=running_max(candidate),
    )
    matched = windowed.filter(col("asks") & col("precedent").isNotNull())
    return matched.selectExpr(
        *_TASK_ROLE_KEY, "precedent.task_id from_task_id", "precedent.user_id"
    )
