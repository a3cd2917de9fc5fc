"""Intermediate steps of the task report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countersign.functions.reviews import SIGNOFF_TASK
from countersign.functions.text import formal_name
from countersign.operators.lookups import lookup
from countersign.plans.reports import tasks as report
from countersign.sources.inputs import Inputs, Source


def tasks_of_type(
    spark: SparkSession, source: Source, generic_type: str = SIGNOFF_TASK
) -> DataFrame:
    """Filter tasks by an exact match on ``generic_type``, defaulting to sign-off review tasks."""
    return Inputs(spark, source).tasks.filter(col("generic_type") == generic_type)


def staffed_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """List the assignments with a non-null ``user_id``."""
    return Inputs(spark, source).assignments.filter(col("user_id").isNotNull())


def typed_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join assignments to their tasks and task types, adding the task type name."""
    tables = Inputs(spark, source)
    tasks_with_types = tables.tasks.join(tables.task_types, "task_type_id")
    return tables.assignments.join(tasks_with_types, "task_id").select(
        "task_user_id", "user_id", "task_id", "task_type_id", "task_type_name"
    )


def task_models_by_tool_id(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each task's model using ``tool_id`` as the model id, which is the report default."""
    tables = Inputs(spark, source)
    return lookup(
        tables.tasks.select("task_id", "tool_id"),
        report.build_model_route(tables),
        "task_id",
    )


def action_task_tools(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the tool and model for each tool action task via its action."""
    tables = Inputs(spark, source)
    route = report.build_tool_action_route(tables)
    enriched_tasks = lookup(tables.tasks.filter(route.when), route, "task_id")
    return enriched_tasks.select("task_id", "generic_id", "tool_name", "model_id")


def submission_first_models(spark: SparkSession, source: Source) -> DataFrame:
    """Return the single model that the report selects for each submission with linked models."""
    return report.get_first_submission_models(Inputs(spark, source))


def task_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each task's subject name in the table that corresponds to its type."""
    return _select_lookup_columns(Inputs(spark, source), "tool_name")


def task_models(spark: SparkSession, source: Source) -> DataFrame:
    """Return the model that the report assigns to each task."""
    return _select_lookup_columns(Inputs(spark, source), "model_id")


def task_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Return the source record of each task's RAI or RM item, or null for other tasks."""
    return _select_lookup_columns(
        Inputs(spark, source), "mrf_source_id", "mrf_source_type"
    )


def distinct_users(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate user rows on all columns, treating nulls as equal."""
    return Inputs(spark, source).users.distinct()


def formal_user_names(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each user row's last and first name, returning null if either is missing."""
    name = formal_name(col("last_name"), col("first_name"))
    return Inputs(spark, source).users.select("user_id", name.alias("formal_name"))


def shown_user_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user row's display name, falling back to its formal name."""
    return report.derive_user_names(Inputs(spark, source).users)


def combined_user_names(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each user's distinct names into the string shown in the report."""
    return report.assignee_names(Inputs(spark, source).users)


def _select_lookup_columns(tables: Inputs, *columns: str) -> DataFrame:
    enriched_tasks = tables.read(report.LOOKUPS_VIEW).selectExpr(
        "*", *report.LOOKUP_COLUMNS
    )
    return enriched_tasks.select("task_id", "generic_type", *columns)
