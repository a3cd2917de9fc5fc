"""The task report: every assignment with its assignee, subject, model and origin."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from countersign.functions.labels import first_matching_label
from countersign.functions.reviews import SIGNOFF_TASK
from countersign.functions.text import resolve_display_name
from countersign.operators.aggregates import concat_distinct
from countersign.operators.lookups import LookupRoute
from countersign.sources.inputs import Inputs, Source
from countersign.sources.publishing import publish_input_view
from countersign.sources.views import View, sql_literals

VIEW_NAME = "task_report"

# Values of generic_type, by task subject. For any other type, the subject is a model.
TOOL_TYPES = ("CUS", "CUS Submission")
TOOL_CHANGE = "CUS CR"
TOOL_ACTION = "CUS RAI"
ATTESTATION = "Attestation"
MIDC = "EST MIDC"
SUBMISSION_ITEM = "OI"
ORIGIN_KINDS = {"RAI": "rai", "RM": "rm"}

# The delimiter between a user's names, and the placeholder for a task with no subject.
NAME_SEPARATOR = " | "
NO_SUBJECT = "N/A"

# For these types the report treats tool_id as a model id, although it references a tool or cycle.
_MISROUTED_TYPES = (TOOL_CHANGE, ATTESTATION, MIDC)
_TYPES_WITH_SUBJECT = (
    *TOOL_TYPES,
    *_MISROUTED_TYPES,
    TOOL_ACTION,
    SUBMISSION_ITEM,
    SIGNOFF_TASK,
)

# Maps each task type to the inventory item kind of its subject.
_SUBJECT_KINDS = {
    **dict.fromkeys([*TOOL_TYPES, TOOL_CHANGE], "cus"),
    TOOL_ACTION: "cus_rai",
    ATTESTATION: "attestation",
    MIDC: "midc",
    SUBMISSION_ITEM: "oi",
}


def _build_case_branches(kinds: Mapping[str, str]) -> str:
    return " ".join(
        f"WHEN {sql_literals(key)} THEN '{kind}'" for key, kind in kinds.items()
    )


def _lookup_value_sql(lookup: str, column: str) -> str:
    """Build SQL for a lookup value. An ambiguous key raises an error only if a row uses it."""
    return f"if({lookup}_complaint IS NULL, {column}, raise_error({lookup}_complaint))"


LOOKUPS_VIEW = View.load(
    "task_lookups",
    Path(__file__).with_name("task_lookup_view.sql"),
    tool_action=sql_literals(TOOL_ACTION),
    misread=sql_literals(*_MISROUTED_TYPES),
    misread_kinds=sql_literals(
        *(_SUBJECT_KINDS[task_type] for task_type in _MISROUTED_TYPES)
    ),
    subject_kinds=_build_case_branches(_SUBJECT_KINDS),
    origin_kinds=_build_case_branches(ORIGIN_KINDS),
    complaint=sql_literals("A lookup found several rows with %s_id %s."),
)
# The report's last four columns, as expressions over LOOKUPS_VIEW.
LOOKUP_COLUMNS = (
    f"if(tool_id IS NOT NULL OR generic_type IN ({sql_literals(*_TYPES_WITH_SUBJECT)}), "
    f"{_lookup_value_sql('subject', 'subject_name')}, {sql_literals(NO_SUBJECT)}) AS tool_name",
    f"{_lookup_value_sql('model', 'found_model_id')} AS model_id",
    f"{_lookup_value_sql('origin', 'origin_id')} AS mrf_source_id",
    f"{_lookup_value_sql('origin', 'origin_type')} AS mrf_source_type",
)

# The report's two join inputs that do not depend on the assignments.
ENRICHED_TASKS_VIEW = View(
    "described_tasks",
    "SELECT t.*, y.task_type_id AS task_type_id1, y.* EXCEPT (task_type_id) "
    f"FROM ({LOOKUPS_VIEW.sql}) t JOIN {{task_types}} y ON y.task_type_id = t.task_type_id",
)
ASSIGNEE_NAMES_VIEW = View(
    "assignee_names",
    f"SELECT user_id, array_join(sort_array(collect_set(name)), '{NAME_SEPARATOR}') assigned_user "
    "FROM (SELECT *, coalesce(display_name, last_name || ' ' || first_name) name FROM {users}) "
    "WHERE name IS NOT NULL GROUP BY user_id",
)

_load_report_view = partial(
    View.load,
    VIEW_NAME,
    Path(__file__).with_name("task_view.sql"),
    looked_up_columns=", ".join(LOOKUP_COLUMNS),
)
REPORT = _load_report_view(
    described_tasks=ENRICHED_TASKS_VIEW.sql, assignee_names=ASSIGNEE_NAMES_VIEW.sql
)
# Variant of the report for callers that have precomputed those two inputs.
STAGED_REPORT_VIEW = _load_report_view(
    described_tasks="TABLE {described_tasks}", assignee_names="TABLE {assignee_names}"
)


def task_report(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the task report as the view ``task_report``.

    It has one row per assignment with a user, a known task and a known task type, including
    duplicates. Reading fails if a row's inventory lookup matches multiple items by kind and id.
    """
    return publish_input_view(Inputs(spark, source), REPORT)


def task_model_misroutes(spark: SparkSession, source: Source) -> DataFrame:
    """Find tasks for which the task report shows the wrong model.

    For three task types the report treats a tool or cycle id as a model id. This compares the
    reported model with the model of the task's actual subject; cycles have no model.
    """
    tables = Inputs(spark, source)
    models = tables.models.selectExpr(
        "model_id AS tool_id", "model_id AS reported_model_id"
    )
    tools = tables.tools.selectExpr("cus_id AS tool_id", "model_id")
    subject_model = when(_is_task_type(TOOL_CHANGE), col("model_id"))
    comparison_df = (
        tables.tasks.filter(_is_task_type(*_MISROUTED_TYPES))
        .join(models, "tool_id", "left")
        .join(tools, "tool_id", "left")
        .withColumn("subject_model_id", subject_model)
        .select("task_id", "generic_type", "reported_model_id", "subject_model_id")
    )
    return comparison_df.filter(
        ~col("reported_model_id").eqNullSafe(col("subject_model_id"))
    )


def assignments_missing_from_report(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct assignments excluded from the task report, with the reason.

    Every assignment is either here or in the report. The ``reason`` is the first of
    no_user, unknown_task and unknown_task_type that applies.
    """
    tables = Inputs(spark, source)
    task_types = tables.task_types.selectExpr("task_type_id", "true AS has_type")
    tasks = tables.tasks.join(task_types, "task_type_id", "left").withColumn(
        "has_task", lit(True)
    )
    reason = first_matching_label(
        {
            "no_user": col("user_id").isNull(),
            "unknown_task": col("has_task").isNull(),
            "unknown_task_type": col("has_type").isNull(),
        }
    )
    return (
        tables.assignments.join(tasks, "task_id", "left")
        .select("task_user_id", "task_id", "user_id", reason.alias("reason"))
        .dropna(subset=["reason"])
        .distinct()
    )


def build_task_report(tables: Inputs) -> DataFrame:
    """Build the task report from the given tables."""
    return tables.read(REPORT)


def derive_user_names(users: DataFrame) -> DataFrame:
    """Derive a nullable display ``name`` for each user row."""
    name = resolve_display_name(
        col("display_name"), col("last_name"), col("first_name")
    )
    return users.select("user_id", name.alias("name"))


def assignee_names(users: DataFrame) -> DataFrame:
    """Return one row per user, with their distinct names concatenated as ``assigned_user``."""
    names = concat_distinct(col("name"), NAME_SEPARATOR)
    return derive_user_names(users).groupBy("user_id").agg(names.alias("assigned_user"))


def build_model_route(tables: Inputs) -> LookupRoute:
    """Build the lookup route from a task to the model referenced by ``tool_id``."""
    column_mapping = {"tool_name": "model_name", "model_id": "model_id"}
    return LookupRoute("tool_id", tables.models, "model_id", column_mapping)


def build_tool_action_route(tables: Inputs) -> LookupRoute:
    """Build the lookup route from a task to a tool, via the action referenced by ``generic_id``."""
    actions_with_tools = tables.tool_actions.join(tables.tools, "cus_id", "left")
    column_mapping = {"tool_name": "tool_name", "model_id": "model_id"}
    return LookupRoute(
        "generic_id",
        actions_with_tools,
        "cus_rai_id",
        column_mapping,
        _is_task_type(TOOL_ACTION),
    )


def get_first_submission_models(tables: Inputs) -> DataFrame:
    """Return each submission's linked model with the lowest id, ignoring orphaned links."""
    return (
        tables.submission_models.dropna()
        .join(tables.models, "model_id", "semi")
        .groupBy("submission_id")
        .agg(F.min("model_id").alias("model_id"))
        .join(tables.models, "model_id")
        .select("submission_id", "model_id", "model_name")
    )


def _is_task_type(*task_types: str) -> Column:
    return col("generic_type").isin(*task_types)
