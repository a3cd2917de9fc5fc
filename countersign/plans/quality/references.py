"""Referential integrity and consistency checks for tables without foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from countersign.functions.labels import yes_no
from countersign.functions.reviews import in_progress
from countersign.operators.aggregates import reindex_by_labels
from countersign.operators.changes import union_all
from countersign.plans.reports.tasks import SUBMISSION_ITEM
from countersign.sources.inputs import Inputs, Source

# Joins used by both reports, as child table -> {foreign key column: parent table}.
REFERENCES = {
    "reviews": {
        "fact_dsr.model_id": "models",
        "fact_dsr.source_id": "submissions",
        "fact_dsr.dsr_status_id": "statuses",
        "fact_dsr.dsr_reviewer_id": "users",
    },
    "associations": {"rel_dsr_association.dsr_id": "reviews"},
    "platform_links": {
        "rel_dsr_platform.dsr_id": "reviews",
        "rel_dsr_platform.fact_sys_id": "implementations",
    },
    "child_links": {
        "rel_dsr_ims_association.dsr_id": "reviews",
        "rel_dsr_ims_association.ims_model_number_child": "models",
    },
    "tasks": {"fact_task.task_type_id": "task_types"},
    "assignments": {"rel_task_user.task_id": "tasks", "rel_task_user.user_id": "users"},
}
_PARENT_KEYS = {
    "models": "model_id",
    "submissions": "submission_id",
    "statuses": "dsr_status_id",
    "users": "user_id",
    "reviews": "dsr_id",
    "implementations": "fact_impl_sys_id",
    "task_types": "task_type_id",
    "tasks": "task_id",
}


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned foreign keys in the joins used by both reports.

    Each table is scanned once and reduced to its distinct keys, which are checked in a single join.
    """
    tables = Inputs(spark, source)
    foreign_keys = union_all(
        _unpivot_references(getattr(tables, child), parents)
        for child, parents in REFERENCES.items()
    )
    parent_keys = union_all(
        getattr(tables, parent).select(
            lit(parent).alias("parent"), col(key).alias("value")
        )
        for parent, key in _PARENT_KEYS.items()
    )
    key_counts = foreign_keys.groupBy("reference_name", "parent", "value").count()
    distinct_parent_keys = parent_keys.distinct().withColumn("known", lit(True))
    is_null = col("value").isNull()
    is_orphan = ~is_null & col("known").isNull()
    metrics = (
        key_counts.join(distinct_parent_keys, ["parent", "value"], "left")
        .groupBy("reference_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )
    reference_names = [name for parents in REFERENCES.values() for name in parents]
    return reindex_by_labels(reference_names, "reference_name", metrics).fillna(0)


def ambiguous_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Find referenced lookup keys that match more than one row.

    The task report picks one model when a submission has several. The sign-off report fans out
    when a user has multiple rows.
    """
    tables = Inputs(spark, source)
    model_links = tables.submission_models.distinct().join(
        tables.models, "model_id", "semi"
    )
    tasks = tables.tasks.filter(col("generic_type") == SUBMISSION_ITEM)
    ambiguous_submissions = _find_ambiguous_keys(
        "oi_model", model_links.select("submission_id"), tasks.select("tool_id")
    )
    ambiguous_reviewers = _find_ambiguous_keys(
        "reviewer",
        tables.users.select("user_id"),
        tables.reviews.select("dsr_reviewer_id"),
    )
    return ambiguous_submissions.union(ambiguous_reviewers)


def stale_copied_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Find denormalized statuses and flags that do not match their source table."""
    tables = Inputs(spark, source)
    submission_associations = tables.associations.filter(
        col("entity_type") == "Submission"
    )
    in_progress_flag = yes_no(in_progress(col("submission_status")))
    comparisons = {
        "dsr_status": (
            tables.reviews.select("dsr_id", "dsr_status_id", "dsr_status"),
            tables.statuses.select("dsr_status_id", "dsr_status"),
        ),
        "ait": (
            tables.platform_links.select("id", "fact_sys_id", "ait"),
            tables.implementations.select("fact_impl_sys_id", "ait"),
        ),
        "entity_in_progress": (
            submission_associations.select("id", "entity_id", "entity_in_progress"),
            tables.submissions.select("submission_id", in_progress_flag),
        ),
    }
    return union_all(
        _find_stale_copies(field, *dfs) for field, dfs in comparisons.items()
    )


def _unpivot_references(df: DataFrame, parents: Mapping[str, str]) -> DataFrame:
    reference_structs = [
        struct(
            lit(name).alias("reference_name"),
            lit(parent).alias("parent"),
            col(name.split(".")[1]).alias("value"),
        )
        for name, parent in parents.items()
    ]
    return df.select(inline(array(*reference_structs)))


def _find_ambiguous_keys(
    lookup_name: str, lookup_keys: DataFrame, referenced_keys: DataFrame
) -> DataFrame:
    def count_by_key(keys: DataFrame, alias: str) -> DataFrame:
        return keys.toDF("key_id").groupBy("key_id").agg(count("*").alias(alias))

    duplicate_keys = count_by_key(lookup_keys, "candidates").filter(
        col("candidates") > 1
    )
    ambiguous_keys = duplicate_keys.join(
        count_by_key(referenced_keys, "uses"), "key_id"
    )
    return ambiguous_keys.select(lit(lookup_name).alias("lookup_name"), "*")


def _find_stale_copies(
    field: str, denormalized_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    return (
        denormalized_df.toDF("row_id", "key", "stored_value")
        .join(source_df.toDF("key", "current_value"), "key")
        .filter(col("stored_value") != col("current_value"))
        .select(
            lit(field).alias("field_name"), "row_id", "stored_value", "current_value"
        )
    )
