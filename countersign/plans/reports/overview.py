"""Per-model summary of the published sign-off and task reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from countersign.functions.reviews import is_open_task
from countersign.plans.reports import signoff, tasks
from countersign.sources.inputs import Source


def model_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Count the reviews, platforms, tasks and assignees of each model across both reports.

    All counts are distinct counts. A model that appears in only one report gets zeros for the
    other report's counts.
    """
    signoff_view = signoff.signoff_report(spark, source)
    task_view = tasks.task_report(spark, source)

    # Each report row holds two entities to count. Unpivoting them lets all six counts share one
    # scan of the reports and one deduplication.
    review_entities = signoff_view.select(
        "model_id",
        _explode_entities(
            ("review", "dsr_id", col("mrm_acknowledgement") == "Y"),
            ("platform", "production_platform", lit(False)),
        ),
    )
    task_entities = task_view.select(
        "model_id",
        _explode_entities(
            ("task", "task_id", is_open_task()), ("assignee", "user_id", lit(False))
        ),
    )
    entities = (
        review_entities.union(task_entities)
        .dropna(subset=["model_id", "thing"])
        .distinct()
    )
    kind, is_flagged = col("kind"), col("marked")
    return entities.groupBy("model_id").agg(
        count_if(kind == "review").alias("reviews"),
        count_if((kind == "review") & is_flagged).alias("acknowledged_reviews"),
        count_if(kind == "platform").alias("platforms"),
        count_if(kind == "task").alias("tasks"),
        count_if((kind == "task") & is_flagged).alias("open_tasks"),
        count_if(kind == "assignee").alias("assignees"),
    )


def _explode_entities(*entities: tuple[str, str, Column]) -> Column:
    """Generate one row per entity, each given as a (kind, id column, flag) tuple."""
    entity_structs = [
        struct(
            lit(kind).alias("kind"),
            col(id_col).cast("string").alias("thing"),
            flag.alias("marked"),
        )
        for kind, id_col, flag in entities
    ]
    return inline(array(*entity_structs))
