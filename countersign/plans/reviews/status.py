"""Status metrics for active reviews by model, platform and release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    struct,
    trim,
    upper,
)

from countersign.functions.labels import first_matching_label
from countersign.functions.reviews import is_active, is_complete
from countersign.functions.times import calendar_days_between
from countersign.operators.changes import union_all
from countersign.plans.reports.signoff import (
    get_covered_models,
    get_review_platforms,
    with_status,
)
from countersign.sources.inputs import Inputs, Source


def model_signoff_status(spark: SparkSession, source: Source) -> DataFrame:
    """For every model, count the active reviews that cover it, and show the latest one."""
    tables = Inputs(spark, source)
    reviews = _get_active_reviews(tables).withColumnRenamed("model_id", "own_model_id")
    latest_review = F.max(struct("audit_created_date_time", "dsr_id", "dsr_status"))
    coverage = (
        get_covered_models(tables)
        .join(reviews, "dsr_id")
        .groupBy("model_id")
        .agg(
            count("*").alias("reviews"),
            count_if(col("model_id") == col("own_model_id")).alias("own_reviews"),
            count_if(is_complete(col("dsr_status"))).alias("complete_reviews"),
            latest_review["dsr_id"].alias("latest_dsr_id"),
            latest_review["dsr_status"].alias("latest_status"),
        )
    )
    models = tables.models.join(coverage, "model_id", "left")
    return models.fillna(0, ["reviews", "own_reviews", "complete_reviews"])


def platform_status_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Count active reviews and their models by platform and status, with subtotals and a total.

    A review on several platforms counts once per platform, and once in the grand total.
    """
    tables = Inputs(spark, source)
    reviews = _get_active_reviews(tables).select("dsr_id", "model_id", "dsr_status")
    platforms = (
        get_review_platforms(tables).select("dsr_id", "production_platform").distinct()
    )
    counts = [count("*").alias("reviews"), count_distinct("model_id").alias("models")]

    group_cols = ["production_platform", "dsr_status"]
    grain = first_matching_label(
        {"platform": grouping("dsr_status") == 1}, otherwise="detail"
    )
    by_platform = (
        platforms.join(reviews, "dsr_id")
        .groupingSets([group_cols, ["production_platform"]], *group_cols)
        .agg(grain.alias("grain"), *counts)
    )
    total = reviews.agg(lit("total").alias("grain"), *counts)
    return union_all([by_platform, total]).select(
        "grain", *group_cols, "reviews", "models"
    )


def release_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Count the active reviews that are complete, deployed and late for each release.

    Release names are entered manually, so they are trimmed and uppercased before grouping.
    """
    deployed_at = col("actual_deployment_date")
    slip_days = calendar_days_between(col("target_deployment_date"), deployed_at)
    return (
        _get_active_reviews(Inputs(spark, source))
        .withColumn("release_name", upper(trim("release_identifier")))
        .filter(col("release_name") != "")
        .groupBy("release_name")
        .agg(
            count("*").alias("reviews"),
            count_if(is_complete(col("dsr_status"))).alias("complete_reviews"),
            count(deployed_at).alias("deployed_reviews"),
            count_if(slip_days > 0).alias("late_reviews"),
            F.max(slip_days).alias("max_slip_days"),
        )
    )


def _get_active_reviews(tables: Inputs) -> DataFrame:
    return with_status(tables.reviews.filter(is_active()), tables)
