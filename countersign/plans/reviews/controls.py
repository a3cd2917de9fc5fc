"""Audit controls over the active reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    row_number,
    sha2,
    substring,
    trim,
    when,
)

from countersign.functions.labels import first_matching_label, is_true
from countersign.functions.reviews import in_progress, is_active, is_signoff_task
from countersign.operators.joins import join_summary
from countersign.plans.reports.signoff import (
    get_implementation_platforms,
    with_submission,
)
from countersign.sources.inputs import Inputs, Source

DEVELOPER_ROLE = "DEV"

# Pairs of review roles that must be held by different users.
CONFLICTING_ROLE_PAIRS = {
    "submitter_reviews": ("dsr_submitter_id", "dsr_reviewer_id"),
    "submitter_acknowledges": ("dsr_submitter_id", "dsr_acknowledge_by"),
    "reviewer_acknowledges": ("dsr_reviewer_id", "dsr_acknowledge_by"),
}

# Hashes are uniform, so their leading hex digits split any group into 4,096 even, ordered bins.
_BIN_DIGITS = 3


def early_deployment_exceptions(spark: SparkSession, source: Source) -> DataFrame:
    """List pre-approval model deployments that are undeclared or lack an accepted rationale."""
    tables = Inputs(spark, source)
    deployed_reviews = tables.reviews.filter(is_active()).dropna(
        subset=["actual_deployment_date"]
    )
    is_declared = is_true(col("deployment_prior_to_approval") == "Y")
    finding = first_matching_label(
        {
            "no_rationale": is_declared & ~is_true(trim("rationale") != ""),
            "not_accepted": is_declared
            & ~is_true(col("mrm_acceptance_of_rationale") == "Y"),
            "undeclared": ~is_declared & in_progress(col("submission_status")),
        }
    )
    return (
        with_submission(deployed_reviews, tables)
        .select(
            "dsr_id", "model_id", "actual_deployment_date", finding.alias("finding")
        )
        .dropna(subset=["finding"])
    )


def unreviewed_implementations(spark: SparkSession, source: Source) -> DataFrame:
    """List the implementations that no active review covers through an active platform link.

    Implementations flagged as predating the sign-off process are exempt.
    """
    tables = Inputs(spark, source)
    reviewed_ids = (
        tables.platform_links.filter(is_active())
        .join(tables.reviews.filter(is_active()), "dsr_id", "semi")
        .selectExpr("fact_sys_id AS fact_impl_sys_id")
        .distinct()
    )
    unreviewed_df = tables.implementations.filter(~is_true(col("pre_dsr") == "Y")).join(
        reviewed_ids, "fact_impl_sys_id", "anti"
    )
    return get_implementation_platforms(tables.replace(implementations=unreviewed_df))


def duty_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find segregation-of-duties violations, where one user holds conflicting roles on a review.

    In addition to the review's own role pairs, the reviewer must not be a developer on its tasks.
    """
    tables = Inputs(spark, source)
    developers = (
        tables.assignments.filter(col("role_type_code") == DEVELOPER_ROLE)
        .join(tables.tasks.filter(is_signoff_task()), "task_id")
        .selectExpr(
            "generic_id AS dsr_id",
            "user_id AS dsr_reviewer_id",
            "user_id AS developer_id",
        )
        .distinct()
    )
    role_pairs = {
        **CONFLICTING_ROLE_PAIRS,
        "reviewer_develops": ("dsr_reviewer_id", "developer_id"),
    }
    conflict_cols = [
        when(col(left_col) == col(right_col), col(left_col)).alias(conflict_type)
        for conflict_type, (left_col, right_col) in role_pairs.items()
    ]
    return (
        tables.reviews.filter(is_active())
        .join(developers, ["dsr_id", "dsr_reviewer_id"], "left")
        .select("dsr_id", *conflict_cols)
        .unpivot("dsr_id", list(role_pairs), "conflict_type", "user_id")
        .dropna(subset=["user_id"])
    )


def review_audit_sample(
    spark: SparkSession, source: Source, percent: int = 5, seed: str = "audit"
) -> DataFrame:
    """Return a reproducible stratified sample of active reviews: ``percent`` per status, rounded up.

    Reviews are ranked by the SHA-256 of ``<seed>:<dsr_id>`` and the lowest hashes are selected.
    Counting rows per hash bin first means only bins within the quota are sorted, each separately.
    """
    sample_hash = sha2(concat(lit(f"{seed}:"), col("dsr_id").cast("string")), 256)
    hashed_reviews = (
        Inputs(spark, source)
        .reviews.filter(is_active())
        .select("dsr_id", "dsr_status_id", "model_id", sample_hash.alias("lot"))
        .withColumn("bin", substring("lot", 1, _BIN_DIGITS))
    )
    bin_keys = ["dsr_status_id", "bin"]
    status_window = Window.partitionBy("dsr_status_id")
    bin_size = count("*")
    bins = hashed_reviews.groupBy(bin_keys).agg(
        F.sum(bin_size).over(status_window).alias("group_size"),
        (F.sum(bin_size).over(status_window.orderBy("bin")) - bin_size).alias(
            "in_earlier_bins"
        ),
    )

    def is_within_quota(preceding_count: Column) -> Column:
        return preceding_count * 100 < col("group_size") * percent

    bin_offset = col("in_earlier_bins")
    rank_in_bin = row_number().over(Window.partitionBy(bin_keys).orderBy("lot"))
    return (
        join_summary(
            hashed_reviews, bins.filter(is_within_quota(bin_offset)), bin_keys, "inner"
        )
        .withColumn("drawn", is_within_quota(bin_offset + rank_in_bin - 1))
        .filter("drawn")
        .select("dsr_id", "dsr_status_id", "model_id", "group_size")
    )
