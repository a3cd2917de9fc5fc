"""Intermediate steps of the sign-off report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.reviews import is_active
from countersign.operators.changes import align_to_schema
from countersign.operators.joins import pad_children
from countersign.operators.ordered import with_row_numbers
from countersign.plans.reports import signoff
from countersign.schemas import REVIEWS
from countersign.sources.inputs import Inputs, Source
from countersign.sources.publishing import publish_persistent_views
from countersign.sources.scratch import output_folder


def typed_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Read the full review table, cast to its declared schema with 24-digit ids."""
    return align_to_schema(Inputs(spark, source).reviews, REVIEWS.widened().struct)


def review_headings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the review columns that the report renames, using their report aliases."""
    renamed_reviews = Inputs(spark, source).reviews.withColumnsRenamed(
        signoff.REVIEW_COLUMN_ALIASES
    )
    return renamed_reviews.select("dsr_id", *signoff.REVIEW_COLUMN_ALIASES.values())


def review_details(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each review with its status, reviewer, submission and model, where available."""
    tables = Inputs(spark, source)
    enriched_reviews = (
        tables.reviews.transform(signoff.with_status, tables)
        .transform(signoff.with_reviewer_name, tables)
        .transform(signoff.with_submission, tables)
    )
    return enriched_reviews.join(tables.models, "model_id", "left").select(
        "dsr_id", "dsr_status", "dsr_reviewer_name", "submission_status", "model_name"
    )


def review_approvals(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each review's approval and acknowledgement flags from its status."""
    tables = Inputs(spark, source)
    statuses = signoff.with_status(tables.reviews, tables).select(
        "dsr_id", "dsr_status"
    )
    return statuses.withColumns(signoff.approval_flags())


def review_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct models that each review covers: its own model and its child models."""
    return signoff.get_covered_models(Inputs(spark, source))


def numbered_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Assign row numbers 1..N to all (review, covered model) pairs for pagination."""
    return with_row_numbers(
        review_coverage(spark, source), ["dsr_id", "model_id"], "row_no"
    )


def publish_review_coverage(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the covered models and their names as the persistent view ``review_coverage``.

    The view tracks the underlying tables stored in ``output_dir`` and reads the others from the
    input.
    """
    folder = output_folder(spark, output_dir)
    (view,) = publish_persistent_views(
        Inputs(spark, source), folder, signoff.COVERAGE_VIEW
    )
    return spark.table(view)


def active_associations(spark: SparkSession, source: Source) -> DataFrame:
    """List the active associations."""
    return Inputs(spark, source).associations.filter(is_active())


def reviews_with_associations(spark: SparkSession, source: Source) -> DataFrame:
    """Join reviews to their active associations; unmatched reviews get one null-padded row."""
    reviews = Inputs(spark, source).reviews.select("dsr_id", "dsr_title")
    associations = active_associations(spark, source).selectExpr(
        "dsr_id", "id AS association_id", "entity_type", "entity_id"
    )
    return reviews.join(pad_children(associations, reviews, "dsr_id"), "dsr_id")


def shown_associations(spark: SparkSession, source: Source) -> DataFrame:
    """For each covered model, list the associations that reference it or the submission's model."""
    tables = Inputs(spark, source)
    associations = signoff.join_qualifying_associations(
        tables.reviews.filter(is_active()), tables
    )
    return associations.select(
        "dsr_id", "model_id", "association_id", "entity_type", "entity_id"
    )


def association_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag reported associations that are the review's submission, and if it is in progress."""
    tables = Inputs(spark, source)
    associations = signoff.join_qualifying_associations(
        tables.reviews.filter(is_active()), tables
    )
    return associations.select(
        "dsr_id", "model_id", "association_id", "is_source", "entity_in_progress"
    )


def platform_names(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each implementation's platform name from its own record or its listed system."""
    return signoff.get_implementation_platforms(Inputs(spark, source))


def reviews_with_platforms(spark: SparkSession, source: Source) -> DataFrame:
    """Join reviews to their platform links; unmatched reviews get one null-padded row."""
    tables = Inputs(spark, source)
    reviews = tables.reviews.select("dsr_id", "dsr_title")
    return reviews.join(signoff.get_review_platforms(tables), "dsr_id")
