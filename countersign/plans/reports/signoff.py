"""The sign-off report: active reviews by covered model, associated entity and platform."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
)

from countersign.functions.labels import first_matching_label
from countersign.functions.reviews import (
    ACTIVE,
    AWAITING_ACKNOWLEDGEMENT,
    COMPLETE,
    IN_PROGRESS_STATUSES,
    is_active,
)
from countersign.operators.joins import pad_children
from countersign.sources.inputs import Inputs, Source
from countersign.sources.publishing import publish_input_view
from countersign.sources.views import View, sql_literals

# The condition that sets each report flag to Y. A null condition gives N.
_FLAG_CONDITIONS = {
    "is_source": "model_id = submission_model_id AND entity_id = source_id",
    "entity_in_progress": f"submission_status IN ({sql_literals(*IN_PROGRESS_STATUSES)})",
    "dsr_reviewer_approval": f"dsr_status IN ({sql_literals(AWAITING_ACKNOWLEDGEMENT, COMPLETE)})",
    "mrm_acknowledgement": f"dsr_status = {sql_literals(COMPLETE)}",
}
# SQL for the derived columns, shared by the view and the DataFrame helpers. An implementation
# that is not a registered system uses its own non_ait_platform value.
_DERIVED_EXPRESSIONS = {
    name: f"if({condition}, 'Y', 'N')" for name, condition in _FLAG_CONDITIONS.items()
} | {"production_platform": "if(ait = 'N', non_ait_platform, system_name)"}

VIEW_NAME = "signoff_report"
COVERAGE_VIEW = View.load(
    "review_coverage", Path(__file__).with_name("coverage_view.sql")
)
REPORT_VIEW = View.load(
    VIEW_NAME,
    Path(__file__).with_name("signoff_view.sql"),
    active=sql_literals(ACTIVE),
    # Number of buckets used to count a review's values, which caps the summary rows per review.
    lots="16384",
    **_DERIVED_EXPRESSIONS,
)

# The report's columns after view_id, in order.
COLUMNS = (
    "dsr_id",
    "entity_type",
    "entity_id",
    "model_id",
    "model_name",
    "is_source",
    "association_date",
    "entity_in_progress",
    "title",
    "production_platform",
    "deployment_prior_to_approval",
    "rationale",
    "implementation_testing_due_date",
    "target_deployment_date",
    "actual_deployment_date",
    "release_identifier",
    "dsr_reviewer_name",
    "dsr_reviewer_approval",
    "mrm_acknowledgement",
    "dsr_status",
    "audit_creation_date",
    "audit_update_date",
    "audit_closure_date",
)

# Review table columns mapped to their aliases in the report.
REVIEW_COLUMN_ALIASES = {
    "dsr_title": "title",
    "impl_testing_due_date": "implementation_testing_due_date",
    "audit_created_date_time": "audit_creation_date",
    "updated_date_time": "audit_update_date",
    "dsr_closure_date": "audit_closure_date",
}


def signoff_report(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the sign-off report as the view ``signoff_report``.

    An active review has one row per combination of covered model, qualifying association, platform
    link and reviewer user row. Duplicates are kept, and ``view_id`` runs 1..N ordered by review.
    """
    return publish_input_view(Inputs(spark, source), REPORT_VIEW)


def reviews_missing_from_report(spark: SparkSession, source: Source) -> DataFrame:
    """List the reviews excluded from the sign-off report, with the reason.

    Every review is either here or in the report. The ``reason`` is the first requirement it fails.
    """
    tables = Inputs(spark, source)
    submission_models = with_submission(tables.reviews, tables).selectExpr(
        "dsr_id", "submission_model_id AS model_id"
    )
    eligible_models = (
        get_covered_models(tables)
        .union(submission_models)
        .distinct()
        .withColumn("matches", lit(True))
    )
    association_summary = (
        tables.associations.groupBy("dsr_id", "model_id")
        .agg(bool_or(is_active()).alias("active"))
        .join(eligible_models, ["dsr_id", "model_id"], "left")
        .groupBy("dsr_id")
        .agg(
            bool_or("active").alias("any_active"),
            count_if(col("active") & col("matches")).alias("matching_models"),
        )
    )
    reason = first_matching_label(
        {
            "inactive": ~is_active(),
            "no_association": col("any_active").isNull(),
            "no_active_association": ~col("any_active"),
            "no_model_match": col("matching_models") == 0,
        }
    )
    enriched_reviews = tables.reviews.join(association_summary, "dsr_id", "left")
    return enriched_reviews.select("dsr_id", "model_id", reason.alias("reason")).dropna(
        subset=["reason"]
    )


def build_signoff_report(tables: Inputs) -> DataFrame:
    """Build the report lazily from the given tables. ``view_id`` is computed only if it is read."""
    return tables.read(REPORT_VIEW)


def get_covered_models(tables: Inputs) -> DataFrame:
    """Return each review's own and child models, deduplicated. Keeps inactive and null children."""
    child_models = tables.child_links.selectExpr(
        "dsr_id", "ims_model_number_child AS model_id"
    )
    return tables.reviews.select("dsr_id", "model_id").union(child_models).distinct()


def join_qualifying_associations(reviews: DataFrame, tables: Inputs) -> DataFrame:
    """Return one row per review, covered ``model_id`` and qualifying active association.

    An association qualifies if it matches the covered model or the model of the review's
    submission. Exploding these one or two ids turns the OR condition into an equi-join on review
    and model, which avoids a cross product of each review's models and associations.
    """
    enriched_reviews = with_submission(reviews, tables).drop("model_id")
    eligible_model_ids = array_distinct(array("model_id", "submission_model_id"))
    associations = tables.associations.filter(is_active()).selectExpr(
        "dsr_id",
        "model_id AS associated_model_id",
        "id AS association_id",
        "entity_type",
        "entity_id",
        "association_date",
    )
    return (
        get_covered_models(tables)
        .join(enriched_reviews, "dsr_id")
        .withColumn("associated_model_id", explode(eligible_model_ids))
        .join(associations, ["dsr_id", "associated_model_id"])
        .withColumns(_build_derived_columns("is_source", "entity_in_progress"))
    )


def get_implementation_platforms(tables: Inputs) -> DataFrame:
    """Return the ``production_platform`` of each implementation, keyed by ``fact_sys_id``."""
    return (
        tables.implementations.join(tables.systems, "sys_id", "left")
        .withColumns(_build_derived_columns("production_platform"))
        .selectExpr("fact_impl_sys_id AS fact_sys_id", "production_platform")
    )


def get_review_platforms(tables: Inputs) -> DataFrame:
    """Return active and inactive platform links with names, and a null row per unlinked review."""
    links = tables.platform_links.selectExpr(
        "dsr_id", "id AS platform_link_id", "fact_sys_id"
    )
    enriched_links = links.join(
        get_implementation_platforms(tables), "fact_sys_id", "left"
    ).drop("fact_sys_id")
    return pad_children(enriched_links, tables.reviews, "dsr_id")


def with_status(reviews: DataFrame, tables: Inputs) -> DataFrame:
    """Replace the stored, possibly stale ``dsr_status`` by looking up ``dsr_status_id``."""
    status_names = tables.statuses.select("dsr_status_id", "dsr_status")
    return reviews.drop("dsr_status").join(status_names, "dsr_status_id", "left")


def with_reviewer_name(reviews: DataFrame, tables: Inputs) -> DataFrame:
    """Add ``dsr_reviewer_name``. The join fans out if a user has multiple rows."""
    reviewer_names = tables.users.selectExpr(
        "user_id AS dsr_reviewer_id", "full_name AS dsr_reviewer_name"
    )
    return reviews.join(reviewer_names, "dsr_reviewer_id", "left")


def approval_flags() -> dict[str, Column]:
    """Return the report's two Y/N columns derived from ``dsr_status``."""
    return _build_derived_columns("dsr_reviewer_approval", "mrm_acknowledgement")


def with_submission(reviews: DataFrame, tables: Inputs) -> DataFrame:
    """Add the model and status of each review's source submission."""
    submissions = tables.submissions.selectExpr(
        "submission_id AS source_id",
        "model_id AS submission_model_id",
        "submission_status",
    )
    return reviews.join(submissions, "source_id", "left")


def _build_derived_columns(*names: str) -> dict[str, Column]:
    return {name: expr(_DERIVED_EXPRESSIONS[name]) for name in names}
