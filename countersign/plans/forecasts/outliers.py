"""Outlier detection for reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    lit,
    log,
    log2,
    signum,
    sort_array,
    struct,
)

from countersign.functions.labels import is_true
from countersign.functions.times import days_between
from countersign.operators.aggregates import count_by_key
from countersign.operators.ordered import with_row_numbers
from countersign.plans.forecasts.features import LINK_COUNT_COLUMNS, with_link_counts
from countersign.plans.reviews.controls import CONFLICTING_ROLE_PAIRS
from countersign.plans.reviews.timing import STAGES
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize

_DURATION_INTERVALS = {
    **STAGES,
    "slip": ("target_deployment_date", "actual_deployment_date"),
}
_OUTPUT_COLUMNS = ["dsr_id", "model_id", "is_active"]


def unusual_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all reviews by an outlier score based on their timing, participants and links.

    Uses the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Each feature is
    binned and contributes ln(largest bin count / count of the review's bin). Null features
    contribute nothing. ``reasons`` lists the features with a positive contribution, rarest first.
    """
    reviews = materialize(_build_binned_features(Inputs(spark, source)))
    feature_bins = reviews.unpivot(_OUTPUT_COLUMNS, None, "signal", "band").dropna(
        subset=["band"]
    )

    # Bins double in width, so this has at most 130 rows per feature and can be broadcast.
    max_bin_count = F.max(count("*")).over(Window.partitionBy("signal"))
    bin_scores = feature_bins.groupBy("signal", "band").agg(
        log(max_bin_count / count("*")).alias("rarity")
    )

    # A review has one row per feature. Summing in sorted order keeps the score deterministic.
    feature_scores = sort_array(collect_list(struct("rarity", "signal")), asc=False)
    positive_scores = F.filter(feature_scores, lambda feature: feature["rarity"] > 0)
    score = aggregate(
        positive_scores["rarity"], lit(0.0), lambda acc, rarity: acc + rarity
    )
    reasons = array_join(positive_scores["signal"], ",")
    scored_reviews = (
        feature_bins.join(broadcast(bin_scores), ["signal", "band"])
        .groupBy(_OUTPUT_COLUMNS)
        .agg(score.alias("score"), reasons.alias("reasons"))
    )
    ranked_reviews = with_row_numbers(
        scored_reviews, [desc("score"), "dsr_id"], "audit_rank"
    )
    return ranked_reviews.select("audit_rank", *scored_reviews.columns)


def _build_binned_features(tables: Inputs) -> DataFrame:
    reviews = with_link_counts(tables.reviews, tables)
    caseload_keys = {
        "reviewer_caseload": ["dsr_reviewer_id"],
        "same_pair_reviews": ["dsr_submitter_id", "dsr_reviewer_id"],
    }
    for name, key_columns in caseload_keys.items():
        reviews = count_by_key(reviews, tables.reviews, key_columns, name)

    features = {
        name: _log_scale_bin(col(name))
        for name in [*LINK_COUNT_COLUMNS, *caseload_keys]
    }
    for name, (start, end) in _DURATION_INTERVALS.items():
        features[f"{name}_days"] = _log_scale_bin(days_between(col(start), col(end)))
    for name, (first_role, second_role) in CONFLICTING_ROLE_PAIRS.items():
        features[name] = is_true(col(first_role) == col(second_role)).cast("int")
    return reviews.withColumns(features).select(*_OUTPUT_COLUMNS, *features)


def _log_scale_bin(value: Column) -> Column:
    """Return a signed log2 bin index; bins double in width away from zero in both directions."""
    return (signum(value) * ceil(log2(F.abs(value) + 1))).cast("int")
