"""Predict how long a review will take to close."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p

from countersign.functions.labels import is_true
from countersign.functions.times import days_between, time_literal
from countersign.plans.forecasts.features import LINK_COUNT_COLUMNS, with_link_counts
from countersign.plans.reviews.timing import CLOSED, CREATED, get_dated_reviews
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize

_NUMERIC_FEATURES = [
    *LINK_COUNT_COLUMNS,
    "has_source",
    "deployed_early",
    "deployed_in_turn",
]
_SOURCE_TYPE_HASH_BUCKETS = 32


def predict_review_duration(
    spark: SparkSession, source: Source, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Predict the duration in days of each review created on or after ``cutoff``.

    Fits a single-pass ridge regression of ln(1 + days) on the form fields and link counts of
    reviews closed before ``cutoff``. The log transform predicts a typical duration rather than a
    mean inflated by long-running reviews. Predictions are clamped to the observed range, and are 0
    if there is no training data.
    """
    reviews = materialize(_with_features(Inputs(spark, source)))
    cutoff_time = time_literal(cutoff)
    scoring_data = reviews.filter(col(CREATED) >= cutoff_time).drop(CLOSED)
    closed_reviews = reviews.filter(
        (col(CLOSED) >= col(CREATED)) & (col(CLOSED) < cutoff_time)
    )
    training_data = closed_reviews.withColumn(
        "label", log1p(days_between(col(CREATED), col(CLOSED)))
    )

    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_data.select(
            "dsr_id", expm1(lit(max_label or 0.0)).alias("predicted_days")
        )

    model = LinearRegression(solver="normal", regParam=0.001).fit(
        _vectorize_features(training_data)
    )
    clamped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    predictions = model.transform(_vectorize_features(scoring_data))
    return predictions.select(
        "dsr_id", expm1(clamped_prediction).alias("predicted_days")
    )


def _with_features(tables: Inputs) -> DataFrame:
    early_deployment_flag = col("deployment_prior_to_approval")
    return with_link_counts(get_dated_reviews(tables), tables).select(
        "dsr_id",
        CREATED,
        CLOSED,
        "source_type",
        *(log1p(name).alias(name) for name in LINK_COUNT_COLUMNS),
        col("source_id").isNotNull().alias("has_source"),
        is_true(early_deployment_flag == "Y").alias("deployed_early"),
        is_true(early_deployment_flag == "N").alias("deployed_in_turn"),
    )


def _vectorize_features(reviews: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=["source_type"],
        outputCol="source",
        numFeatures=_SOURCE_TYPE_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "source"], outputCol="features"
    )
    return assembler.transform(hasher.transform(reviews))
