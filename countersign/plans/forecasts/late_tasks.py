"""Predict which tasks will miss their due date."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log1p

from countersign.functions.times import days_between, time_literal
from countersign.sources.folders import escape_glob
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize, scratch_folder

_FEATURE_COLUMNS = ["task_type", "workflow_type", "log_days_allowed"]
_NUM_HASHED_FEATURES = 1 << 16


def predict_late_tasks(
    spark: SparkSession, source: Source, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Predict the probability that each task starting on or after ``cutoff`` finishes late.

    Trains a logistic regression on tasks finished before ``cutoff``, using features known at task
    start: type, workflow and time allowed. Tasks with the same features and label are aggregated
    into one weighted row, so the table is scanned once regardless of the number of iterations.
    """
    tasks = _with_features(Inputs(spark, source))
    start = col("start_date")
    end = col("end_date")
    cutoff_time = time_literal(cutoff)
    scoring_data = tasks.filter(start >= cutoff_time).select(
        "task_id", *_FEATURE_COLUMNS
    )
    training_data = materialize(
        tasks.filter((start < cutoff_time) & (end < cutoff_time))
        .groupBy(
            *_FEATURE_COLUMNS, (end > col("due_date")).cast("double").alias("label")
        )
        .count()
    )

    label_counts = dict(training_data.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        base_rate = (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        return scoring_data.select("task_id", lit(base_rate).alias("late_probability"))

    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    estimator = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4)
    model = _strip_training_summary(
        spark, estimator.fit(hasher.transform(training_data))
    )
    predictions = model.transform(hasher.transform(scoring_data))
    return predictions.select(
        "task_id", vector_to_array("probability")[1].alias("late_probability")
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session, which cannot be serialized into a Spark task once it has
    observed any metric. Writes to stored tables observe metrics.
    """
    folder = scratch_folder(spark, "model")
    model.write().session(spark).save(folder)
    return LogisticRegressionModel.read().session(spark).load(escape_glob(folder))


def _with_features(tables: Inputs) -> DataFrame:
    days_allowed = greatest(days_between(col("start_date"), col("due_date")), lit(0.0))
    return (
        tables.tasks.dropna(subset=["start_date", "due_date"])
        .join(tables.task_types, "task_type_id", "left")
        .withColumn("task_type", col("task_type_id").cast("string"))
        .withColumn("log_days_allowed", F.round(log1p(days_allowed), 1))
    )
