"""Single-table data quality checks: key uniqueness, required columns and column profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, when
from pyspark.sql.types import StringType

from countersign.operators import constraints
from countersign.operators.aggregates import reindex_by_labels
from countersign.operators.changes import union_all
from countersign.schemas import ASSIGNMENTS, REVIEW_RECORD, REVIEWS, USERS, WIDE_ID_TYPE
from countersign.sources.inputs import Inputs, Source


def check_unique(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate user, assignment and review ids, including incoming reviews in the inbox."""
    tables = Inputs(spark, source)
    incoming_reviews = constraints.accepted(tables.inbox, REVIEW_RECORD.pick("dsr_id"))
    checks = [
        (USERS.name, "user_id", tables.users, None),
        (ASSIGNMENTS.name, "task_user_id", tables.assignments, None),
        (REVIEWS.name, "dsr_id", tables.reviews, incoming_reviews),
    ]
    return union_all(
        constraints.find_duplicate_keys(existing, [key], incoming).select(
            lit(table_name).alias("table_name"),
            col(key).cast(WIDE_ID_TYPE).alias("key_value"),
            "stored_rows",
            "incoming_rows",
        )
        for table_name, key, existing, incoming in checks
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming review records with nulls in required columns, listing those columns."""
    violations = constraints.find_null_violations(
        Inputs(spark, source).inbox, REVIEW_RECORD
    )
    return violations.select("record_id", "missing_columns", "missing_count").distinct()


def review_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every review column: null count, distinct count and maximum string length."""
    return profile_columns(Inputs(spark, source).reviews)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact counts per column of a flat DataFrame, using a single scan."""
    col_name = col("column_name")
    value = col("value")
    frequency = col("count")
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    string_df = df.select([col(column).cast("string") for column in df.columns])
    value_counts = (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy(col_name, value)
        .count()
    )
    profiles = value_counts.groupBy(col_name).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency)).alias("null_count"),
        count(value).alias("distinct_count"),
        F.max(when(col_name.isin(string_cols), length(value))).alias("max_length"),
    )
    reindexed = reindex_by_labels(df.columns, "column_name", profiles)
    return reindexed.fillna(0, ["row_count", "null_count", "distinct_count"])
