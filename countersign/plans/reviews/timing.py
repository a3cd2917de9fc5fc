"""Duration, backlog and concurrency metrics for active reviews."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, when

from countersign.functions.reviews import is_active
from countersign.functions.times import month_start, seconds_between
from countersign.operators.changes import union_all
from countersign.operators.intervals import count_open_intervals
from countersign.operators.ordered import exact_quantiles
from countersign.sources.inputs import Inputs, Source

CREATED = "audit_created_date_time"
CLOSED = "dsr_closure_date"

# Maps each review stage to its start and end timestamp columns.
STAGES = {
    "prepare": (CREATED, "dsr_submission_date"),
    "deploy": ("dsr_submission_date", "actual_deployment_date"),
    "approve": ("actual_deployment_date", "dsr_reviewer_approval_date"),
    "close": ("dsr_reviewer_approval_date", CLOSED),
    "whole": (CREATED, CLOSED),
}


def review_stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, p90 and maximum duration of each stage by creation month.

    A stage is excluded if either timestamp is null or it ends before it starts.
    """
    duration_cols = [
        when(col(end) >= col(start), seconds_between(col(start), col(end))).alias(stage)
        for stage, (start, end) in STAGES.items()
    ]
    stage_durations = (
        get_dated_reviews(Inputs(spark, source))
        .select(month_start(col(CREATED)).alias("created_month"), *duration_cols)
        .unpivot("created_month", list(STAGES), "stage", "seconds")
    )
    quantiles = exact_quantiles(
        stage_durations,
        ["created_month", "stage"],
        "seconds",
        median_seconds=Fraction(1, 2),
        p90_seconds=Fraction(9, 10),
        max_seconds=Fraction(1),
    )
    return quantiles.withColumnRenamed("value_count", "reviews")


def review_backlog_daily(
    spark: SparkSession,
    source: Source,
    first_day: str = "2022-01-01",
    last_day: str = "2024-12-31",
) -> DataFrame:
    """Count the reviews opened, closed and still open on each day in a date range.

    Reviews that were closed before they were created are ignored.
    """
    start_date = lit(first_day).cast("date")
    end_date = lit(last_day).cast("date")
    reviews = get_dated_reviews(Inputs(spark, source))
    day = col("report_day")
    events = (
        reviews.filter(col(CLOSED).isNull() | (col(CLOSED) >= col(CREATED)))
        .select(col(CREATED).cast("date"), col(CLOSED).cast("date"))
        .unpivot([], [CREATED, CLOSED], "event", "report_day")
    )
    date_spine = spark.range(1).select(
        explode(sequence(start_date, end_date)).alias("report_day")
    )
    daily_counts = (
        union_all([events, date_spine])
        .filter(day <= end_date)
        .groupBy(day)
        .agg(
            count_if(col("event") == CREATED).alias("opened"),
            count_if(col("event") == CLOSED).alias("closed"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy(day))
    return daily_counts.withColumn("backlog", backlog).filter(day >= start_date)


def concurrent_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Count the other reviews of the same model that were open when each review was created."""
    reviews = get_dated_reviews(Inputs(spark, source))
    counts = count_open_intervals(reviews, ["model_id"], CREATED, CLOSED)
    includes_self = col(CLOSED).isNull() | (col(CLOSED) > col(CREATED))
    others_open = col("open_count") - includes_self.cast("int")
    return reviews.join(
        counts.withColumnRenamed("moment", CREATED), ["model_id", CREATED]
    ).select("dsr_id", "model_id", others_open.alias("others_open"))


def get_dated_reviews(tables: Inputs) -> DataFrame:
    """Return active reviews with a non-null creation timestamp."""
    return tables.reviews.filter(is_active() & col(CREATED).isNotNull())
