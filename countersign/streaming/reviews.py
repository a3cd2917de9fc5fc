"""Streaming jobs for incoming review records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, when

from countersign.functions.times import hours_between, parse_time
from countersign.operators import constraints
from countersign.operators.changes import union_all
from countersign.plans.loading.inbox import INVALID_TABLE, get_latest_records
from countersign.schemas import INBOX, REVIEW_RECORD
from countersign.sources.inputs import Inputs, Source
from countersign.sources.stored import StoredTable
from countersign.streaming.runner import (
    BATCH_BYTES,
    TableStream,
    run_available_now,
    job_folder,
)

LATE_AFTER_HOURS = 24


def stream_review_merge(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert the latest record for each review and quarantine invalid records.

    A late or duplicate record never overwrites a newer one.
    """
    inbox = Inputs(spark, source).stream(INBOX, batch_bytes)
    job_dir = job_folder(spark, output_dir, "review_merge")
    invalid_df = constraints.find_rejected_rows(inbox, REVIEW_RECORD)
    quarantine = StoredTable(spark, job_dir, INVALID_TABLE)

    def exclude_quarantined(batch_df: DataFrame) -> DataFrame:
        return quarantine.missing(batch_df, ["record_id"]).distinct()

    return run_available_now(
        TableStream(
            get_latest_records(inbox),
            StoredTable(spark, job_dir, "reviews"),
            keys=["dsr_id"],
        ),
        TableStream(invalid_df, quarantine, finish=exclude_quarantined),
    )


def stream_inbox_quality(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain daily counts of inbox deliveries and of distinct, invalid and late records."""
    delay_hours = hours_between(
        parse_time(col("updated_date_time")), col("received_at")
    )
    inbox = Inputs(spark, source).stream(INBOX, batch_bytes)
    deliveries = inbox.select(
        col("received_at").cast("date").alias("received_day"),
        "record_id",
        constraints.is_valid(REVIEW_RECORD).alias("is_valid"),
        (delay_hours > LATE_AFTER_HOURS).alias("is_late"),
    )
    # Records are deduplicated across batches. Markers carry the batch timestamp, so they always count.
    delivery_markers = deliveries.select(
        "received_day", current_timestamp().alias("tallied_at")
    )
    new_rows = _deduplicate_stream(union_all([deliveries, delivery_markers]))
    days = StoredTable(spark, job_folder(spark, output_dir, "inbox_quality"), "days")
    return run_available_now(
        TableStream(
            new_rows,
            days,
            keys=["received_day"],
            finish=partial(_update_daily_totals, days),
        )
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in its first micro-batch, with its count in that batch as ``copies``.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines
    them before the shuffle. A row is new if all of its occurrences have the same batch timestamp.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(stream.columns)
        .agg(count("*").alias("copies"), is_new.alias("is_new"))
        .filter("is_new")
    )


def _update_daily_totals(days: StoredTable, news: DataFrame) -> DataFrame:
    """Return the stored daily totals plus a micro-batch's record and delivery counts."""
    batch_counts = news.groupBy("received_day").agg(
        F.sum(when(col("tallied_at").isNotNull(), col("copies"))).alias("deliveries"),
        count("record_id").alias("records"),
        count_if(~col("is_valid")).alias("invalid_records"),
        count_if(col("is_valid") & col("is_late")).alias("late_records"),
    )
    if not days.exists():
        return batch_counts
    totals = [
        F.sum(name).alias(name)
        for name in batch_counts.columns
        if name != "received_day"
    ]
    return batch_counts.union(days.read()).groupBy("received_day").agg(*totals)
