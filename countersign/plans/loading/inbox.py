"""Ingest raw review records from the inbox into the typed review table.

Each record is a full row image of the ``REVIEW_RECORD`` columns. Records may arrive late or more
than once, and rows that share a ``record_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from countersign.functions.labels import first_matching_label
from countersign.operators import constraints
from countersign.operators.aggregates import last_per_key
from countersign.operators.changes import align_to_schema, union_all
from countersign.operators.joins import join_summary
from countersign.operators.ordered import (
    lead_value,
    lag_value,
    running_total,
    with_window_aggregates,
)
from countersign.schemas import REVIEW_RECORD, REVIEWS, WIDE_ID_TYPE
from countersign.session import run_concurrently
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import StoredTable, open_run

REJECTED_TABLE = "refused_records"
INVALID_TABLE = "invalid_records"
HISTORY_TABLE = "review_status_history"

# Loads and merges already enforce key uniqueness, so the table only validates non-key columns.
_RECORD_VALUE_COLUMNS = [
    name for name in REVIEW_RECORD.columns if name not in REVIEWS.key
]


def conform_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast raw records to the declared types, nulling invalid values and listing their columns."""
    records = Inputs(spark, source).inbox.drop("received_at").distinct()
    return constraints.cast_to_schema(records, REVIEW_RECORD)


def load_reviews(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Insert raw records that satisfy the review table's constraints and quarantine the rest.

    Existing rows are never overwritten. Returns each record's ``outcome`` (invalid, exists,
    repeated or loaded), plus the stored values for loaded records. Each record is processed once,
    so a rerun handles only new records.
    """
    tables = Inputs(spark, source)
    folder = output_folder(spark, output_dir)
    reviews = open_review_table(tables, folder)
    journal = StoredTable(spark, folder, "review_loads")
    quarantine = StoredTable(spark, folder, REJECTED_TABLE)
    insert_records(tables.inbox, reviews, journal, quarantine)

    rejected = quarantine.read().select("record_id", "outcome")
    accepted = (
        journal.read()
        .filter(col("outcome") == "loaded")
        .join(rejected, "record_id", "anti")
    )
    loaded = accepted.selectExpr("record_id", "outcome", "key AS dsr_id")
    return union_all(
        [rejected, loaded.join(reviews.read().select(REVIEW_RECORD.columns), "dsr_id")]
    )


def merge_review_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming changes into the review table, keeping the latest version of each review.

    Invalid records are quarantined. Returns the ``REVIEW_RECORD`` columns of every stored review,
    with the ``action`` taken: inserted, updated or kept.
    """
    tables = Inputs(spark, source)
    folder = output_folder(spark, output_dir)
    invalid = constraints.find_rejected_rows(tables.inbox, REVIEW_RECORD).distinct()
    reviews, _ = run_concurrently(
        spark,
        lambda: open_review_table(tables, folder),
        lambda: StoredTable(spark, folder, INVALID_TABLE).append_missing(
            invalid, ["record_id"]
        ),
    )
    actions = merge_records(tables.inbox, reviews)
    merged = reviews.read().select(REVIEW_RECORD.columns)
    return merged.join(actions, "dsr_id", "left").fillna({"action": "kept"})


def review_status_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build and store each review's status history (SCD Type 2) from the incoming changes.

    Periods use event time, not arrival time. The current period has a null ``valid_to``.
    """
    records = constraints.accepted(Inputs(spark, source).inbox, REVIEW_RECORD)
    statuses = (
        records.dropna(subset=["updated_date_time"])
        .groupBy("dsr_id", col("updated_date_time").alias("valid_from"))
        .agg(max_by("dsr_status_id", "record_id").alias("dsr_status_id"))
    )
    # Wrap the status in a struct to distinguish a null status from a missing previous record.
    status = struct("dsr_status_id")
    lagged = with_window_aggregates(
        statuses, ["dsr_id"], ["valid_from"], before=lag_value(status)
    )
    periods = with_window_aggregates(
        lagged.filter(~status.eqNullSafe(col("before"))).drop("before"),
        ["dsr_id"],
        ["valid_from"],
        period_no=running_total(lit(1)),
        valid_to=lead_value(col("valid_from")),
    )
    period_no = col("period_no").cast("int")
    history = StoredTable(spark, output_folder(spark, output_dir), HISTORY_TABLE)
    history.replace(
        periods.select("dsr_id", period_no, "dsr_status_id", "valid_from", "valid_to")
    )
    return history.read()


def open_review_table(tables: Inputs, folder: str) -> StoredTable:
    """Return the stored review table with 24-digit ids, seeding it from the input if absent."""
    table = StoredTable(tables.spark, folder, REVIEWS.name)
    schema = REVIEWS.widened()
    return table.copy_if_absent(
        align_to_schema(tables.reviews, schema.struct), TableDefinition(schema)
    )


def insert_records(
    inbox: DataFrame,
    reviews: StoredTable,
    journal: StoredTable,
    quarantine: StoredTable,
) -> None:
    """Classify records not yet in ``journal`` and append each to ``reviews`` or ``quarantine``."""
    run_label = open_run(journal, reviews)
    is_resumed = journal.has(run_label)
    if not is_resumed:
        new_records = journal.missing(inbox, ["record_id"])
        if journal.exists() and new_records.isEmpty():
            return
        journal.append(_classify_inserts(new_records, reviews.read()), run_label)
    classified = journal.read_labelled(run_label)
    is_loaded = col("outcome") == "loaded"
    quarantine.append(classified.filter(~is_loaded).drop("key"), run_label)
    inserts = classified.filter(is_loaded)
    if is_resumed:
        # Another job may have inserted some of these ids since this run was interrupted.
        stored_keys = reviews.read().select(col("dsr_id").alias("key"))
        conflicts = inserts.join(stored_keys, "key", "semi").withColumn(
            "outcome", lit("exists")
        )
        quarantine.append_missing(conflicts.drop("key"), ["record_id"])
        inserts = inserts.join(stored_keys, "key", "anti")
    typed = constraints.accepted(inserts.select(REVIEW_RECORD.columns), REVIEW_RECORD)
    reviews.append(typed, run_label, checked=_RECORD_VALUE_COLUMNS)


def merge_records(inbox: DataFrame, reviews: StoredTable) -> DataFrame:
    """Upsert changed reviews and return the ``action`` per merged id, including no-op updates."""
    upserts = materialize(build_review_upserts(reviews.read(), inbox))
    changed = upserts.filter("differs").drop("action", "differs")
    reviews.upsert(changed, REVIEWS.key, checked=_RECORD_VALUE_COLUMNS)
    return upserts.select("dsr_id", "action")


def get_latest_records(inbox: DataFrame) -> DataFrame:
    """Return each review's last updated valid record, breaking ties by highest ``record_id``."""
    records = constraints.accepted(inbox.drop("received_at"), REVIEW_RECORD)
    return last_per_key(records, ["dsr_id"], ["updated_date_time", "record_id"])


def build_review_upserts(target: DataFrame, inbox: DataFrame) -> DataFrame:
    """Build the full review rows to insert or update from the inbox, each with its ``action``.

    A record replaces the stored row unless that row is newer. Columns absent from the records keep
    their stored values. ``differs`` is false where the record matches the stored row.
    """
    latest = materialize(get_latest_records(inbox))
    row_image = struct(REVIEW_RECORD.columns)
    matched = target.join(latest.select("dsr_id"), "dsr_id", "semi").select(
        "dsr_id",
        *(name for name in target.columns if name not in REVIEW_RECORD.columns),
        row_image.alias("old"),
    )
    old_image = col("old")
    old_updated_at = col("old.updated_date_time")
    return (
        latest.join(matched, "dsr_id", "left")
        .filter(old_updated_at.isNull() | (col("updated_date_time") >= old_updated_at))
        .select(
            *target.columns,
            when(old_image.isNull(), "inserted").otherwise("updated").alias("action"),
            (~row_image.eqNullSafe(old_image)).alias("differs"),
        )
    )


def _classify_inserts(inbox: DataFrame, target: DataFrame) -> DataFrame:
    """Return each distinct raw record with its ``outcome`` and, if valid, its id as ``key``."""
    invalid_columns = constraints.invalid_columns(REVIEW_RECORD)
    records = materialize(
        inbox.distinct().withColumn("invalid_columns", invalid_columns)
    )
    is_valid = col("invalid_columns") == ""
    valid = records.filter(is_valid).withColumn(
        "key", col("dsr_id").try_cast(WIDE_ID_TYPE)
    )

    stored_keys = target.select(
        col("dsr_id").alias("key"), lit(True).alias("is_stored")
    )
    key_summary = (
        valid.groupBy("key")
        .agg(F.min("record_id").alias("first"))
        .join(stored_keys, "key", "left")
    )
    outcome = first_matching_label(
        {"exists": col("is_stored"), "repeated": col("record_id") > col("first")},
        otherwise="loaded",
    )
    classified = join_summary(valid, key_summary, ["key"]).select(
        *valid.columns, outcome.alias("outcome")
    )
    return union_all(
        [classified, records.filter(~is_valid).withColumn("outcome", lit("invalid"))]
    )
