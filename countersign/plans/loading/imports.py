"""Import reviews and their links from another system, assigning new surrogate keys."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from countersign.functions.times import time_literal
from countersign.operators.changes import union_all
from countersign.operators.keys import KeySequence
from countersign.session import run_concurrently
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import SCHEMAS, Inputs, Source
from countersign.sources.scratch import output_folder
from countersign.sources.stored import StoredTable

# Exclusive upper bound of each load except the last.
LOAD_CUTOFF_DATES = ("2023-01-01", "2024-01-01")

_LINK_TABLES = ("associations", "platform_links", "child_links")
# Timestamp column used to split each table into loads.
TIME_COLUMNS = {"reviews": "audit_created_date_time"} | dict.fromkeys(
    _LINK_TABLES, "association_date"
)


def import_reviews_with_links(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Import reviews and their links in yearly loads and return the old-to-new key mapping.

    Rows with a null timestamp go in the first load. A link is deferred until its review is loaded,
    and is quarantined if the review never arrives.
    """
    tables = Inputs(spark, source)
    importer = ReviewImporter(spark, output_folder(spark, output_dir))
    for load_no, cutoff in enumerate(LOAD_CUTOFF_DATES, start=1):
        time_cols = TIME_COLUMNS.items()
        batch = {
            role: tables[role].filter(is_null_or_before(col, cutoff))
            for role, col in time_cols
        }
        importer.load(tables.replace(**batch), load_no)
    importer.load(tables, len(LOAD_CUTOFF_DATES) + 1)
    importer.quarantine_orphans(tables)
    return importer.key_map()


class ReviewImporter:
    """Loads the four import tables in a folder, recording each row's ``old_id`` and ``load_no``.

    Each table stores its own key sequence and serves as its own load state, so a load can be rerun
    or resumed after an interruption without creating duplicates. A table rejects a load with nulls
    in required columns. As in an install, string length limits are not enforced.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self.tables = {role: self._table("imported", role) for role in TIME_COLUMNS}

    def load(self, inputs: Inputs, load_no: int) -> None:
        """Append new reviews, and new links to reviews from this or an earlier load.

        New keys continue the sequence in old key order. All keys are assigned before any write,
        so an exhausted sequence leaves every table unchanged.
        """
        new_reviews = self._keyed("reviews", inputs.reviews, load_no)
        target = self.tables["reviews"]
        all_reviews = union_all(
            [new_reviews, target.read()] if target.exists() else [new_reviews]
        )
        key_mapping = all_reviews.filter(F.col("load_no") <= load_no).selectExpr(
            "old_id AS dsr_id", "dsr_id AS new_dsr_id"
        )

        def rekey_links(role: str) -> DataFrame:
            links = inputs[role]
            remapped = links.join(key_mapping, "dsr_id").withColumn(
                "dsr_id", F.col("new_dsr_id")
            )
            return self._keyed(role, remapped.select(links.columns), load_no)

        new_links = run_concurrently(
            self.spark, *(partial(rekey_links, role) for role in _LINK_TABLES)
        )
        self._append("reviews", new_reviews)
        appends = (
            partial(self._append, *args) for args in zip(_LINK_TABLES, new_links)
        )
        run_concurrently(self.spark, *appends)

    def quarantine_orphans(self, inputs: Inputs) -> None:
        """Write links whose review was not imported to one quarantine table per link table."""
        imported_ids = self.tables["reviews"].read().selectExpr("old_id AS dsr_id")

        def find_orphans(role: str) -> DataFrame:
            return inputs[role].join(imported_ids, "dsr_id", "anti")

        writes = (
            partial(self._table("orphan", role).replace, find_orphans(role))
            for role in _LINK_TABLES
        )
        run_concurrently(self.spark, *writes)

    def key_map(self) -> DataFrame:
        """Return each imported row's table, old and new key, load number and new review key."""
        return union_all(
            table.read().select(
                lit(SCHEMAS[role].name).alias("table_name"),
                "old_id",
                F.col(SCHEMAS[role].key[0]).alias("new_id"),
                "load_no",
                F.col("dsr_id").alias("new_dsr_id"),
            )
            for role, table in self.tables.items()
        )

    def _table(self, prefix: str, role: str) -> StoredTable:
        return StoredTable(self.spark, self._folder, f"{prefix}_{SCHEMAS[role].name}")

    def _keyed(self, role: str, df: DataFrame, load_no: int) -> DataFrame:
        table, (key,) = self.tables[role], SCHEMAS[role].key
        new_rows = table.missing(df.withColumnRenamed(key, "old_id"), ["old_id"])
        sequence = table.with_sequence(key).definition().sequence
        return sequence.assign(new_rows.withColumn("load_no", lit(load_no)), ["old_id"])

    def _append(self, role: str, df: DataFrame) -> None:
        table, schema = self.tables[role], SCHEMAS[role]
        required_fields = tuple(
            replace(f, max_length=None) for f in schema.fields if f.required
        )
        rules = replace(schema, key=(), fields=required_fields)
        sequence = KeySequence(*schema.key)
        created = table.create_if_absent(df, TableDefinition(rules, sequence=sequence))
        if not created and not df.isEmpty():
            table.append(df)


def is_null_or_before(column: str, cutoff: str) -> Column:
    """Return a predicate that is true where ``column`` is null or earlier than ``cutoff``."""
    return F.col(column).isNull() | (F.col(column) < time_literal(cutoff))
