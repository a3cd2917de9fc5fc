"""Manifest of all release file names and outcomes, stored in a table partitioned by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, when

from countersign.operators.joins import might_contain
from countersign.plans.deployment.manifest import (
    label_files,
    misnamed_files,
    with_outcome,
)
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import Inputs, file_fingerprint
from countersign.sources.layouts import Partitioned
from countersign.sources.scratch import materialize
from countersign.sources.stored import StoredTable

MANIFEST_TABLE = "release_manifest"
MANIFEST_COLUMNS = ["file_id", "target_id", "folder", "file_name", "failed", "message"]


class StoredManifest:
    """A persisted manifest that avoids a full scan of the release files on every run.

    Versions are arbitrary strings from the data, so they are hashed into a fixed number of
    partitions (``parts``). One extra partition holds the files that can never run.
    """

    def __init__(self, spark: SparkSession, folder: str, parts: int = 15):
        self.table = StoredTable(spark, folder, MANIFEST_TABLE)
        self._inputs = StoredTable(spark, folder, f"{MANIFEST_TABLE}_inputs")
        partition_expr = f"nvl2(version_no, 1 + pmod(xxhash64(version_no), {parts}), 0)"
        self._definition = TableDefinition(
            layout=Partitioned(partition_expr, parts + 1)
        )

    def refresh(self, tables: Inputs) -> None:
        """Incrementally append the release files listed in new input Parquet files.

        Falls back to a full rebuild if a previously processed Parquet file was modified or deleted,
        or if the input is a DataFrame.
        """
        is_file_backed = not tables.is_given("release_files")
        existing_labels = self.table.labels()
        fingerprint = file_fingerprint() if is_file_backed else lit(None).cast("bigint")
        files = tables.release_files.withColumn("input", fingerprint)
        label = f"listing-{len(existing_labels) + 1}"

        if is_file_backed and existing_labels and self._inputs.has(existing_labels[-1]):
            current_inputs = materialize(files.select("input").distinct())
            processed_inputs = self._inputs.read()
            if processed_inputs.join(current_inputs, "input", "anti").isEmpty():
                new_inputs = current_inputs.join(processed_inputs, "input", "anti")
                if not new_inputs.isEmpty():
                    new_files = files.filter(might_contain(new_inputs, "input")).join(
                        new_inputs, "input", "semi"
                    )
                    self.table.append(_build_manifest_entries(new_files), label)
                    self._inputs.replace(current_inputs, label)
                return
        self.table.redefine(_build_manifest_entries(files), self._definition, label)
        self._inputs.replace(self.table.read().select("input").distinct(), label)

    def of_versions(self, requests: DataFrame) -> DataFrame:
        """Return the manifest entries for each requested lowercase ``version_no``.

        Whole partitions are read, so the result may also include other files.
        """
        versions = requests.select("version_no").distinct()
        entries = self.table.read_partitions_of(versions.union(self._no_version()))
        return entries.select(MANIFEST_COLUMNS)

    def misnamed(self) -> DataFrame:
        """Return the files that cannot run because their names are invalid."""
        return misnamed_files(self.table.read_partitions_of(self._no_version()))

    def _no_version(self) -> DataFrame:
        return self.table.spark.sql("VALUES (string(NULL)) AS none (version_no)")


def _build_manifest_entries(files: DataFrame) -> DataFrame:
    version = when(col("label") == "ok", lower("version_no")).alias("version_no")
    return label_files(with_outcome(files)).select(*MANIFEST_COLUMNS, version, "input")
