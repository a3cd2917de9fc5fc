"""Audits of a fleet's release folders and control tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    explode,
    get,
    lower,
    min_by,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from countersign.functions import releases
from countersign.functions.labels import matching_labels
from countersign.operators.joins import join_summary
from countersign.operators.ordered import reverse_running_min, with_window_aggregates
from countersign.plans.deployment.control import NO_VERSION
from countersign.plans.deployment.manifest import with_name_tokens
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize


def prefix_order_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Audit each folder's file numbering for duplicates, gaps and files that would run too early.

    A file is early if it sorts lexicographically before a lower number, such as '10' before '6'.
    """
    folder_keys = ["target_id", "folder"]
    number = col("number")
    file_count = col("files")
    prefix_counts_df = (
        with_name_tokens(Inputs(spark, source).release_files)
        .withColumn("number", releases.prefix_number(col("prefix")))
        .dropna(subset=["number"])
        .groupBy(*folder_keys, "prefix", "number")
        .agg(count("*").alias("files"))
    )
    running_min_df = with_window_aggregates(
        prefix_counts_df,
        folder_keys,
        ["prefix"],
        least_to_come=reverse_running_min(number),
    )
    early_count = when(col("least_to_come") < number, file_count).otherwise(0)
    number_counts_df = running_min_df.groupBy(*folder_keys, "number").agg(
        F.sum(file_count).alias("files"), F.sum(early_count).alias("early")
    )
    return number_counts_df.groupBy(folder_keys).agg(
        F.sum(file_count).alias("file_count"),
        count_if(file_count > 1).alias("shared_numbers"),
        (F.max(number) - F.min(number) + 1 - count("*")).alias("missing_numbers"),
        F.sum("early").alias("early_files"),
    )


def repeated_batches(spark: SparkSession, source: Source) -> DataFrame:
    """Find files that duplicate the rows of a file that arrived earlier for the same target.

    File contents are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    files_df = Inputs(spark, source).release_files.filter(size("batch_rows") > 0)
    digest = unhex(sha2(to_json("batch_rows"), 256)).alias("digest")
    digests_df = materialize(
        files_df.select("file_id", "target_id", "arrived_at", digest)
    )
    dedup_keys = ["target_id", "digest"]
    groups_df = digests_df.groupBy(dedup_keys).agg(
        min_by("file_id", struct("arrived_at", "file_id")).alias("original_file_id"),
        count("*").alias("group_size"),
    )
    return (
        join_summary(
            digests_df, groups_df.filter(col("group_size") > 1), dedup_keys, "inner"
        )
        .filter(col("file_id") != col("original_file_id"))
        .select("file_id", "target_id", "original_file_id", "group_size")
    )


def fleet_version_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Count the available releases that are newer than each target's current version."""
    tables = Inputs(spark, source)
    current = col("current")
    release = col("release")
    targets_df = tables.targets.select(
        "target_id", releases.parse_version(col("current_version")).alias("current")
    )
    releases_df = (
        with_name_tokens(tables.release_files)
        .select("target_id", releases.parse_version(col("version_no")).alias("release"))
        .distinct()
    )
    is_newer = release.isNotNull() & (current.isNull() | (release > current))
    drift_df = (
        releases_df.join(targets_df, "target_id")
        .groupBy("target_id")
        .agg(
            F.max(release).alias("newest"), count_if(is_newer).alias("releases_behind")
        )
    )
    return targets_df.join(drift_df, "target_id", "left").select(
        "target_id",
        releases.format_version(current).alias("current_release"),
        releases.format_version(col("newest")).alias("newest_release"),
        zeroifnull("releases_behind").alias("releases_behind"),
    )


def control_table_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find deployed targets whose state and ledger are inconsistent, or whose last run failed."""

    def is_current_version(entry: Column) -> Column:
        return lower(entry["version_no"]) == lower("current_version")

    def has_empty_cursor(entry: Column) -> Column:
        cursor = entry["last_executed"]
        return entry["version_no"].isNotNull() & (cursor.isNull() | (cursor == ""))

    current_entry = get(F.filter("version_logs", is_current_version), 0)
    cursor_matches = lower(current_entry["last_executed"]).eqNullSafe(
        lower("last_executed")
    )
    findings = matching_labels(
        {
            "no_ledger_entry": current_entry.isNull(),
            "cursor_differs": current_entry.isNotNull() & ~cursor_matches,
            "empty_cursor": exists("version_logs", has_empty_cursor),
            "last_run_failed": lower("last_message").startswith(
                releases.ERROR_PREFIX.lower()
            ),
        }
    )
    deployed_df = Inputs(spark, source).targets.filter(
        col("current_version") != NO_VERSION
    )
    return deployed_df.select(
        "target_id", explode(findings).alias("finding"), "current_version"
    )
