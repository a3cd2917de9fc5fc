"""Intermediate steps of a deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lower

from countersign.functions import releases
from countersign.functions.text import splice, token
from countersign.functions.times import clock_text
from countersign.operators.aggregates import count_by_key
from countersign.plans.deployment import control, manifest, planning
from countersign.plans.deployment.planning import TARGET_VERSION_KEY, FileOrder, OnError
from countersign.sources.inputs import Inputs, Source


def file_name_tokens(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the version and prefix from each file's folder and name."""
    files = manifest.with_name_tokens(Inputs(spark, source).release_files)
    return files.select("file_id", "folder", "file_name", "version_no", "prefix")


def file_name_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each file's version and prefix separately against the naming patterns."""
    return manifest.with_name_tokens(Inputs(spark, source).release_files).select(
        "file_id",
        releases.is_version(col("version_no")).alias("valid_version"),
        releases.is_prefix(col("prefix")).alias("valid_prefix"),
    )


def standard_folder_names(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the first word of each version folder name, which deployments do not validate."""
    folder = col("folder")
    files = manifest.filter_versioned_files(Inputs(spark, source).release_files)
    standard_name = splice(folder, 1, length(token(folder, 1)), "version")
    return (
        files.select("target_id", "folder")
        .distinct()
        .withColumn("standard_name", standard_name)
    )


def first_file_per_folder(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first file by name in each folder, using the rule that selects the setup file."""
    return control.select_first_files(
        Inputs(spark, source).release_files, ["target_id", "folder"]
    )


def file_arrival_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Format each file's arrival time in the control tables' timestamp format."""
    arrived_text = clock_text(col("arrived_at")).alias("arrived_text")
    return Inputs(spark, source).release_files.select(
        "file_id", "arrived_at", arrived_text
    )


def file_outputs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each file's captured output as the single cleaned string searched for errors."""
    output = releases.clean_output(col("output_lines"))
    return Inputs(spark, source).release_files.select("file_id", output.alias("output"))


def file_markers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each file's setup folder and error marker flags, both matched case-insensitively."""
    files = manifest.with_outcome(Inputs(spark, source).release_files)
    is_setup = releases.is_setup_folder(col("folder"))
    return files.select("file_id", is_setup.alias("in_setup_folder"), "failed")


def requested_version_files(spark: SparkSession, source: Source) -> DataFrame:
    """Count the files in each target's requested version, returning 0 if there are none."""
    tables = Inputs(spark, source)
    requests = tables.targets.select(
        "target_id", lower("requested_version").alias("version_no")
    )
    files = manifest.filter_versioned_files(tables.release_files)
    return count_by_key(requests, files, TARGET_VERSION_KEY, "file_count")


def start_cursors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cursor from which each target would resume its requested version."""
    cursors = planning.get_source_cursors(Inputs(spark, source).targets)
    return cursors.select("target_id", "requested_version", "in_ledger", "start_cursor")


def end_cursors(
    spark: SparkSession, source: Source, order: str = "text", on_error: str = "continue"
) -> DataFrame:
    """Preview a run's final cursor and message for each target with pending files.

    ``order`` is ``"text"`` or ``"numeric"``, and ``on_error`` is ``"continue"`` or ``"stop"``.
    """
    tables = Inputs(spark, source)
    cursors = planning.get_source_cursors(tables.targets)
    files = manifest.with_outcome(tables.release_files)
    plan = planning.plan_run(files, cursors, FileOrder(order), OnError(on_error))
    return planning.advance_cursors(plan)


def reconciled_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger with each deployed target's cursor upserted for its current version.

    This repairs entries that are missing or inconsistent with the state.
    """
    return control.build_current_ledger(Inputs(spark, source).targets)
