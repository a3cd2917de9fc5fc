"""Name validation and outcome classification for release files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, posexplode

from countersign.functions import releases
from countersign.functions.labels import first_matching_label
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import output_folder
from countersign.sources.stored import StoredTable

MISNAMED_TABLE = "misnamed_files"


def validate_manifest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Label every release file by the naming rules and write a report of the misnamed files."""
    files = Inputs(spark, source).release_files
    report = StoredTable(spark, output_folder(spark, output_dir), MISNAMED_TABLE)
    report.replace(misnamed_files(files))
    return label_files(files).select(
        "file_id", "target_id", "version_no", "prefix", "label"
    )


def classify_outcomes(
    spark: SparkSession, source: Source, marker: str = releases.ERROR_MARKER
) -> DataFrame:
    """Derive each file's failure flag and deployment message from its captured output."""
    files = Inputs(spark, source).release_files
    return with_outcome(files, marker).select(
        "file_id", "target_id", "failed", "message"
    )


def with_name_tokens(files: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``prefix``, parsed from folder and file names without validation."""
    return files.withColumns(
        {
            "version_no": releases.version_token(col("folder")),
            "prefix": releases.file_prefix(col("file_name")),
        }
    )


def label_files(files: DataFrame) -> DataFrame:
    """Add the name tokens and a ``label``: bootstrap, bad_folder, bad_file or ok."""
    label = first_matching_label(
        {
            "bootstrap": releases.is_setup_folder(col("folder")),
            "bad_folder": ~releases.is_version(col("version_no")),
            "bad_file": ~releases.is_prefix(col("prefix")),
        },
        otherwise="ok",
    )
    return with_name_tokens(files).withColumn("label", label)


def misnamed_files(files: DataFrame) -> DataFrame:
    """Return the files excluded from deployment by the naming rules, with their original names."""
    misnamed = label_files(files).filter(col("label").isin("bad_folder", "bad_file"))
    return misnamed.select("file_id", "target_id", "folder", "file_name", "label")


def filter_versioned_files(files: DataFrame) -> DataFrame:
    """Return the files in valid version folders, with ``version_no`` lowercased for comparison."""
    versioned = with_name_tokens(files).filter(releases.is_version(col("version_no")))
    return versioned.withColumn("version_no", lower("version_no"))


def filter_runnable_files(files: DataFrame) -> DataFrame:
    """Return the files from ``filter_versioned_files`` that also have a valid file name."""
    return filter_versioned_files(files).filter(releases.is_prefix(col("prefix")))


def with_outcome(files: DataFrame, marker: str = releases.ERROR_MARKER) -> DataFrame:
    """Add a ``failed`` flag and the ``message`` to record for each file."""
    output = releases.clean_output(col("output_lines"))
    failed = releases.has_failed(output, marker)
    message = releases.outcome_message(output, failed)
    return files.withColumns({"failed": failed, "message": message})


def explode_batch_rows(files: DataFrame, *columns: str) -> DataFrame:
    """Explode ``batch_rows`` into rows with ``columns``, a 1-based ``row_no`` and struct fields."""
    exploded = files.select(
        *columns, posexplode("batch_rows").alias("offset", "element")
    )
    return exploded.select(*columns, (col("offset") + 1).alias("row_no"), "element.*")
