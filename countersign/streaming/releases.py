"""Streaming jobs for release files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lower, size, split, struct
from pyspark.sql.types import StructType

from countersign.functions.releases import file_prefix, is_prefix
from countersign.plans.deployment import manifest
from countersign.plans.deployment.intake import QUARANTINE_TABLE
from countersign.plans.deployment.planning import (
    TARGET_VERSION_KEY,
    FileOrder,
    run_order,
)
from countersign.schemas import BATCH_ROW, RELEASE_FILES
from countersign.sources.inputs import Inputs, Source
from countersign.sources.records import PermissiveFormat
from countersign.sources.stored import StoredTable
from countersign.sources.versioned import (
    overlooked_files,
    with_source_columns,
    version_tree,
)
from countersign.streaming.runner import (
    BATCH_BYTES,
    TableStream,
    run_available_now,
    job_folder,
)

SKIPPED_FILES_TABLE = "overlooked_files"


def incremental_ingest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the rows of each target's requested version as its files arrive, exactly once.

    Files are tracked individually instead of by a cursor, so a late file with a low prefix is still
    loaded. Misnamed files go to a separate table. Each file is matched against the version requested
    when it arrives; to backfill a newly requested version, use a new ``output_dir``.
    """
    tables = Inputs(spark, source)
    files_df = tables.stream(RELEASE_FILES, batch_bytes)
    requests_df = tables.targets.select(
        "target_id", lower("requested_version").alias("version_no")
    )
    requested_files_df = manifest.filter_runnable_files(files_df).join(
        requests_df, TARGET_VERSION_KEY
    )
    rows_df = manifest.explode_batch_rows(
        requested_files_df, "file_id", *TARGET_VERSION_KEY
    ).select("file_id", "row_no", *TARGET_VERSION_KEY, *BATCH_ROW.columns)
    folder = job_folder(spark, output_dir, "ingest")
    return run_available_now(
        TableStream(rows_df, StoredTable(spark, folder, "rows")),
        TableStream(
            manifest.misnamed_files(files_df),
            StoredTable(spark, folder, manifest.MISNAMED_TABLE),
        ),
    )


def stream_deploy_cursor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a ledger of the last file in run order, and its outcome, per target and version.

    A late file is counted but never moves the cursor back.
    """
    files_df = Inputs(spark, source).stream(RELEASE_FILES, batch_bytes)
    last_file = F.max(struct(*run_order(), "prefix", "failed"))
    ledger_df = (
        manifest.with_outcome(manifest.filter_runnable_files(files_df))
        .withColumn("rank", FileOrder.TEXT.rank(col("prefix")))
        .groupBy(TARGET_VERSION_KEY)
        .agg(
            count("*").alias("file_count"),
            count_if("failed").alias("failed_files"),
            last_file["prefix"].alias("last_executed"),
            last_file["failed"].alias("last_failed"),
        )
    )
    table = StoredTable(spark, job_folder(spark, output_dir, "deploy_cursor"), "ledger")
    return run_available_now(TableStream(ledger_df, table, keys=TARGET_VERSION_KEY))


def ingest_version_folder(
    spark: SparkSession,
    root: str,
    version: str,
    file_format: str,
    schema: StructType,
    output_dir: str,
    **options: str,
) -> DataFrame:
    """Append the rows of the data files that arrive in ``<root>/version-<version>``, exactly once.

    Like ``incremental_ingest``, but for releases delivered as files instead of table rows. Malformed
    lines are quarantined with their path, and the rest of the file is loaded. Rows from misnamed
    and nested files go to a separate table, and hidden and empty files are recorded as skipped.
    """
    tree = version_tree(spark, root, version)
    folder = job_folder(spark, output_dir, f"ingest-{version}")
    StoredTable(spark, folder, SKIPPED_FILES_TABLE).replace(
        overlooked_files(tree.files)
    )

    segments = split("path", "/")
    is_parsable = col("parsable")
    has_valid_path = (size(segments) == 2) & is_prefix(file_prefix(get(segments, 1)))

    def make_row_filter(condition: Column) -> Callable[[DataFrame], DataFrame]:
        return lambda df: with_source_columns(
            df.filter(is_parsable & condition).select(*schema.names, "path")
        )

    def select_malformed_lines(df: DataFrame) -> DataFrame:
        return df.filter(~is_parsable).selectExpr(
            "path", "raw_line", "'unparsable' AS reason"
        )

    side_outputs = {
        StoredTable(spark, folder, manifest.MISNAMED_TABLE): make_row_filter(
            ~has_valid_path
        ),
        StoredTable(spark, folder, QUARANTINE_TABLE): select_malformed_lines,
    }
    lines_df = tree.stream(PermissiveFormat(file_format, schema, options))
    output_table = StoredTable(spark, folder, "rows")
    return run_available_now(
        TableStream(
            lines_df,
            output_table,
            finish=make_row_filter(has_valid_path),
            aside=side_outputs,
        )
    )
