"""Failure analysis for release files across all targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

from countersign.functions import releases
from countersign.operators.joins import join_summary
from countersign.plans.deployment.control import build_current_ledger
from countersign.plans.deployment.manifest import (
    filter_runnable_files,
    filter_versioned_files,
    with_outcome,
)
from countersign.plans.deployment.planning import TARGET_VERSION_KEY, FileOrder
from countersign.sources.inputs import Inputs, Source

NO_ERROR_CODE = "none"

_ERROR_START_PATTERN = rf"(?i){releases.ERROR_MARKER} [0-9]+"
# (pattern, replacement) pairs that mask the variable parts of an error message, applied in order.
_MASKING_RULES = (
    (rf"\A{_ERROR_START_PATTERN}(, *\w+ [0-9]+)*[,:]?", ""),
    (r"(?U)(?<!\w)'.*?'(?!\w)|\"[^\"]*\"|\[[^\]]*\]", "<name>"),
    (r"\b(0x\p{XDigit}+|[0-9]+([.:-][0-9]+)*)\b", "<number>"),
    (r"\s+", " "),
)


def deploy_error_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count failed files by version and error code, with their share of the version's files."""
    files = with_outcome(filter_versioned_files(Inputs(spark, source).release_files))
    code = releases.error_code(releases.clean_output(col("output_lines")))
    errors = (
        files.filter("failed")
        .groupBy("version_no", coalesce(code, lit(NO_ERROR_CODE)).alias("error_code"))
        .agg(
            count("*").alias("failed_files"),
            count_distinct("target_id").alias("targets"),
            F.min("arrived_at").alias("first_arrived_at"),
        )
    )
    with_totals = join_summary(
        errors, files.groupBy("version_no").count(), ["version_no"], "inner"
    )
    failure_rate = col("failed_files") / col("count")
    return with_totals.select(*errors.columns, failure_rate.alias("share_of_version"))


def deploy_failure_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Group the free-text output of failed files into common causes.

    The output is split into individual errors, with names and numbers masked so that occurrences of
    the same error match. Returns one row per error code and masked ``cause``. A file counts under
    each of its causes; ``first_error_files`` counts the files where the cause came first, making it
    the likely root cause. ``false_alarm`` flags false positives: lines that contain the error marker
    without an error code, such as 'errmsg'.
    """
    failed_files = with_outcome(Inputs(spark, source).release_files).filter("failed")
    errors = failed_files.select(
        "file_id",
        "target_id",
        "arrived_at",
        posexplode(_extract_error_messages(col("output_lines"))).alias(
            "place", "report"
        ),
    )
    code = coalesce(releases.error_code(col("report")), lit(NO_ERROR_CODE))
    causes_per_file = (
        errors.withColumns(
            {"error_code": code, "cause": _mask_error_message(col("report"))}
        )
        .groupBy("error_code", "cause", "target_id", "file_id", "arrived_at")
        .agg(F.min("place").alias("place"), F.min("report").alias("report"))
    )
    return causes_per_file.groupBy("error_code", "cause").agg(
        (col("error_code") == NO_ERROR_CODE).alias("false_alarm"),
        count("*").alias("failed_files"),
        count_if(col("place") == 0).alias("first_error_files"),
        count_distinct("target_id").alias("targets"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.min("file_id").alias("example_file_id"),
        min_by("report", "file_id").alias("example"),
    )


def deploy_unretried_failures(spark: SparkSession, source: Source) -> DataFrame:
    """List failed files at or before their version's cursor, which will never be retried.

    By default, a deployment continues after a failure and the next success overwrites its message.
    These files' rows are therefore missing from their targets even if the state shows success.
    Versions missing from the ledger default to the start cursor.
    """
    tables = Inputs(spark, source)
    failed_files = with_outcome(filter_runnable_files(tables.release_files)).filter(
        "failed"
    )
    order = FileOrder.TEXT
    return (
        join_summary(
            failed_files, build_current_ledger(tables.targets), TARGET_VERSION_KEY
        )
        .filter(order.rank(col("prefix")) <= order.cursor_rank(col("last_executed")))
        .select("file_id", *TARGET_VERSION_KEY, "file_name", "last_executed", "message")
    )


def _extract_error_messages(lines: Column) -> Column:
    """Extract each numbered error and its text, falling back to lines with the error marker."""
    segments = split(concat_ws(" ", lines), f"(?={_ERROR_START_PATTERN})")
    errors = F.filter(segments, lambda segment: segment.rlike(_ERROR_START_PATTERN))
    marker_lines = F.filter(
        lines, lambda line: releases.has_failed(releases.clean_output(line))
    )
    return when(size(errors) > 0, errors).otherwise(marker_lines)


def _mask_error_message(message: Column) -> Column:
    message = lower(message)
    for pattern, replacement in _MASKING_RULES:
        message = regexp_replace(message, pattern, replacement)
    return trim(message)
