"""Deployment planning: select pending files and compute new cursors for all targets at once."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, lower, struct, when

from countersign.functions.labels import is_true
from countersign.functions.releases import prefix_number, parse_version
from countersign.operators.joins import join_summary
from countersign.operators.ordered import with_row_numbers
from countersign.plans.deployment.control import (
    START_CURSOR,
    ControlTables,
    get_source_ledger,
    resolve_version_requests,
)
from countersign.plans.deployment.manifest import filter_runnable_files
from countersign.plans.deployment.stored_manifest import StoredManifest
from countersign.schemas import DEPLOY_LEDGER
from countersign.session import run_concurrently
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize

TARGET_VERSION_KEY = list(DEPLOY_LEDGER.key)


class FileOrder(Enum):
    """Prefix sort order. TEXT runs '10' before '6'; NUMERIC skips prefixes such as 'a1'."""

    TEXT = "text"
    NUMERIC = "numeric"

    def rank(self, prefix: Column) -> Column:
        """Return the sort key for a file prefix, or null if it is invalid in this ordering."""
        return lower(prefix) if self is FileOrder.TEXT else prefix_number(prefix)

    def cursor_rank(self, cursor: Column) -> Column:
        """Return the rank a pending file must exceed, defaulting to that of ``START_CURSOR``."""
        return coalesce(self.rank(cursor), self.rank(lit(START_CURSOR)))


class OnError(Enum):
    """Error policy: advance the cursor past a failed file, or stop so that a rerun retries it."""

    CONTINUE = "continue"
    STOP = "stop"


def pending_batches(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    requested: str | DataFrame | None = None,
) -> DataFrame:
    """Dry run: list the files that the next deployment would run on each target, in order.

    Cursors persisted in ``output_dir`` take precedence over those in the targets table. The
    manifest is also stored there, and only the partitions for the requested versions are read.
    """
    tables = Inputs(spark, source)
    files = tables.release_files
    targets = tables.targets
    requests = resolve_version_requests(targets, requested)
    if output_dir:
        control = ControlTables(spark, output_dir)
        manifest = StoredManifest(spark, output_dir)
        run_concurrently(
            spark, lambda: control.enrol(targets), lambda: manifest.refresh(tables)
        )
        cursors = get_stored_cursors(control, requests)
        files = manifest.of_versions(cursors)
    elif requested is None:
        cursors = get_source_cursors(targets)
    else:
        cursors = get_source_cursors(
            targets.drop("requested_version").join(requests, "target_id")
        )
    pending = find_pending_files(files, cursors, FileOrder.TEXT)
    output_cols = ["file_id", "target_id", "start_cursor", "prefix"]
    projected = pending.select(*output_cols, "rank", "file_name")
    return with_row_numbers(projected, run_order(), "run_order", ["target_id"]).select(
        *output_cols, "run_order"
    )


def deploy_catch_up_plan(spark: SparkSession, source: Source) -> DataFrame:
    """List the unapplied files of every release up to and including the requested one, in order.

    A normal deployment runs only the requested version and skips intermediate versions.
    """
    tables = Inputs(spark, source)
    requested_versions = tables.targets.select(
        "target_id", parse_version(col("requested_version")).alias("goal")
    )
    files = filter_runnable_files(tables.release_files).withColumns(
        {
            "release": parse_version(col("version_no")),
            "rank": FileOrder.TEXT.rank(col("prefix")),
        }
    )
    eligible = files.join(requested_versions, "target_id").filter(
        col("release") <= col("goal")
    )
    unapplied = join_summary(
        eligible, get_source_ledger(tables.targets), TARGET_VERSION_KEY
    ).filter(col("rank") > FileOrder.TEXT.cursor_rank(col("last_executed")))
    output_cols = ["file_id", "target_id", "version_no"]
    projected = unapplied.select(*output_cols, "release", "rank", "file_name")
    order_by = ["release", "version_no", *run_order()]
    return with_row_numbers(projected, order_by, "run_order", ["target_id"]).select(
        *output_cols, "run_order"
    )


def run_order() -> list[Column]:
    """Return the sort columns that define the execution order of a version's ranked files."""
    return [col("rank"), lower("file_name"), col("file_id")]


def resolve_start_cursors(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Resolve each target's ``start_cursor`` from state rows with a ``requested_version``.

    A target already on that version resumes from its own cursor; others use the ledger's.
    Also adds the lowercase ``version_no``, an ``in_ledger`` flag and the ``logged_cursor``.
    """
    ledger_cursors = ledger.selectExpr(
        *TARGET_VERSION_KEY, "last_executed logged_cursor", "true in_ledger"
    )
    is_same_version = lower("current_version") == col("version_no")
    cursor = when(is_same_version, col("last_executed")).otherwise(col("logged_cursor"))
    return (
        requests.withColumn("version_no", lower("requested_version"))
        .join(ledger_cursors, TARGET_VERSION_KEY, "left")
        .withColumn("start_cursor", coalesce(cursor, lit(START_CURSOR)))
        .withColumn("in_ledger", is_true(col("in_ledger")))
    )


def get_stored_cursors(control: ControlTables, requests: DataFrame) -> DataFrame:
    """Resolve start cursors for every target in the control tables, with or without a request."""
    state = control.state.read().join(requests, "target_id", "left")
    return resolve_start_cursors(state, control.ledger.read())


def get_source_cursors(targets: DataFrame) -> DataFrame:
    """Resolve start cursors from the requests, state and ledger in the source targets table."""
    return resolve_start_cursors(targets, get_source_ledger(targets))


def find_pending_files(
    files: DataFrame, cursors: DataFrame, order: FileOrder
) -> DataFrame:
    """Return the requested version's files whose ``rank`` exceeds the target's ``start_cursor``.

    Files with the same prefix are pending together. A file at or before the cursor is never
    pending, even if it arrived late.
    """
    ranked = filter_runnable_files(files).withColumn("rank", order.rank(col("prefix")))
    start_cursors = cursors.select(*TARGET_VERSION_KEY, "start_cursor")
    requested = join_summary(ranked, start_cursors, TARGET_VERSION_KEY, "inner")
    return requested.filter(col("rank") > order.cursor_rank(col("start_cursor")))


def mark_applied(outcomes: DataFrame, on_error: OnError) -> DataFrame:
    """Add an ``applied`` flag to each pending file, based on ``failed`` and the error policy.

    A cursor cannot distinguish files of equal rank, so stopping at one leaves them all unapplied.
    """
    if on_error is OnError.CONTINUE:
        return outcomes.withColumn("applied", lit(True))
    outcomes = materialize(outcomes)
    first_failures = (
        outcomes.filter("failed")
        .groupBy(TARGET_VERSION_KEY)
        .agg(F.min("rank").alias("stop"))
    )
    is_applied = col("stop").isNull() | (col("rank") < col("stop"))
    return (
        join_summary(outcomes, first_failures, TARGET_VERSION_KEY)
        .withColumn("applied", is_applied)
        .drop("stop")
    )


def advance_cursors(run_plan: DataFrame) -> DataFrame:
    """Aggregate the output of ``mark_applied`` by target and version.

    ``end_cursor`` is the prefix of the last applied file, if any. ``end_message`` comes from the
    file that stopped the run (``failed_file_id``), or otherwise from the last applied file.
    """
    is_applied = col("applied")
    file_struct = struct(*run_order(), "prefix", "message")
    last_applied = F.max(when(is_applied, file_struct))
    blocking_failure = F.min(when(col("failed") & ~is_applied, file_struct))
    return run_plan.groupBy(TARGET_VERSION_KEY).agg(
        count_if(is_applied).alias("files_run"),
        count_if(~is_applied).alias("files_left"),
        last_applied["prefix"].alias("end_cursor"),
        coalesce(blocking_failure["message"], last_applied["message"]).alias(
            "end_message"
        ),
        blocking_failure["file_id"].alias("failed_file_id"),
    )


def plan_run(
    files: DataFrame, cursors: DataFrame, order: FileOrder, on_error: OnError
) -> DataFrame:
    """Return the pending files with an ``applied`` flag. ``files`` must have outcome columns."""
    outcomes = find_pending_files(files, cursors, order).select(
        *TARGET_VERSION_KEY,
        "file_id",
        "folder",
        "file_name",
        "prefix",
        "rank",
        "failed",
        "message",
    )
    return mark_applied(outcomes, on_error)
