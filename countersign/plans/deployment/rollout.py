"""Run deployments: load rows from pending release files and record each target's progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    localtimestamp,
    lower,
    when,
    zeroifnull,
)

from countersign.functions.labels import is_true
from countersign.functions.releases import is_prefix, version_token
from countersign.functions.times import clock_text
from countersign.operators import changes, constraints
from countersign.operators.aggregates import count_by_key
from countersign.operators.joins import join_summary
from countersign.operators.ordered import with_row_numbers
from countersign.plans.deployment import manifest, planning
from countersign.plans.deployment.control import (
    INITIAL_STATE,
    REQUESTS,
    ControlTables,
    resolve_version_requests,
)
from countersign.plans.deployment.deliveries import (
    ReleaseSource,
    FolderReleaseSource,
    TableReleaseSource,
)
from countersign.plans.deployment.intake import ReleaseTree
from countersign.plans.deployment.planning import TARGET_VERSION_KEY, FileOrder, OnError
from countersign.schemas import BATCH_ROW, DEPLOY_STATE, TARGET_USERS
from countersign.session import run_concurrently
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import (
    StoredTable,
    open_run,
    parse_run_number,
    find_incomplete_run,
)

# Lineage columns that identify the source file of each user row.
_ORIGIN_COLUMNS = ["folder", "prefix"]


def deploy_version(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    requested: str | DataFrame | None = None,
) -> DataFrame:
    """Deploy each target's requested version and return the resulting state.

    Files run in lexicographic order, continuing after failures. ``requested`` overrides the targets
    table with either a single version for all targets or a DataFrame of ``target_id`` and
    ``requested_version``. If a target has no folder for its version, ``found`` is false and its
    state is unchanged.
    """
    tables = Inputs(spark, source)
    deployment = Deployment(spark, output_folder(spark, output_dir))
    release_source = TableReleaseSource(tables, output_dir)
    run_result = deployment.run(tables.targets, release_source, requested)
    deployment.report_problems(release_source, run_result)
    return run_result.select("target_id", "found", *INITIAL_STATE, "files_run")


def deploy_stop_on_error(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    requested: str | DataFrame | None = None,
) -> DataFrame:
    """Deploy in numeric order, stopping each cursor before the first failure to allow a retry."""
    tables = Inputs(spark, source)
    order = FileOrder.NUMERIC
    deployment = Deployment(
        spark, output_folder(spark, output_dir), order, OnError.STOP
    )
    return deployment.run(
        tables.targets, TableReleaseSource(tables, output_dir), requested
    ).select(
        "target_id",
        order.cursor_rank(col("start_cursor")).alias("start_cursor"),
        order.cursor_rank(coalesce("end_cursor", "start_cursor")).alias("end_cursor"),
        col("files_run").alias("files_applied"),
        "files_left",
        "failed_file_id",
    )


def deploy_load_rows(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deploy the requested versions and return all user rows loaded into the targets so far.

    Each target's ``user_id`` sequence continues from its last value without gaps, ordered by file
    and then by row. Failed files load no rows, and rejected rows do not consume a key.
    """
    tables = Inputs(spark, source)
    deployment = Deployment(spark, output_folder(spark, output_dir))
    deployment.run(tables.targets, TableReleaseSource(tables, output_dir))
    return deployment.users.read().select(TARGET_USERS.columns)


def deploy_ledger_upsert(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deploy the requested versions and return the resulting ledger.

    ``action`` indicates whether the run updated, inserted or kept each entry.
    """
    tables = Inputs(spark, source)
    deployment = Deployment(spark, output_folder(spark, output_dir))
    run_result = deployment.run(tables.targets, TableReleaseSource(tables, output_dir))
    action = when(col("in_ledger"), "updated").otherwise("inserted")
    actions = run_result.filter(col("files_run") > 0).select(
        *TARGET_VERSION_KEY, action.alias("action")
    )
    ledger = deployment.control.ledger.read().withColumn(
        "last_executed", lower("last_executed")
    )
    return ledger.join(actions, TARGET_VERSION_KEY, "left").fillna({"action": "kept"})


def deploy_two_versions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deploy the requested version, then the target's highest other version, then the first again.

    This exercises switching versions and switching back. Returns the resulting state, ledger and
    keys per target and ``run_no``. No file runs twice and no key is reused.
    """
    tables = Inputs(spark, source)
    deployment = Deployment(spark, output_folder(spark, output_dir))
    release_source = TableReleaseSource(tables, output_dir)
    versions = (
        manifest.filter_versioned_files(tables.release_files)
        .select(TARGET_VERSION_KEY)
        .distinct()
    )
    alternate_requests = (
        versions.join(tables.targets, "target_id")
        .filter(~col("version_no").eqNullSafe(lower("requested_version")))
        .groupBy("target_id")
        .agg(F.max("version_no").alias("requested_version"))
    )
    summaries = []
    for run_no, requested in enumerate(
        [None, materialize(alternate_requests), None], start=1
    ):
        run_result = deployment.run(tables.targets, release_source, requested)
        summaries.append(
            _summarize_run(run_result, deployment.control.ledger.read(), run_no)
        )
    return changes.union_all(summaries)


def deploy_folders(
    spark: SparkSession,
    root: str,
    targets: DataFrame,
    output_dir: str | None = None,
    requested: str | DataFrame | None = None,
    file_format: str = "json",
    **options: str,
) -> DataFrame:
    """Deploy the data files in the version folders under ``root``; see ``FolderReleaseSource``.

    ``targets`` has the schema of the targets table. Misnamed files and missing versions are written
    to report tables, and every file and line is accounted for as in ``ReleaseTree.take_in``.
    Returns all user rows loaded so far, each with its source ``folder`` and ``prefix`` and the
    ``ledger_cursor`` of that version.
    """
    folder = output_folder(spark, output_dir)
    deployment = Deployment(spark, folder)
    release_source = FolderReleaseSource(
        ReleaseTree(spark, root, folder, file_format, **options)
    )
    deployment.report_problems(
        release_source, deployment.run(targets, release_source, requested)
    )
    ledger = deployment.control.ledger.read().withColumnRenamed(
        "last_executed", "ledger_cursor"
    )
    version = lower(version_token(col("folder")))
    users = deployment.users.read().withColumn("version_no", version)
    return users.join(ledger, TARGET_VERSION_KEY, "left").select(
        *TARGET_USERS.key, *_ORIGIN_COLUMNS, *BATCH_ROW.columns, "ledger_cursor"
    )


class Deployment:
    """Runs deployments for a set of targets whose tables are stored in one folder.

    A run first journals each target's starting state and planned files, derives all other writes
    from that journal, and writes the state last. If it is interrupted at any point, the next call
    resumes the journalled run, so each file is applied exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        order: FileOrder = FileOrder.TEXT,
        on_error: OnError = OnError.CONTINUE,
    ):
        self.spark = spark
        self.order = order
        self.on_error = on_error
        self.control = ControlTables(spark, folder)
        self.runs = StoredTable(spark, folder, "deploy_runs")
        self.run_files = StoredTable(spark, folder, "deploy_run_files")
        self.users = StoredTable(spark, folder, TARGET_USERS.name)
        self.rejected_rows = StoredTable(spark, folder, "rejected_user_rows")
        self.misnamed_files = StoredTable(spark, folder, manifest.MISNAMED_TABLE)
        self.missing_versions = StoredTable(spark, folder, "missing_versions")
        self.rollbacks = StoredTable(spark, folder, "deploy_rollbacks")
        self.removed_users = StoredTable(spark, folder, "removed_user_rows")

    def run(
        self,
        targets: DataFrame,
        release_source: ReleaseSource,
        requested: str | DataFrame | None = None,
    ) -> DataFrame:
        """Execute or resume one run and return each target's new state and run metrics."""
        self._require_same_order()
        if pending_rollback := find_incomplete_run(self.rollbacks, self.control.state):
            raise RuntimeError(
                f"Call roll_back again to finish {pending_rollback} before deploying."
            )
        self.control.enrol(targets)
        run_label = open_run(self.runs, self.control.state)
        is_resuming = self.runs.has(run_label)
        if is_resuming:
            release_files = release_source.manifest_for(
                self.runs.read_labelled(run_label)
            )
        else:
            cursors = planning.get_stored_cursors(
                self.control, resolve_version_requests(targets, requested)
            )
            release_files = release_source.manifest_for(cursors)
            self.runs.append(
                self._starting_points(cursors, release_files, run_label), run_label
            )
        start_state = self.runs.read_labelled(run_label)

        plan = planning.plan_run(
            release_files, start_state.filter("has_pending"), self.order, self.on_error
        )
        should_load = col("applied") & ~col("failed")
        self.run_files.append(plan.withColumn("loads_rows", should_load), run_label)
        planned_files = self.run_files.read_labelled(run_label)

        files_to_load = planned_files.filter("loads_rows")
        if is_resuming and not self.users.has(run_label):
            _require_planned_files(files_to_load, release_files)
        self._load_rows(release_source, files_to_load, start_state, run_label)
        next_state = _build_next_state(
            start_state, planning.advance_cursors(planned_files)
        )
        run_result = materialize(
            _with_last_identity(next_state, self.users.read_labelled(run_label))
        )
        self._record(run_result, run_label)
        return run_result

    def report_problems(
        self, release_source: ReleaseSource, run_result: DataFrame
    ) -> None:
        """Write the reports of misnamed files and of requested versions that have no folder."""
        unmatched_requests = (
            run_result.filter(~col("found")).select(REQUESTS.columns).dropna()
        )
        run_concurrently(
            self.spark,
            lambda: self.misnamed_files.replace(release_source.misnamed()),
            lambda: self.missing_versions.replace(unmatched_requests),
        )

    def _require_same_order(self) -> None:
        """Reject a change of file order, as existing cursors would then repeat or skip files."""
        order_mismatch = col("file_order") != self.order.value
        if self.runs.exists() and not self.runs.read().filter(order_mismatch).isEmpty():
            raise ValueError(
                f"Earlier runs in this folder did not use {self.order.value} order."
            )

    def _starting_points(
        self, cursors: DataFrame, release_files: DataFrame, run_label: str
    ) -> DataFrame:
        prefix = col("prefix")
        files_by_version = manifest.filter_versioned_files(release_files).groupBy(
            TARGET_VERSION_KEY
        )
        max_rank = F.max(when(is_prefix(prefix), self.order.rank(prefix))).alias(
            "furthest"
        )
        version_stats = files_by_version.agg(
            count("*").alias("files_in_version"), max_rank
        )
        cursor_rank = self.order.cursor_rank(col("start_cursor"))
        return join_summary(cursors, version_stats, TARGET_VERSION_KEY).select(
            *cursors.columns,
            col("files_in_version").isNotNull().alias("found"),
            is_true(col("furthest") > cursor_rank).alias("has_pending"),
            lit(self.order.value).alias("file_order"),
            lit(parse_run_number(run_label)).alias("run_no"),
        )

    def _load_rows(
        self,
        release_source: ReleaseSource,
        files_to_load: DataFrame,
        start_state: DataFrame,
        run_label: str,
    ) -> None:
        files = files_to_load.select(
            "target_id", "file_id", "file_name", *_ORIGIN_COLUMNS, "rank"
        )
        rows = materialize(
            release_source.rows_of(files).withColumn(
                "run_no", lit(parse_run_number(run_label))
            )
        )
        rejected_rows = constraints.find_rejected_rows(
            rows.drop("prefix", "rank"), BATCH_ROW
        )
        run_concurrently(
            self.spark,
            lambda: self.users.append(
                _keyed(rows, release_source.row_order(), start_state), run_label
            ),
            lambda: self.rejected_rows.append(rejected_rows, run_label),
        )

    def _record(self, run_result: DataFrame, run_label: str) -> None:
        ledger_updates = run_result.filter(col("files_run") > 0).select(
            *TARGET_VERSION_KEY, "last_executed"
        )
        self.control.ledger.upsert(ledger_updates, TARGET_VERSION_KEY, run_label)
        self.control.state.replace(run_result.select(DEPLOY_STATE.columns), run_label)


def _require_planned_files(planned_files: DataFrame, release_files: DataFrame) -> None:
    """Raise if a planned file is missing, so a resumed run cannot advance past unloaded files."""
    if missing_file := planned_files.join(release_files, "file_id", "anti").first():
        raise FileNotFoundError(
            f"A stopped run still needs release file {missing_file.file_id}."
        )


def _build_next_state(start_state: DataFrame, progress: DataFrame) -> DataFrame:
    is_uninitialized = col("current_version").isNull()
    timestamped_state = changes.update(
        start_state, {"created_text": clock_text(localtimestamp())}, is_uninitialized
    )
    state_with_progress = timestamped_state.join(
        progress, TARGET_VERSION_KEY, "left"
    ).fillna({**INITIAL_STATE, "files_run": 0, "files_left": 0})
    state_updates = {
        "previous_version": col("current_version"),
        "current_version": col("requested_version"),
        "last_executed": coalesce("end_cursor", "start_cursor"),
        "last_message": coalesce("end_message", "last_message"),
    }
    return changes.update(state_with_progress, state_updates, where=col("found"))


def _keyed(
    rows: DataFrame, order_by: list[Column | str], start_state: DataFrame
) -> DataFrame:
    numbered_rows = with_row_numbers(
        constraints.accepted(rows, BATCH_ROW), order_by, "place", ["target_id"]
    )
    return (
        numbered_rows.join(
            start_state.select("target_id", "last_identity"), "target_id"
        )
        .withColumn("user_id", zeroifnull("last_identity") + col("place"))
        .select(*TARGET_USERS.columns, "row_no", *_ORIGIN_COLUMNS, "run_no")
    )


def _with_last_identity(state: DataFrame, loaded_rows: DataFrame) -> DataFrame:
    load_stats = loaded_rows.groupBy("target_id").agg(
        F.max("user_id").alias("last_key"), count("*").alias("rows_loaded")
    )
    return (
        state.join(load_stats, "target_id", "left")
        .withColumn("last_identity", coalesce("last_key", "last_identity"))
        .drop("last_key")
        .fillna(0, ["rows_loaded"])
    )


def _summarize_run(run_result: DataFrame, ledger: DataFrame, run_no: int) -> DataFrame:
    ledger_cursors = ledger.withColumnRenamed("last_executed", "ledger_cursor")
    result_with_cursors = run_result.join(ledger_cursors, TARGET_VERSION_KEY, "left")
    text_columns = [
        "previous_version",
        "current_version",
        "last_executed",
        "ledger_cursor",
    ]
    return (
        count_by_key(result_with_cursors, ledger, ["target_id"], "ledger_entries")
        .withColumns({name: lower(name) for name in text_columns})
        .select(
            "target_id",
            lit(run_no).alias("run_no"),
            "version_no",
            "found",
            *INITIAL_STATE,
            "files_run",
            "ledger_entries",
            "ledger_cursor",
            "rows_loaded",
            zeroifnull("last_identity").alias("last_identity"),
        )
    )
