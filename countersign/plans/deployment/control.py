"""Deployment control tables: one state row per target, one ledger row per target and version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, posexplode, when

from countersign.functions.labels import first_matching_label
from countersign.functions.releases import is_setup_folder
from countersign.functions.times import clock_text
from countersign.operators.aggregates import first_per_key
from countersign.operators.changes import update, upsert
from countersign.operators.constraints import enforce_constraints
from countersign.schemas import DEPLOY_LEDGER, DEPLOY_STATE, TARGETS
from countersign.session import run_concurrently
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import StoredTable

REQUESTS = TARGETS.pick("target_id", "requested_version")

# Initial state of a target before any file has been executed.
NO_VERSION = "0"
START_CURSOR = "0"
INITIAL_STATE = {
    "previous_version": NO_VERSION,
    "current_version": NO_VERSION,
    "last_executed": START_CURSOR,
    "last_message": "",
}


class ControlTables:
    """Persisted state and ledger tables for all deployment targets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.state = StoredTable(spark, folder, DEPLOY_STATE.name)
        self.ledger = StoredTable(spark, folder, DEPLOY_LEDGER.name)

    def enrol(self, targets: DataFrame) -> None:
        """Create the tables if they do not exist and insert any missing rows from ``targets``.

        Existing rows are never overwritten because they are newer than the source data.
        """
        run_concurrently(
            self.spark,
            lambda: self.state.append_missing(
                get_source_state(targets), DEPLOY_STATE.key
            ),
            lambda: self.ledger.append_missing(
                get_source_ledger(targets), DEPLOY_LEDGER.key
            ),
        )

    def undeployed(self) -> DataFrame:
        """Return the state rows of targets that have not been bootstrapped."""
        return self.state.read().filter(col("current_version").isNull())


def resolve_version_requests(
    targets: DataFrame, requested: str | DataFrame | None
) -> DataFrame:
    """Return each target's requested version.

    ``requested`` overrides the targets table with one version for all or a DataFrame of requests.
    """
    if isinstance(requested, DataFrame):
        return enforce_constraints(
            materialize(requested.select(REQUESTS.columns)), REQUESTS
        )
    if requested is not None:
        targets = targets.withColumn("requested_version", lit(requested))
    return targets.select(REQUESTS.columns)


def bootstrap_control_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Initialize the state of undeployed targets, leaving all others unchanged.

    Initialization requires a setup file, whose arrival time is recorded as the creation time.
    Returns every target's state with the ``action`` taken: kept, created or no_script.
    """
    tables = Inputs(spark, source)
    control = ControlTables(spark, output_folder(spark, output_dir))
    control.enrol(tables.targets)

    setup_files = tables.release_files.filter(is_setup_folder(col("folder")))
    action = first_matching_label(
        {
            "kept": col("current_version").isNotNull(),
            "no_script": col("file_name").isNull(),
        },
        otherwise="created",
    )
    joined = control.state.read().join(
        select_first_files(setup_files, ["target_id"]), "target_id", "left"
    )
    is_created = col("action") == "created"
    initial_values = {name: lit(value) for name, value in INITIAL_STATE.items()}
    initial_values["created_text"] = clock_text(col("arrived_at"))
    state = update(
        joined.withColumn("action", action), initial_values, where=is_created
    )

    new_rows = state.filter(is_created).select(DEPLOY_STATE.columns)
    if not new_rows.isEmpty():
        control.state.upsert(new_rows, DEPLOY_STATE.key)
    return state.select(
        "target_id",
        "action",
        when(is_created, col("file_name")).alias("setup_file"),
        "previous_version",
        "current_version",
        "last_executed",
        "created_text",
        "last_message",
    )


def select_first_files(files: DataFrame, keys: list[str]) -> DataFrame:
    """Return the first file per key, ordered by lowercase file name and then by file ID."""
    candidates = files.select(*keys, "file_id", "file_name", "arrived_at")
    return first_per_key(candidates, keys, [lower("file_name"), "file_id"])


def get_source_state(targets: DataFrame) -> DataFrame:
    """Select the state columns from the targets table."""
    return targets.select(DEPLOY_STATE.columns)


def get_source_ledger(targets: DataFrame) -> DataFrame:
    """Build a ledger from the first ``version_logs`` entry per target and lowercase version."""
    entries = targets.select(
        "target_id", posexplode("version_logs").alias("place", "entry")
    )
    versions = entries.select(
        "target_id",
        lower("entry.version_no").alias("version_no"),
        "entry.last_executed",
        "place",
    )
    deduplicated = first_per_key(
        versions.dropna(subset=["version_no"]), DEPLOY_LEDGER.key, ["place"]
    )
    return deduplicated.select(DEPLOY_LEDGER.columns)


def build_current_ledger(targets: DataFrame) -> DataFrame:
    """Upsert each deployed target's cursor for its current version into the source ledger."""
    current_cursors = targets.filter(col("current_version") != NO_VERSION).select(
        "target_id", lower("current_version").alias("version_no"), "last_executed"
    )
    return upsert(get_source_ledger(targets), current_cursors, DEPLOY_LEDGER.key)
