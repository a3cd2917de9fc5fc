"""Roll back and redeploy deployment runs without reusing surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from countersign.operators.aggregates import last_per_key
from countersign.operators.changes import union_all
from countersign.operators.joins import prefilter
from countersign.plans.deployment.deliveries import TableReleaseSource
from countersign.plans.deployment.planning import TARGET_VERSION_KEY
from countersign.plans.deployment.rollout import Deployment
from countersign.schemas import BATCH_ROW, DEPLOY_STATE, TARGET_USERS
from countersign.session import run_concurrently
from countersign.sources.inputs import Inputs
from countersign.sources.stored import open_run, find_incomplete_run

_TARGET_RUN_KEY = ["target_id", "run_no"]


def roll_back(spark: SparkSession, folder: str, targets: DataFrame) -> DataFrame:
    """Roll back each given target's latest run in a deployment folder and return the deleted rows.

    Only runs that executed a file on the target or changed its version are considered. The run's
    rows move from the users table to the removed users table, and the target's state and ledger
    are restored. ``last_identity`` is preserved so that later runs never reuse a key.

    Rollback is idempotent: repeating the call deletes nothing more. If a call is interrupted, the
    next one first completes the rollback recorded in the journal.
    """
    deployment = Deployment(spark, folder)
    if run := find_incomplete_run(deployment.runs, deployment.control.state):
        raise RuntimeError(f"Deploy again to finish {run} before taking anything back.")
    num_passes = (
        2 if find_incomplete_run(deployment.rollbacks, deployment.control.state) else 1
    )
    return union_all([_roll_back_runs(deployment, targets) for _ in range(num_passes)])


def deploy_or_roll_back(tables: Inputs, folder: str) -> DataFrame:
    """Deploy the requested versions, then roll back every target with a failed file."""
    deployment = Deployment(tables.spark, folder)
    deployment.run(tables.targets, TableReleaseSource(tables))
    files = deployment.run_files.read_labelled(deployment.runs.labels()[-1])
    return roll_back(tables.spark, folder, files.filter("failed"))


def redeploy_rolled_back(tables: Inputs, folder: str) -> DataFrame:
    """Rerun rolled-back requests that have not been redeployed, using the current release files.

    All other targets are unchanged. Returns the ``key_history``.
    """
    deployment = Deployment(tables.spark, folder)
    latest_runs = _get_latest_run_starts(deployment.runs.read())
    pending_requests = latest_runs.join(
        deployment.rollbacks.read(), _TARGET_RUN_KEY, "semi"
    )
    deployment.run(tables.targets, TableReleaseSource(tables), pending_requests)
    return key_history(tables.spark, folder)


def key_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every user key ever assigned, with its run, source row and a ``removed`` flag."""
    deployment = Deployment(spark, folder)
    tables = {False: deployment.users, True: deployment.removed_users}
    dfs = (
        t.read().withColumn("removed", lit(is_removed))
        for is_removed, t in tables.items()
        if t.exists()
    )
    lineage_cols = ["run_no", "removed", "file_id", "row_no"]
    return union_all(dfs).select(*TARGET_USERS.key, *lineage_cols, *BATCH_ROW.columns)


def _roll_back_runs(deployment: Deployment, targets: DataFrame) -> DataFrame:
    """Journal the runs to roll back, derive all other writes from that, and commit state last."""
    journal = deployment.rollbacks
    control = deployment.control
    users = deployment.users
    run_label = open_run(journal, control.state)
    runs = _get_latest_run_starts(
        deployment.runs.read().join(targets.select("target_id"), "target_id", "semi")
    )
    journal.append(journal.missing(runs, _TARGET_RUN_KEY), run_label)
    rollbacks = journal.read_labelled(run_label)

    rows_to_delete = prefilter(users.read(), rollbacks, "target_id").join(
        rollbacks, _TARGET_RUN_KEY, "semi"
    )
    deployment.removed_users.append(rows_to_delete, run_label)
    removed = deployment.removed_users.read_labelled(run_label)

    ledger_cursors = rollbacks.filter("in_ledger").selectExpr(
        *TARGET_VERSION_KEY, "logged_cursor last_executed"
    )
    run_concurrently(
        deployment.spark,
        lambda: users.upsert(
            removed.limit(0), TARGET_USERS.key, run_label, removed=removed
        ),
        lambda: control.ledger.upsert(
            ledger_cursors,
            TARGET_VERSION_KEY,
            run_label,
            rollbacks.filter("NOT in_ledger"),
        ),
    )
    last_identities = control.state.read().select("target_id", "last_identity")
    restored_state = rollbacks.drop("last_identity").join(last_identities, "target_id")
    control.state.upsert(
        restored_state.select(DEPLOY_STATE.columns), DEPLOY_STATE.key, run_label
    )
    return removed


def _get_latest_run_starts(run_starts: DataFrame) -> DataFrame:
    """Return each target's state at the start of the latest run that affected it."""
    version_changed = ~lower("current_version").eqNullSafe(col("version_no"))
    effective_runs = run_starts.filter(
        col("found") & (version_changed | col("has_pending"))
    )
    return last_per_key(effective_runs, ["target_id"], ["run_no"])
