"""Tests for deployment rollback: rows, state and ledger are restored, but keys are not reused."""

import pytest

from countersign.plans.deployment import rollback
from countersign.plans.deployment.rollout import deploy_version
from countersign.session import create_sibling_session
from countersign.sources.inputs import Inputs
from tests.rows import release_file, target
from tests.support import rows_of, write_inputs

HISTORY = ["target_id", "user_id", "run_no", "removed", "first_name"]


def test_failed_release_is_rolled_back_and_redeployed_with_new_keys(
    spark, tmp_path, output_dir, stored
):
    def build_inputs(name: str, fails: bool) -> Inputs:
        logs = [{"version_no": "1.0.0", "last_executed": "1"}]
        state = {"current_version": "0.9.0", "last_executed": "7", "version_logs": logs}
        files = [
            release_file(1, "2", "a"),
            release_file(2, "3", "b", fails=fails),
            release_file(3, "1", "c", target_id=2),
            release_file(4, "1", "d", target_id=3, fails=fails),
        ]
        targets = [target(1, last_identity=40, **state), target(2), target(3)]
        data_dir = write_inputs(
            tmp_path / name, deploy_targets=targets, release_files=files
        )
        return Inputs(create_sibling_session(spark), data_dir)

    removed_df = rollback.deploy_or_roll_back(
        build_inputs("broken", fails=True), output_dir
    )
    assert rows_of(removed_df, "user_id") == [(41,)] and stored(
        "target_users", "target_id"
    ) == [(2,)]
    state = stored(
        "deploy_state", "target_id", "current_version", "last_executed", "last_identity"
    )
    assert state == [(1, "0.9.0", "7", 41), (2, "1.0.0", "1", 1), (3, None, None, None)]
    assert stored("deploy_ledger") == [(1, "1.0.0", "1"), (2, "1.0.0", "1")]

    history_df = rollback.redeploy_rolled_back(
        build_inputs("mended", fails=False), output_dir
    )
    assert rows_of(history_df, *HISTORY) == [
        (1, 41, 1, True, "a"),
        (1, 42, 2, False, "a"),
        (1, 43, 2, False, "b"),
        (2, 1, 1, False, "c"),
        (3, 1, 2, False, "d"),
    ]


def test_interrupted_or_repeated_rollback_removes_only_last_run(
    spark, deliver, output_dir, stored, stopping_at
):
    deliver(deploy_targets=[target()])
    for files in ([release_file(1, "1", "a")], [release_file(2, "2", "b")], []):
        deploy_version(spark, deliver(release_files=files), output_dir)
    targets_df = Inputs(spark, deliver()).targets
    for table in [
        "deploy_rollbacks",
        "removed_user_rows",
        "target_users",
        "deploy_state",
    ]:
        with stopping_at(table):
            rollback.roll_back(spark, output_dir, targets_df)
    with pytest.raises(RuntimeError, match="roll_back again"):
        deploy_version(spark, deliver(), output_dir)

    assert rows_of(rollback.roll_back(spark, output_dir, targets_df), "first_name") == [
        ("b",)
    ]
    assert rollback.roll_back(spark, output_dir, targets_df).isEmpty()
    history = rows_of(rollback.key_history(spark, output_dir), *HISTORY)
    assert history == [(1, 1, 1, False, "a"), (1, 2, 2, True, "b")]
    assert stored("deploy_state", "last_executed", "last_identity") == [("1", 2)]
    assert stored("deploy_ledger") == [(1, "1.0.0", "1")]
