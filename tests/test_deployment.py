"""Tests for multi-run deployments with failures, late-arriving files and interruptions."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from countersign.operators.constraints import ConstraintViolation
from countersign.plans.deployment import rollout
from countersign.plans.deployment.control import bootstrap_control_tables
from countersign.plans.deployment.failures import deploy_failure_causes
from countersign.plans.deployment.history import deploy_history_replay
from countersign.plans.deployment.planning import pending_batches
from countersign.sources.inputs import Inputs
from tests.rows import person, release_file, target
from tests.support import at, file_mtimes, rows_of, write_inputs

STATE = ["previous_version", "current_version", "last_executed", "last_message"]


def test_runs_resume_from_cursor_or_ledger(spark, deliver, output_dir, stored):
    def deploy(version, *files):
        result_df = rollout.deploy_version(
            spark, deliver(release_files=files), output_dir, version
        )
        return rows_of(result_df, "found", *STATE, "files_run")[0]

    deliver(deploy_targets=[target(last_identity=40)])
    initial_files = [release_file(1, "6", "c"), release_file(2, "10", "a", None, "b")]
    failing_file = release_file(3, "2", "never", fails=True)
    assert deploy(None, *initial_files, failing_file) == (
        True,
        "0",
        "1.0.0",
        "6",
        "SUCCESS",
        3,
    )

    v2_file = release_file(4, "1", "never", fails=True, folder="version-2.0.0")
    error = "ERROR:Msg 1 its broken"
    assert deploy("2.0.0", v2_file) == (True, "1.0.0", "2.0.0", "1", error, 1)

    late_file = release_file(5, "3", "never")
    new_file = release_file(6, "7", "d")
    assert deploy("1.0.0", late_file, new_file) == (
        True,
        "2.0.0",
        "1.0.0",
        "7",
        "SUCCESS",
        1,
    )

    misnamed = [
        release_file(7, "x", "never"),
        release_file(8, "9", "never", folder="version-9"),
    ]
    assert deploy("9.9.9", *misnamed) == (False, "2.0.0", "1.0.0", "7", "SUCCESS", 0)

    assert stored("target_users", "user_id", "first_name") == list(
        enumerate("abcd", start=41)
    )
    assert stored("rejected_user_rows", "file_id", "row_no") == [(2, 2)]
    assert stored("deploy_ledger") == [(1, "1.0.0", "7"), (1, "2.0.0", "1")]
    assert stored("deploy_state", "last_executed", "last_identity") == [("7", 44)]
    assert stored("misnamed_files", "file_id", "label") == [
        (7, "bad_file"),
        (8, "bad_folder"),
    ]
    assert stored("missing_versions") == [(1, "9.9.9")]


def test_repeatedly_interrupted_run_applies_each_file_exactly_once(
    spark, deliver, output_dir, empty_dir, stored, stopping_at
):
    data_dir = deliver(
        deploy_targets=[target()], release_files=[release_file(1, "1", "a", None)]
    )
    bootstrap_control_tables(spark, data_dir, output_dir)
    for table in ["deploy_runs", "deploy_run_files", "target_users"]:
        with stopping_at(table):
            rollout.deploy_load_rows(spark, data_dir, output_dir)
    with pytest.raises(FileNotFoundError, match="release file 1"):
        rollout.deploy_load_rows(spark, empty_dir, output_dir)

    # A file that arrives between retries belongs to the next run, not the resumed one.
    deliver(release_files=[release_file(2, "2", "b")])
    for table in ["deploy_ledger", "deploy_state"]:
        with stopping_at(table):
            rollout.deploy_load_rows(spark, data_dir, output_dir)
    rollout.deploy_load_rows(spark, data_dir, output_dir)
    assert stored("target_users", "user_id", "first_name") == [(1, "a")]
    assert stored("deploy_state", "last_executed") == [("1",)]

    for _ in range(2):
        users_df = rollout.deploy_load_rows(spark, data_dir, output_dir)
        assert rows_of(users_df, "user_id", "first_name") == [(1, "a"), (2, "b")]
    assert stored("rejected_user_rows", "file_id") == [(1,)]


def test_stop_on_error_retries_from_failed_prefix_number(
    spark, tmp_path, output_dir, stored
):
    def deploy(name, fails):
        files = [
            release_file(1, "2", "a"),
            release_file(2, "06", "b"),
            release_file(3, "6", "c", fails=fails),
            release_file(4, "10", "d"),
        ]
        data_dir = write_inputs(
            tmp_path / name, deploy_targets=[target()], release_files=files
        )
        return rows_of(rollout.deploy_stop_on_error(spark, data_dir, output_dir))

    assert deploy("broken", fails=True) == [(1, 0, 2, 1, 3, 3)]
    assert stored("deploy_state", *STATE) == [
        ("0", "1.0.0", "2", "ERROR:Msg 1 its broken")
    ]
    assert deploy("still_broken", fails=True) == [(1, 2, 2, 0, 3, 3)]
    assert deploy("mended", fails=False) == [(1, 2, 10, 3, 0, None)]
    assert stored("target_users", "user_id", "first_name") == list(
        enumerate("abcd", start=1)
    )
    with pytest.raises(ValueError, match="did not use text order"):
        rollout.deploy_version(spark, str(tmp_path / "mended"), output_dir)


def test_ledger_upsert_is_idempotent(spark, deliver, output_dir):
    logs = [{"version_no": "0.9.0"}, {"version_no": "1.0.0", "last_executed": "1"}]
    data_dir = deliver(
        deploy_targets=[target(version_logs=logs)],
        release_files=[release_file(1, "2B")],
    )
    for action in ("updated", "kept"):
        ledger_df = rollout.deploy_ledger_upsert(spark, data_dir, output_dir)
        assert rows_of(ledger_df) == [
            (1, "0.9.0", None, "kept"),
            (1, "1.0.0", "2b", action),
        ]


def test_requests_apply_per_target_and_duplicates_are_rejected(
    spark, deliver, output_dir
):
    data_dir = deliver(
        deploy_targets=[target(1), target(2)],
        release_files=[release_file(1, "1"), release_file(2, "1", target_id=2)],
    )
    requests_df = spark.createDataFrame(
        [(2, "1.0.0")], "target_id bigint, requested_version string"
    )
    with pytest.raises(ConstraintViolation):
        rollout.deploy_version(
            spark, data_dir, output_dir, requests_df.union(requests_df)
        )
    result_df = rollout.deploy_version(spark, data_dir, output_dir, requests_df)
    assert rows_of(result_df, "target_id", "files_run") == [(1, 0), (2, 1)]


def test_bootstrap_rerun_writes_nothing(spark, deliver, output_dir, stored):
    setup_file = release_file(
        1, "0", folder="Version-0", arrived_at=at("2022-03-05 15:07:30")
    )
    data_dir = deliver(
        deploy_targets=[target(1), target(2), target(3, current_version="1.0.0")],
        release_files=[setup_file],
    )
    actions = rows_of(
        bootstrap_control_tables(spark, data_dir, output_dir), "target_id", "action"
    )
    assert actions == [(1, "created"), (2, "no_script"), (3, "kept")]
    assert stored("deploy_state", "target_id", "current_version", "created_text") == [
        (1, "0", "Mar  5 2022  3:07PM"),
        (2, None, None),
        (3, "1.0.0", None),
    ]
    mtimes_before = file_mtimes(output_dir)
    bootstrap_control_tables(spark, data_dir, output_dir)
    assert file_mtimes(output_dir) == mtimes_before


def test_late_arriving_file_behind_cursor_is_skipped(spark, deliver):
    requests = [
        {"version_no": "1.0.0", "requested_at": at(f"2024-01-0{day}")} for day in (4, 2)
    ]
    arrival_days = {"0": 1, "5": 2, "3": 3, "10": 3, "6": 4, "7": 5}
    files = [
        release_file(int(prefix), prefix, arrived_at=at(f"2024-01-0{day}"))
        for prefix, day in arrival_days.items()
    ]
    data_dir = deliver(
        deploy_targets=[target(past_requests=requests)], release_files=files
    )
    outcomes = dict(
        rows_of(deploy_history_replay(spark, data_dir), "file_id", "outcome")
    )
    applied = dict.fromkeys([5, 6], "applied")
    skipped = dict.fromkeys([0, 3, 10], "skipped")
    assert outcomes == applied | skipped | {7: "waiting"}


def test_failures_are_grouped_by_normalized_error_message(spark, deliver):
    # Synthetic output lines, one entry per release file.
    outputs = [
        ["Msg 11, level 2, line 3", "There's no table called 'a'."],
        [
            "(4 rows)",
            "MSG 11, level 9, line 70",
            None,
            "There's no  table called 'o'brien'.",
        ],
        [
            "Msg 22",
            "Waited 30 seconds.",
            "Msg 11, line 1",
            "There's no table called [b].",
        ],
        ["Msg 22", "Waited 5 seconds.", "Msg 22", "Waited 7.5 seconds."],
        ["(1 row)", "See the errmsg column."],
        ["All is well."],
        None,
    ]
    files = [
        release_file(i, "1", target_id=i % 2, output_lines=o)
        for i, o in enumerate(outputs)
    ]
    causes_df = deploy_failure_causes(spark, deliver(release_files=files))
    columns = [
        "error_code",
        "cause",
        "false_alarm",
        "failed_files",
        "first_error_files",
        "targets",
    ]
    assert rows_of(causes_df, *columns) == [
        ("11", "there's no table called <name>.", False, 3, 2, 2),
        ("22", "waited <number> seconds.", False, 2, 2, 2),
        ("none", "see the errmsg column.", True, 1, 1, 1),
    ]


def test_ledger_upsert_does_not_advance_cursor_without_loading_rows(
    spark, deliver, output_dir
):
    data_dir = deliver(
        deploy_targets=[target()], release_files=[release_file(1, "1", "a", "b")]
    )
    rollout.deploy_ledger_upsert(spark, data_dir, output_dir)
    users_df = rollout.deploy_load_rows(spark, data_dir, output_dir)
    assert rows_of(users_df, "user_id", "first_name") == [(1, "a"), (2, "b")]


def test_deploy_folders_resumes_previous_version_after_switching_back(
    spark, deliver, output_dir, stored, tmp_path
):
    targets_df = Inputs(spark, deliver(deploy_targets=[target()])).targets
    root = tmp_path / "releases"

    def deploy(version: str, files: dict[str, str | None]):
        for path, name in files.items():
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_text(json.dumps({"target_id": 1, **person(name)}))
        # Invalid JSON that would fail the run if this file were read.
        (root / "Version-1.0.0/notes.txt").write_text("not JSON")
        users_df = rollout.deploy_folders(
            spark, str(root), targets_df, output_dir, version
        )
        return rows_of(users_df, "user_id", "first_name", "prefix", "ledger_cursor")

    initial = {"Version-1.0.0/02-b.json": "b", "Version-1.0.0/01- a+.json": "a"}
    ignored = {"Version-1.0.0/_3-x.json": "never", "drafts/1-x.json": "never"}
    assert deploy("1.0.0", initial | ignored) == [
        (1, "a", "01", "02"),
        (2, "b", "02", "02"),
    ]
    assert deploy("2.0.0", {"version-2.0.0/1-c.json": "c"})[2:] == [(3, "c", "1", "1")]
    added = {
        f"Version-1.0.0/{n}.json": name
        for n, name in [("01-late", "never"), ("09-d", "d")]
    }
    assert deploy("1.0.0", added | {"Version-1.0.0/13-e.json": None})[3:] == [
        (4, "d", "09", "13")
    ]
    assert stored("rejected_user_rows", "file_name") == [("13-e.json",)]
    assert stored("misnamed_files", "file_name", "label") == [
        ("1-x.json", "bad_folder"),
        ("_3-x.json", "hidden"),
        ("notes.txt", "bad_file"),
    ]


def test_run_prunes_manifest_partitions_to_requested_version(
    spark, deliver, output_dir
):
    def get_pending(*files):
        pending_df = pending_batches(spark, deliver(release_files=files), output_dir)
        return rows_of(pending_df, "file_id")

    deliver(deploy_targets=[target()])
    assert get_pending(
        *(release_file(n, "1", folder=f"version-{n}.0.0") for n in range(40))
    ) == [(1,)]
    # Corrupt the other versions' partitions so that any run that reads them fails.
    paths = list(Path(output_dir).glob("release_manifest/*/stored_part=*/*.parquet"))
    other_paths = [
        path
        for path in paths
        if 1 not in pq.ParquetFile(path).read()["file_id"].to_pylist()
    ]
    assert len(other_paths) == len(paths) - 1 > 8
    for path in other_paths:
        path.write_bytes(b"not Parquet")

    assert get_pending(release_file(50, "2", "a")) == [(1,), (50,)]
    assert rows_of(
        rollout.deploy_version(spark, deliver(), output_dir), "files_run"
    ) == [(2,)]
    assert get_pending() == []
