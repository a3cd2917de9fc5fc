"""Check jobs against hand-computed results, independently of their reference SQL."""

import pytest

from countersign.plans.deployment import audits, failures, manifest, planning, rollout
from countersign.plans.loading.inbox import review_status_history
from countersign.plans.reports.live import live_report_views
from countersign.plans.reviews.status import platform_status_rollup
from countersign.plans.tasks.staffing import staff_open_tasks
from countersign.plans.tasks.workflow import (
    close_tasks_of_closed_reviews,
    raise_missing_tasks,
)
from tests.rows import association, item, record, release_file, review, target
from tests.support import at, rows_of

PADDED = ["01", "02", "03", "04", "05", "06", "09", "10", "11", "13"]
UNPADDED = ["1", "2", "3", "4", "5", "6"]


def files(
    prefixes: list[str], version: str = "1.0.0", id_offset: int = 0
) -> list[dict]:
    return [
        release_file(id_offset + int(p), p, folder=f"version-{version}")
        for p in prefixes
    ]


@pytest.mark.parametrize(
    ("prefixes", "cursor", "expected"),
    [
        (PADDED, "06", ["09", "10", "11", "13"]),
        (PADDED, "6", []),
        (UNPADDED + ["10"], None, ["1", "10", "2", "3", "4", "5", "6"]),
        (UNPADDED + ["10"], "5", ["6"]),
    ],
)
def test_pending_files_use_lexicographic_order(
    spark, deliver, prefixes, cursor, expected
):
    deploy_target = target(current_version="1.0.0", last_executed=cursor)
    data_dir = deliver(deploy_targets=[deploy_target], release_files=files(prefixes))
    pending_df = planning.pending_batches(spark, data_dir)
    assert rows_of(pending_df, "run_order", "prefix") == list(
        enumerate(expected, start=1)
    )


def test_gaps_and_out_of_order_files_are_counted_per_folder(spark, deliver):
    input_files = files(PADDED, "2.6.5") + files(UNPADDED + ["10"], "2.6.9", 100)
    assert rows_of(
        audits.prefix_order_conflicts(spark, deliver(release_files=input_files))
    ) == [
        (1, "version-2.6.5", 10, 0, 3, 0),
        (1, "version-2.6.9", 7, 0, 3, 1),
    ]


def test_catch_up_plan_orders_releases_numerically_up_to_requested_version(
    spark, deliver
):
    logs = [{"version_no": "2.6.5", "last_executed": "10"}]
    data_dir = deliver(
        deploy_targets=[target(requested_version="2.10.0", version_logs=logs)],
        release_files=[
            *files(PADDED, "2.6.5"),
            *files(["1"], "2.10.0", 100),
            *files(["1"], "3.0.0", 200),
        ],
    )
    plan_df = planning.deploy_catch_up_plan(spark, data_dir)
    assert rows_of(plan_df, "run_order", "file_id") == [(1, 11), (2, 13), (3, 101)]


def test_manifest_validation_writes_misnamed_files_report(
    spark, deliver, output_dir, stored
):
    folders = ["VERSION-0", "version-1.2", "plain", "x-v1.2.3x", "version-1.2.3"]
    input_files = [
        release_file(i, "a1"[: 2 - i // 4], folder=name)
        for i, name in enumerate(folders)
    ]
    labels_df = manifest.validate_manifest(
        spark, deliver(release_files=input_files), output_dir
    )
    assert rows_of(labels_df.filter("file_id IN (0, 3)"), "label") == [
        ("bootstrap",),
        ("ok",),
    ]
    assert stored("misnamed_files", "folder", "file_name", "label") == [
        ("plain", "a1-file2.sql", "bad_folder"),
        ("version-1.2", "a1-file1.sql", "bad_folder"),
        ("version-1.2.3", "a-file4.sql", "bad_file"),
    ]


def test_failure_behind_initial_cursor_is_unretried_without_ledger_entry(
    spark, deliver
):
    failing_files = [release_file(1, "0", fails=True), release_file(2, "1", fails=True)]
    data_dir = deliver(deploy_targets=[target()], release_files=failing_files)
    assert rows_of(failures.deploy_unretried_failures(spark, data_dir), "file_id") == [
        (1,)
    ]


def test_redeploying_previous_version_does_not_rerun_files(spark, deliver):
    input_files = [
        release_file(1, "4", "a", "b"),
        release_file(2, "1B", "c", folder="v-2.0.0RC"),
    ]
    data_dir = deliver(
        deploy_targets=[target(last_identity=5)], release_files=input_files
    )
    assert rows_of(rollout.deploy_two_versions(spark, data_dir)) == [
        (1, 1, "1.0.0", True, "0", "1.0.0", "4", "SUCCESS", 1, 1, "4", 2, 7),
        (1, 2, "2.0.0rc", True, "1.0.0", "2.0.0rc", "1b", "SUCCESS", 1, 2, "1b", 1, 8),
        (1, 3, "1.0.0", True, "2.0.0rc", "1.0.0", "4", "SUCCESS", 0, 2, "4", 0, 8),
    ]


def test_status_history_is_ordered_by_update_time(spark, deliver):
    changes = [("3", "1"), ("1", "1"), ("4", "2"), ("4", None), ("5", None), ("6", "1")]
    records = [
        record(
            record_id,
            "7",
            updated_date_time=f"2024-01-0{day} 00:00:00",
            dsr_status_id=status,
        )
        for record_id, (day, status) in enumerate(changes)
    ]
    assert rows_of(review_status_history(spark, deliver(dsr_inbox=records * 2))) == [
        (7, 1, 1, at("2024-01-01"), at("2024-01-04")),
        (7, 2, None, at("2024-01-04"), at("2024-01-06")),
        (7, 3, 1, at("2024-01-06"), None),
    ]


def test_platform_subtotals_count_each_review_once(spark, deliver):
    links = [(1, 1), (1, 1), (1, 2), (2, 2)]
    data_dir = deliver(
        fact_dsr=[
            review(1, dsr_status_id=1),
            review(2),
            review(3, model_id=11),
            review(4, is_active="0"),
        ],
        rel_dsr_platform=[
            {"dsr_id": dsr_id, "fact_sys_id": platform_id}
            for dsr_id, platform_id in links
        ],
        inventory=[
            item("implementation", 1, ait="N", item_name="Own"),
            item("implementation", 2, sys_id=1),
        ],
        ref_codes=[
            {"kind": "system", "code_id": 1, "code_name": "Listed"},
            {"kind": "dsr_status", "code_id": 1, "code_name": "Open"},
        ],
    )
    assert rows_of(platform_status_rollup(spark, data_dir)) == [
        ("detail", None, None, 1, 1),
        ("detail", "Listed", None, 1, 1),
        ("detail", "Listed", "Open", 1, 1),
        ("detail", "Own", "Open", 1, 1),
        ("platform", None, None, 1, 1),
        ("platform", "Listed", None, 2, 1),
        ("platform", "Own", None, 1, 1),
        ("total", None, None, 3, 2),
    ]


def test_missing_task_is_created_once_for_latest_workflow_step_only(
    spark, deliver, output_dir
):
    early, late = at("2024-03-09"), at("2024-06-01")
    task_type = {"kind": "task_type", "workflow_type": "DSR", "timeline_days": 2}
    data_dir = deliver(
        ref_codes=[
            task_type | {"code_id": 21},
            task_type | {"code_id": 22, "is_computed": "Y"},
        ],
        fact_task=[
            {"task_id": 50, "task_type_id": 21, "generic_type": "DSR", "generic_id": 3}
        ],
        fact_dsr=[
            review(1, audit_created_date_time=early),
            review(2, audit_created_date_time=late, dsr_submission_date=early),
            review(3, audit_created_date_time=early),
            review(4, audit_created_date_time=early, actual_deployment_date=late),
            review(5, audit_created_date_time=early, dsr_closure_date=late),
        ],
    )
    assert rows_of(raise_missing_tasks(spark, data_dir, output_dir)) == [
        (51, 21, "DSR", 1, 10, early, at("2024-03-11")),
        (52, 22, "DSR", 2, 10, early, None),
    ]
    assert raise_missing_tasks(spark, data_dir, output_dir).isEmpty()


def test_live_views_reflect_merge_deactivation_and_task_closure(spark, deliver):
    stale_fields = {"entity_in_progress": "N", "association_date": at("2022-01-01")}
    data_dir = deliver(
        fact_dsr=[review(1, dsr_closure_date=at("2024-01-01")), review(2)],
        rel_dsr_association=[association(1, 1, **stale_fields), association(2, 2)],
        dsr_inbox=[record(1, "2", dsr_title="Renamed")],
        ref_codes=[{"kind": "task_type", "code_id": 1}],
        fact_task=[
            {"task_id": 1, "task_type_id": 1, "generic_type": "DSR", "generic_id": 1}
        ],
        rel_task_user=[{"task_user_id": 1, "task_id": 1, "user_id": 1}],
    )
    assert rows_of(live_report_views(spark, data_dir)) == [
        ("after", 1, 0, None, None, None, 1, 0),
        ("after", 2, 1, "Renamed", None, 1, 0, 0),
        ("before", 1, 1, "Title", None, 1, 1, 1),
        ("before", 2, 1, "Title", None, 2, 0, 0),
    ]


def test_closes_only_open_signoff_tasks_of_closed_reviews_idempotently(
    spark, deliver, output_dir, stopping_at
):
    ended_at = at("2023-01-01")
    closed_at = at("2024-01-01")
    task_rows = [
        ("DSR", 1, None),
        ("DSR", 1, ended_at),
        ("dsr", 1, None),
        ("DSR", 2, None),
    ]
    columns = ("generic_type", "generic_id", "end_date")
    deliver(
        fact_task=[
            {"task_id": n, **dict(zip(columns, row))} for n, row in enumerate(task_rows)
        ]
    )
    close_tasks_of_closed_reviews(spark, deliver(), output_dir)
    data_dir = deliver(
        fact_dsr=[review(1, is_active="0", dsr_closure_date=closed_at), review(2)]
    )
    with stopping_at("fact_task"):
        close_tasks_of_closed_reviews(spark, data_dir, output_dir)
    for is_first in (True, False):
        tasks_df = close_tasks_of_closed_reviews(spark, data_dir, output_dir)
        expected = [
            (0, closed_at, is_first),
            (1, ended_at, False),
            (2, None, False),
            (3, None, False),
        ]
        assert rows_of(tasks_df, "task_id", "end_date", "closed_now") == expected


def test_role_is_assigned_to_latest_assignee_for_subject_or_left_vacant(
    spark, deliver, output_dir, stored
):
    def make_task(task_id, day, **columns):
        defaults = {
            "generic_type": "CUS",
            "tool_id": 5,
            "start_date": at(f"2024-01-0{day}"),
        }
        return {"task_id": task_id} | defaults | columns

    assignments = [
        (1, "DEV", 11),
        (2, "DEV", 13),
        (2, "DEV", 12),
        (3, "REV", 14),
        (7, "OWN", 15),
    ]
    assignments += [(7, "REV", None)]
    data_dir = deliver(
        ref_codes=[
            {"kind": "task_type", "code_id": 1, "task_recipient": " DEV,REV ,,DEV,OWN"}
        ],
        fact_task=[
            make_task(1, 2),
            make_task(2, 2),
            make_task(3, 3),
            make_task(7, 2, task_type_id=1),
        ],
        rel_task_user=[
            {
                "task_user_id": 40 + n,
                "task_id": task_id,
                "role_type_code": role,
                "user_id": user_id,
            }
            for n, (task_id, role, user_id) in enumerate(assignments)
        ],
    )
    vacant = (7, "REV", None, None, None)
    assert rows_of(staff_open_tasks(spark, data_dir, output_dir)) == [
        (7, "DEV", 2, 12, 46),
        vacant,
    ]
    assert rows_of(staff_open_tasks(spark, data_dir, output_dir)) == [vacant]
    assert stored("rel_task_user")[len(assignments) :] == [
        (46, 7, 12, None, "DEV", None)
    ]
    assert stored("vacant_roles") == [(7, "REV")]
