"""Tests for loads, merges and the install: stored output, idempotency and failure recovery."""

import pytest

from countersign.operators.changes import upsert
from countersign.operators.constraints import ConstraintViolation
from countersign.operators.keys import SEQUENCE_LIMIT, SequenceExhausted
from countersign.plans.loading import inbox, maintenance
from countersign.plans.loading.imports import import_reviews_with_links
from countersign.plans.loading.inserts import (
    assign_sequence_keys,
    stage_batch_rows,
    users_with_delivered_people,
)
from countersign.plans.loading.install import SignoffRelease, install_signoff_release
from countersign.plans.loading.scripts import checked_review_writes
from countersign.plans.reports.signoff import signoff_report
from countersign.plans.reports.tasks import task_report
from countersign.session import create_sibling_session
from countersign.sources.inputs import Inputs
from countersign.sources.stored import StoredTable
from tests.rows import association, item, record, release_file, review
from tests.support import at, file_mtimes, rows_of


def test_load_recovers_from_failures_and_processes_each_record_once(
    spark, deliver, output_dir, stored, stopping_at
):
    records = [
        record(1, "1"),
        record(2, "2", dsr_title=None),
        record(3, "02"),
        record(4, "2"),
    ]
    data_dir = deliver(fact_dsr=[review(1, source_id=7)], dsr_inbox=records * 2)
    inbox.open_review_table(Inputs(spark, data_dir), output_dir)
    for table in ["review_loads", "refused_records", "fact_dsr"]:
        with stopping_at(table):
            inbox.load_reviews(spark, data_dir, output_dir)

    def load():
        return rows_of(
            inbox.load_reviews(spark, data_dir, output_dir), "record_id", "outcome"
        )

    outcomes = [(1, "exists"), (2, "invalid"), (3, "loaded"), (4, "repeated")]
    assert load() == outcomes
    mtimes_before = file_mtimes(output_dir)
    assert load() == outcomes and file_mtimes(output_dir) == mtimes_before

    deliver(dsr_inbox=[record(5, "2"), record(6, "9" * 24)])
    assert load() == [*outcomes, (5, "exists"), (6, "loaded")]
    assert stored("fact_dsr", "dsr_id", "source_id") == [
        (1, 7),
        (2, None),
        (10**24 - 1, None),
    ]
    rejected = stored("refused_records", "record_id", "dsr_id", "invalid_columns")
    assert rejected == [(1, "1", ""), (2, "2", "dsr_title"), (4, "2", ""), (5, "2", "")]


def test_merge_preserves_unlisted_columns_and_is_idempotent(
    spark, deliver, output_dir, stored
):
    data_dir = deliver(
        fact_dsr=[
            review(i, source_id=7, updated_date_time=at("2024-01-02")) for i in (1, 2)
        ],
        dsr_inbox=[
            record(1, "1", dsr_title="Tie", updated_date_time="2024-01-01 23:59:59.5"),
            record(
                2, "2", dsr_title="Older", updated_date_time="2024-01-01 23:59:59.4"
            ),
            record(3, "3", dsr_title="First"),
            record(4, "3", dsr_title="Second"),
            record(5, "3", updated_date_time="soon"),
        ],
    )
    for _ in range(2):
        inbox.merge_review_changes(spark, data_dir, output_dir)
        merged = stored("fact_dsr", "dsr_id", "dsr_title", "source_id")
        assert merged == [(1, "Tie", 7), (2, "Title", 7), (3, "Second", None)]
        assert stored("invalid_records", "record_id", "updated_date_time") == [
            (5, "soon")
        ]


@pytest.mark.parametrize(
    "job",
    [
        maintenance.backfill_column,
        maintenance.add_column,
        maintenance.acknowledge_submissions,
        maintenance.update_where,
        stage_batch_rows,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, output_dir, job):
    first_result = rows_of(job(spark, awkward_dir, output_dir))
    assert rows_of(job(spark, awkward_dir, output_dir)) == first_result


def test_duplicate_links_are_deactivated_in_stored_table(
    spark, deliver, output_dir, stored
):
    links = [association(1, 1, is_active="0"), *(association(i, 1) for i in (2, 3, 4))]
    data_dir = deliver(rel_dsr_association=[*links, association(5, 2)])
    duplicates = maintenance.duplicate_links(spark, data_dir, output_dir)
    assert rows_of(duplicates) == [(3, 1, 2, 3), (4, 1, 2, 3)]
    assert stored("rel_dsr_association", "id", "is_active") == list(
        enumerate("01001", start=1)
    )
    assert maintenance.duplicate_links(spark, data_dir, output_dir).isEmpty()


def test_exhausted_sequence_writes_nothing(spark, awkward_dir, output_dir):
    with pytest.raises(SequenceExhausted):
        assign_sequence_keys(spark, awkward_dir, output_dir, start=SEQUENCE_LIMIT)
    assert file_mtimes(output_dir) == {}


def test_install_resumes_from_incomplete_steps(
    spark, deliver, output_dir, stored, stopping_at
):
    data_dir = deliver(
        inventory=[item("implementation", 1, pre_dsr="N"), item("submission", 1)],
        ref_codes=[
            {"kind": "dsr_status", "code_id": 1, "code_name": "Open"},
            {"kind": "dsr_status", "code_id": 2},
        ],
    )

    def install(loaded_at):
        return SignoffRelease(Inputs(spark, data_dir), output_dir).install(loaded_at)

    with stopping_at("fact_submission"):
        install("2024-01-01")
    resumed_steps = install("2024-02-02")
    assert resumed_steps == [
        "create fact_submission",
        "backfill pre_dsr",
        "add dsr_acknowledged",
    ]
    mtimes_before = file_mtimes(output_dir)
    assert install("2024-03-03") == [] and file_mtimes(output_dir) == mtimes_before

    loaded_at = at("2024-01-01")
    assert stored("ref_dsr_status") == [
        (1, "Open", "Y", loaded_at, -4, loaded_at, None)
    ]
    assert stored("fact_implementation_system", "pre_dsr") == [("Y",)]
    assert stored("fact_submission", "dsr_acknowledged") == [(None,)]


@pytest.mark.parametrize(
    "reviews", [[review(1), review(1)], [review(1, dsr_title=None)]]
)
def test_install_rejects_constraint_violations(spark, deliver, output_dir, reviews):
    release = SignoffRelease(Inputs(spark, deliver(fact_dsr=reviews)), output_dir)
    with pytest.raises(ConstraintViolation, match="fact_dsr"):
        release.install()
    assert not release.tables["reviews"].exists()


def test_reports_on_installed_tables_match_reports_on_inputs(
    spark, awkward_dir, output_dir
):
    release = SignoffRelease(Inputs(spark, awkward_dir), output_dir)
    release.install()
    release.publish_reports()
    for report in (signoff_report, task_report):
        installed_rows = rows_of(spark.table(report.__name__))
        assert installed_rows == rows_of(report(spark, awkward_dir))


def test_installed_views_reflect_later_merges_across_sessions(
    spark, deliver, output_dir
):
    data_dir = deliver(fact_dsr=[review(1)], rel_dsr_association=[association(1, 1)])
    install_signoff_release(spark, data_dir, output_dir)
    reader_session = create_sibling_session(spark)
    assert rows_of(reader_session.sql("SELECT title FROM signoff_report")) == [
        ("Title",)
    ]

    deliver(dsr_inbox=[record(1, "1", dsr_title="Renamed")])
    inbox.merge_review_changes(create_sibling_session(spark), data_dir, output_dir)
    assert rows_of(reader_session.sql("SELECT title FROM signoff_report")) == [
        ("Renamed",)
    ]
    assert len(spark.newSession().table("task_report").columns) == 26


def test_load_resumed_after_merge_does_not_duplicate_ids(
    spark, deliver, output_dir, stored, stopping_at
):
    data_dir = deliver(dsr_inbox=[record(1, "5")])
    inbox.open_review_table(Inputs(spark, data_dir), output_dir)
    with stopping_at("fact_dsr"):
        inbox.load_reviews(spark, data_dir, output_dir)
    inbox.merge_review_changes(spark, data_dir, output_dir)
    outcomes = inbox.load_reviews(spark, data_dir, output_dir)
    assert rows_of(outcomes, "record_id", "outcome") == [(1, "exists")]
    assert stored("fact_dsr", "dsr_id") == [(5,)]


@pytest.mark.parametrize(
    ("assignments", "complaint"),
    [
        ({"id": "2"}, "id is the key"),
        ({"is_active": "NULL"}, "is_active is required"),
        ({"is_active": "10"}, "is_active has at most 1"),
    ],
)
def test_rejected_update_leaves_table_unchanged(
    spark, deliver, output_dir, stored, assignments, complaint
):
    data_dir = deliver(rel_dsr_association=[association(1, 1), association(2, 1)])
    with pytest.raises(ConstraintViolation, match=complaint):
        maintenance.update_where(spark, data_dir, output_dir, "id = 1", assignments)
    assert stored("rel_dsr_association", "id", "is_active") == [(1, "1"), (2, "1")]


def test_upsert_rejects_duplicate_source_keys(spark):
    with pytest.raises(ConstraintViolation, match="repeated key"):
        upsert(spark.range(2), spark.range(1).union(spark.range(1)), ["id"])


def test_script_continues_after_rejected_statements_and_resumes_after_failure(
    spark, deliver, output_dir, stored, monkeypatch
):
    data_dir = deliver(
        fact_dsr=[
            review(1, release_identifier="R1", dsr_closure_date=at("2024-01-01")),
            review(2),
            review(3, dsr_title="x" * 501),
        ],
        dsr_inbox=[record(1, "2", dsr_title="New")],
    )
    original_append = StoredTable.append

    def failing_append(table, rows, label=None):
        assert (table.name, label[-2:]) != (
            "review_statements",
            "-3",
        ), "stopped by the test"
        return original_append(table, rows, label)

    with monkeypatch.context() as patch, pytest.raises(AssertionError, match="stopped"):
        patch.setattr(StoredTable, "append", failing_append)
        checked_review_writes(spark, data_dir, output_dir)
    assert rows_of(checked_review_writes(spark, data_dir, output_dir)) == [
        (1, 0, 0, 1, False, 2, 2, 10),
        (2, 0, 0, 0, True, 2, 2, 8),
        (3, 0, 0, 0, True, 2, 2, 11),
        (4, 1, 0, 0, False, 2, 2, 11),
        (5, 0, 0, 1, False, 2, 2, 11),
        (6, 0, 0, 0, True, 2, 1, 11),
    ]
    assert stored("fact_dsr", "dsr_title") == [("New",), ("Title R1",)]
    assert stored("overlong_reviews", "dsr_id") == [(3,)]
    assert stored("review_statements", "statement_no", "broken")[3] == (
        4,
        "dsr_title is required",
    )


def test_import_resumed_after_failure_preserves_assigned_keys(
    spark, deliver, output_dir, stored, stopping_at
):
    data_dir = deliver(
        fact_dsr=[review(9), review(4, audit_created_date_time=at("2023-01-01"))],
        rel_dsr_association=[
            association(10, 9, association_date=at("2024-01-01")),
            association(20, 4),
            association(30, 9),
            association(40, 77),
        ],
    )
    with stopping_at("imported_rel_dsr_association"):
        import_reviews_with_links(spark, data_dir, output_dir)
    assert rows_of(import_reviews_with_links(spark, data_dir, output_dir)) == [
        ("fact_dsr", 4, 2, 2, 2),
        ("fact_dsr", 9, 1, 1, 1),
        ("rel_dsr_association", 10, 3, 3, 1),
        ("rel_dsr_association", 20, 2, 2, 2),
        ("rel_dsr_association", 30, 1, 1, 1),
    ]
    assert stored("orphan_rel_dsr_association", "id") == [(40,)]


def test_second_user_load_continues_id_sequence(spark, deliver, output_dir):
    deliver(ref_user_base=[{"user_id": 7}])
    for new_file in [release_file(1, "1", "b"), release_file(2, "2", "a", "b")]:
        users = users_with_delivered_people(
            spark, deliver(release_files=[new_file]), output_dir
        )
    assert rows_of(users, "user_id", "first_name") == [(7, None), (8, "b"), (9, "a")]
