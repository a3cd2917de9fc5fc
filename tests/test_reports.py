"""Tests for the sign-off and task report business rules, using hand-computed expected results."""

from collections import Counter

import pytest

from countersign.plans.reports.dependencies import JOIN_KEYS
from countersign.plans.reports.overview import model_overview
from countersign.plans.reports.refresh import StoredReport, signoff_report_refresh
from countersign.plans.reports.signoff import (
    COLUMNS,
    reviews_missing_from_report,
    signoff_report,
    build_signoff_report,
)
from countersign.plans.reports.tasks import task_report
from countersign.session import create_sibling_session
from countersign.sources.inputs import Inputs
from countersign.sources.stored import StoredTable
from tests.rows import association, item, record, review
from tests.support import file_mtimes, rows_of, write_inputs

TASK_TYPE = {"kind": "task_type", "code_id": 1}


def child_link(link_id, dsr_id, model_id, is_active="1"):
    link = {"dsr_ims_association_id": link_id, "dsr_id": dsr_id, "is_active": is_active}
    return link | {"ims_model_number_child": model_id}


def assigned_tasks(*subjects):
    """Build input rows with one task per (generic_type, tool_id, generic_id), assigned to user 1."""
    columns = ("generic_type", "tool_id", "generic_id")
    return {
        "fact_task": [
            {"task_id": i, "task_type_id": 1, **dict(zip(columns, subject))}
            for i, subject in enumerate(subjects)
        ],
        "rel_task_user": [
            {"task_user_id": i, "task_id": i, "user_id": 1}
            for i in range(len(subjects))
        ],
        "ref_codes": [TASK_TYPE],
    }


def test_every_review_is_reported_or_has_exclusion_reason(spark, deliver):
    data_dir = deliver(
        fact_dsr=[review(1), review(2, is_active="Y"), review(3), review(4), review(5)],
        rel_dsr_association=[
            association(1, 1),
            association(2, 2),
            association(4, 4, is_active="0"),
            association(5, 5, model_id=None),
        ],
        rel_dsr_ims_association=[child_link(1, 5, None)],
    )
    assert rows_of(signoff_report(spark, data_dir), "dsr_id") == [(1,)]
    assert rows_of(
        reviews_missing_from_report(spark, data_dir), "dsr_id", "reason"
    ) == [
        (2, "inactive"),
        (3, "no_association"),
        (4, "no_active_association"),
        (5, "no_model_match"),
    ]


def test_association_on_submitted_model_fans_out_to_all_covered_models(spark, deliver):
    platform = {"dsr_id": 1, "ait": "Y"}
    data_dir = deliver(
        fact_dsr=[review(1, source_id=7), review(2)],
        rel_dsr_association=[
            association(1, 1, entity_id=7),
            association(2, 2, entity_id=7),
        ],
        rel_dsr_ims_association=[
            child_link(1, 1, 11, "0"),
            child_link(2, 1, None),
            child_link(3, 2, 11),
        ],
        rel_dsr_platform=[
            platform | {"id": 1, "fact_sys_id": 1, "is_active": "1"},
            platform | {"id": 2, "fact_sys_id": 2, "is_active": "0"},
        ],
        inventory=[
            item("submission", 7, model_id=10, submission_status="Model Validation"),
            item("implementation", 1, ait="N", item_name="Own", sys_id=3),
            item("implementation", 2, ait=None, item_name="Unused", sys_id=3),
        ],
        ref_codes=[{"kind": "system", "code_id": 3, "code_name": "Listed"}],
    )
    signoff_report(spark, data_dir)
    columns = (
        "view_id, dsr_id, model_id, production_platform, is_source, entity_in_progress"
    )
    assert rows_of(spark.sql(f"SELECT {columns} FROM signoff_report")) == [
        (1, 1, None, "Own", "N", "Y"),
        (2, 1, None, "Listed", "N", "Y"),
        (3, 1, 10, "Own", "Y", "Y"),
        (4, 1, 10, "Listed", "Y", "Y"),
        (5, 1, 11, "Own", "N", "Y"),
        (6, 1, 11, "Listed", "N", "Y"),
        (7, 2, 10, None, "N", "N"),
    ]


def test_duplicate_reviews_multiply_rows_but_duplicate_submissions_do_not(
    spark, deliver
):
    submission = item(
        "submission", 7, model_id=10, submission_status="Model Validation"
    )
    data_dir = deliver(
        fact_dsr=[
            review(1, source_id=7),
            review(2),
            review(2),
            review(None, source_id=7),
        ],
        rel_dsr_association=[association(n, n, entity_id=7) for n in (1, 2, None)],
        inventory=[submission, submission, item("submission", None, model_id=10)],
        ref_user_base=[{"user_id": None, "full_name": "A"}],
    )
    columns = ["dsr_id", "is_source", "entity_in_progress", "dsr_reviewer_name"]
    assert rows_of(build_signoff_report(Inputs(spark, data_dir)), *columns) == [
        (1, "Y", "Y", None),
        (2, "N", "N", None),
        (2, "N", "N", None),
    ]


def test_each_task_type_uses_its_own_lookup(spark, deliver):
    expected = {
        ("CUS", 5, None): ("Tool", 6, None),
        ("CUS Submission", 5, None): ("Tool", 6, None),
        ("CUS CR", 5, None): ("Tool", 5, None),
        ("CUS RAI", None, 8): ("Tool", 6, None),
        ("CUS", 3, None): (None, None, None),
        ("Attestation", 5, None): ("Yearly", 5, None),
        ("EST MIDC", 5, None): ("Quarterly", 5, None),
        ("OI", 5, None): ("Model 3", 3, None),
        ("DSR", None, None): (None, None, None),
        ("RAI", None, 8): ("N/A", None, 80),
        ("RM", 5, 8): ("Model 5", 5, 81),
        ("cus", 5, 8): ("Model 5", 5, None),
        (None, None, None): ("N/A", None, None),
    }
    data_dir = deliver(
        **assigned_tasks(*expected),
        inventory=[
            *(item("model", i, item_name=f"Model {i}") for i in (3, 5, 7)),
            *(item("oi", i, ref_id=5, model_id=i) for i in (7, 3, 1)),
            item("cus", 5, item_name="Tool", model_id=6),
            item("cus_rai", 8, ref_id=5),
            item("attestation", 5, item_name="Yearly"),
            item("midc", 5, item_name="Quarterly"),
            item("rai", 8, ref_id=80),
            item("rm", 8, ref_id=81),
        ],
    )
    columns = [
        "generic_type",
        "tool_id",
        "generic_id",
        "tool_name",
        "model_id",
        "mrf_source_id",
    ]
    assert {
        row[:3]: row[3:] for row in rows_of(task_report(spark, data_dir), *columns)
    } == expected


def test_multiple_user_rows_aggregate_to_sorted_distinct_names(spark, deliver):
    names = [
        {"display_name": "b"},
        {"display_name": "b"},
        {"last_name": "Z", "first_name": "Y"},
        {"last_name": "Half"},
    ]
    users = [{"user_id": 1, **name} for name in names]
    task_report(spark, deliver(**assigned_tasks(("DSR", 1, 1)), ref_user_base=users))
    assert rows_of(spark.sql("SELECT assigned_user FROM task_report")) == [("Z Y | b",)]


def test_duplicate_inventory_item_fails_report_only_when_referenced(spark, deliver):
    deliver(
        **assigned_tasks(("DSR", 5, None)), inventory=[item("cus", 5), item("cus", 5)]
    )
    tool_task = {"task_id": 9, "task_type_id": 1, "generic_type": "CUS", "tool_id": 5}
    assert len(task_report(spark, deliver(fact_task=[tool_task])).collect()) == 1

    data_dir = deliver(rel_task_user=[{"task_user_id": 9, "task_id": 9, "user_id": 1}])
    with pytest.raises(Exception, match="several rows with cus_id 5"):
        task_report(spark, data_dir).collect()


def test_tool_id_treated_as_model_id_resolves_despite_id_collisions(spark, deliver):
    expected = {
        ("CUS CR", 1, None): (None, 1),
        ("CUS", 1, None): (None, None),
        ("CUS CR", 2, None): ("Tool", None),
        ("Attestation", 3, None): ("Yearly", 3),
        ("EST MIDC", None, 1): (None, None),
        ("CUS", 4, None): ("Tool", 1),
    }
    data_dir = deliver(
        **assigned_tasks(*expected),
        inventory=[
            *(item("model", i, item_name="Model") for i in (1, 3, 4, 4, None)),
            *(item("cus", i, item_name="Tool", model_id=1) for i in (2, 4)),
            item("attestation", 3, item_name="Yearly"),
        ],
    )
    columns = ["generic_type", "tool_id", "generic_id", "tool_name", "model_id"]
    assert {
        row[:3]: row[3:] for row in rows_of(task_report(spark, data_dir), *columns)
    } == expected

    deliver(
        fact_task=[
            {"task_id": 9, "task_type_id": 1, "generic_type": "CUS CR", "tool_id": 4}
        ]
    )
    assert rows_of(model_overview(spark, data_dir), "model_id", "tasks") == [
        (1, 2),
        (3, 1),
    ]
    deliver(rel_task_user=[{"task_user_id": 9, "task_id": 9, "user_id": 1}])
    with pytest.raises(Exception, match="several rows with model_id 4"):
        model_overview(spark, data_dir).collect()


def test_associations_with_duplicate_or_null_ids_keep_their_own_model(spark, deliver):
    links = [
        (1, 11, "A"),
        (1, 10, "B"),
        (1, 10, "B"),
        (None, 11, None),
        (None, 10, "C"),
    ]
    data_dir = deliver(
        fact_dsr=[review(1, dsr_title=None, dsr_status_id=1)],
        rel_dsr_association=[
            association(i, 1, model_id=m, entity_type=e) for i, m, e in links
        ],
        rel_dsr_ims_association=[child_link(1, 1, 11)],
        ref_codes=[{"kind": "dsr_status", "code_id": 1, "code_name": "Complete"}],
    )
    columns = ["model_id", "entity_type", "title", "dsr_status"]
    assert Counter(
        rows_of(build_signoff_report(Inputs(spark, data_dir)), *columns)
    ) == Counter(
        (model_id, entity_type, None, "Complete") for _, model_id, entity_type in links
    )


def test_incremental_refresh_matches_rebuild_and_is_idempotent(
    spark, deliver, output_dir, tmp_path
):
    links = [association(i, dsr_id) for i, dsr_id in enumerate([1, 2, 2, 3, 4, 5, 6])]
    data_dir = deliver(
        fact_dsr=[review(1), review(2), review(3), review(4), review(5, is_active="0")],
        rel_dsr_association=links,
        dsr_inbox=[
            record(1, "2", dsr_title="Renamed"),
            record(2, "3", is_active="0"),
            record(3, "4"),
            record(4, "6"),
            record(5, "9" * 24),
        ],
    )
    changes_df = signoff_report_refresh(spark, data_dir, output_dir)
    assert rows_of(changes_df) == [(2, 2, 2, 2, 2), (3, 1, 0, 1, 0), (6, 0, 1, 0, 1)]

    merged = [review(1), review(2, dsr_title="Renamed"), review(4), review(6)]
    merged_dir = write_inputs(
        tmp_path / "merged", fact_dsr=merged, rel_dsr_association=links
    )
    stored_df = StoredTable(spark, output_dir, "signoff_report").read()
    assert rows_of(stored_df, *COLUMNS) == rows_of(
        signoff_report(spark, merged_dir), *COLUMNS
    )
    dsr_by_view_id = dict(rows_of(stored_df, "view_id", "dsr_id"))
    assert len(dsr_by_view_id) == 5 and (dsr_by_view_id[1], dsr_by_view_id[5]) == (1, 4)

    mtimes_before = file_mtimes(output_dir)
    assert signoff_report_refresh(spark, data_dir, output_dir).isEmpty()
    assert file_mtimes(output_dir) == mtimes_before


def test_refresh_rebuilds_only_updated_review_despite_id_type_widening(
    spark, deliver, monkeypatch
):
    original_take_in = StoredReport.take_in
    rebuilt_reviews = []

    def spy_take_in(report, rebuild):
        rebuilt_reviews.extend(rows_of(rebuild.reviews))
        return original_take_in(report, rebuild)

    monkeypatch.setattr(StoredReport, "take_in", spy_take_in)
    data_dir = deliver(
        fact_dsr=[review(n, dsr_status_id=n) for n in (1, 2, 3)],
        rel_dsr_association=[association(n, n) for n in (1, 2, 3)],
        dsr_inbox=[record(1, "2", dsr_title="Renamed")],
    )
    assert rows_of(signoff_report_refresh(spark, data_dir)) == [(2, 1, 1, 1, 1)]
    assert rebuilt_reviews == [(2,)]


def test_reverted_review_is_refreshed_after_interrupted_run(
    spark, deliver, output_dir, stored, stopping_at
):
    def refresh(*records):
        changes_df = signoff_report_refresh(
            spark, deliver(dsr_inbox=records), output_dir
        )
        return rows_of(changes_df), stored("signoff_report", "title")

    deliver(fact_dsr=[review(1)], rel_dsr_association=[association(1, 1)])
    assert refresh(record(1, "1", dsr_title="Renamed")) == (
        [(1, 1, 1, 1, 1)],
        [("Renamed",)],
    )
    with stopping_at("signoff_report"):
        refresh(record(2, "1"))
    assert refresh() == ([(1, 1, 1, 1, 1)], [("Title",)])
    mtimes_before = file_mtimes(output_dir)
    assert refresh() == ([], [("Title",)]) and file_mtimes(output_dir) == mtimes_before


def test_high_fanout_review_has_each_combination_once_and_contiguous_view_ids(
    spark, deliver
):
    other_ids = [-(10**13), -1, 10**6, 10**12, 2**63 - 1]
    data_dir = deliver(
        fact_dsr=[review(5, source_id=9, dsr_reviewer_id=3), *map(review, other_ids)],
        inventory=[item("submission", 9, model_id=77)],
        rel_dsr_ims_association=[child_link(i, 5, 100 + i) for i in range(19)],
        rel_dsr_association=[
            *(association(i, 5, entity_id=i, model_id=77) for i in range(18)),
            *(association(i, 5, entity_id=i, model_id=i) for i in range(100, 125)),
            *(association(-i, dsr_id) for i, dsr_id in enumerate(other_ids, start=1)),
        ],
        rel_dsr_platform=[{"id": i, "dsr_id": 5} for i in range(17)],
        ref_user_base=[{"user_id": 3, "full_name": "A"}] * 17,
    )
    rows = rows_of(
        signoff_report(spark, data_dir), "view_id", "dsr_id", "entity_id", "model_id"
    )
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert [row[1] for row in rows] == sorted([5] * (len(rows) - 5) + other_ids)
    expected_pairs = [
        (i, model_id) for i in range(18) for model_id in [10, *range(100, 119)]
    ]
    expected_pairs += [(i, i) for i in range(100, 119)]
    assert Counter(row[2:] for row in rows if row[1] == 5) == dict.fromkeys(
        expected_pairs, 17 * 17
    )


def test_overview_publishes_and_reads_full_reports(spark, deliver):
    session = create_sibling_session(spark)
    data_dir = deliver(fact_dsr=[review(1)], rel_dsr_association=[association(1, 1)])
    assert rows_of(model_overview(session, data_dir)) == [(10, 1, 0, 0, 0, 0, 0)]
    assert session.table("signoff_report").columns == ["view_id", *COLUMNS]
    assert rows_of(create_sibling_session(spark).table("signoff_report"), "dsr_id") == [
        (1,)
    ]


def test_source_table_changes_refresh_only_dependent_reviews(
    spark, deliver, output_dir
):
    ids = range(1, 13)
    data_dir = deliver(
        fact_dsr=[
            review(n, model_id=n, dsr_status_id=n, source_id=n, dsr_reviewer_id=n)
            for n in ids
        ],
        rel_dsr_association=[association(n, n, model_id=n) for n in ids],
        rel_dsr_platform=[{"id": n, "dsr_id": n, "fact_sys_id": n} for n in ids],
        rel_dsr_ims_association=[child_link(n, n, 100 + n) for n in ids],
        ref_user_base=[{"user_id": n, "full_name": "A"} for n in ids],
        ref_codes=[
            {"kind": kind, "code_id": n, "code_name": "A"}
            for kind in ("dsr_status", "system")
            for n in ids
        ],
        inventory=[
            *(item("model", n, item_name="A") for n in (8, 111)),
            *(item("submission", n, model_id=n) for n in ids),
            *(item("implementation", n, sys_id=n) for n in ids),
        ],
    )
    tables = Inputs(spark, data_dir)
    report = StoredReport(spark, output_dir)
    report.create_if_absent(tables)
    # Drop a different review's rows from each table; review 11 loses its child model's name.
    overrides = {
        role: tables[role].filter(f"{join_key} NOT IN ({n}, 111)")
        for n, (role, join_key) in enumerate(JOIN_KEYS.items(), start=1)
    }
    for inputs in (tables.replace(**overrides), tables):
        assert rows_of(report.refresh(inputs), "dsr_id") == [(n,) for n in range(1, 12)]
        assert rows_of(report.table.read(), *COLUMNS) == rows_of(
            build_signoff_report(inputs), *COLUMNS
        )
    assert rows_of(report.table.read().filter("dsr_id = 12"), "view_id") == [
        (23,),
        (24,),
    ]
    report.refresh(tables.replace(associations=tables.associations.limit(0)))
    assert report.table.read().isEmpty()
