"""Streams give the batch result whatever the order, the batch boundaries and the restarts."""

import os
import random
from pathlib import Path

import pytest

from countersign import catalog
from countersign.schemas import BATCH_ROW
from countersign.sources import scratch
from countersign.streaming import releases, reviews, tasks
from tests.awkward import generate_edge_case_tables
from tests.rows import record, release_file, review
from tests.support import assert_matches_sql, at, file_mtimes, rows_of

# Small enough that every file is a micro-batch of its own.
ONE_FILE = 1


def delete_last_commits(output_dir: str) -> None:
    """Leave the checkpoints as a stop between writing a batch and committing it would."""
    logs = list(Path(output_dir).glob("*/*/checkpoint/commits"))
    assert logs
    for commits in logs:
        last = max(commits.glob("[0-9]*"), key=lambda path: int(path.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed", "table"),
    [
        (releases.incremental_ingest, ["release_files"], "rows"),
        (releases.stream_deploy_cursor, ["release_files"], "ledger"),
        (reviews.stream_review_merge, ["dsr_inbox"], "reviews"),
        (reviews.stream_inbox_quality, ["dsr_inbox"], "days"),
        (tasks.stream_task_report, ["rel_task_user"], "rows"),
        (tasks.stream_review_task_match, ["fact_dsr", "fact_task"], "matches"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_shuffled_deliveries_and_stops_do_not_change_the_result(
    spark, deliver, output_dir, stopping_at, configure, job, streamed, table
):
    configure({"spark.sql.shuffle.partitions": "2"})
    static = generate_edge_case_tables(seed=2)
    arriving = {name: static.pop(name) for name in streamed}
    for rows in arriving.values():
        random.Random(5).shuffle(rows)
    data_dir = deliver(**static)

    def deliver_third(part):
        deliver(**{name: rows[part::3] for name, rows in arriving.items()})

    deliver_third(0)
    job(spark, data_dir, output_dir, ONE_FILE)
    delete_last_commits(output_dir)
    deliver_third(1)
    deliver_third(2)
    with stopping_at(table):
        job(spark, data_dir, output_dir, ONE_FILE)

    for _ in range(2):
        result = job(spark, data_dir, output_dir, ONE_FILE)
        assert assert_matches_sql(result, catalog.load_sql(job.__name__), data_dir) > 0
    assert spark.streams.active == []


def test_invalid_records_are_quarantined_once(spark, deliver, output_dir, stored):
    for _ in range(2):
        reviews.stream_review_merge(
            spark, deliver(dsr_inbox=[record(1, "x")]), output_dir
        )
    assert stored("review_merge/invalid_records", "dsr_id", "invalid_columns") == [
        ("x", "dsr_id")
    ]


def test_ingest_takes_late_files_and_sets_misnamed_ones_aside(
    spark, deliver, output_dir, stored
):
    deliver(deploy_targets=[{"target_id": 1, "requested_version": "1.0.0"}])
    for arrived in [
        release_file(1, "13", "a"),
        release_file(2, "07", "b"),
        release_file(3, "x"),
    ]:
        data_dir = deliver(release_files=[arrived])
        if arrived["file_id"] > 1:
            # Files that are copied in late may keep a time stamp from long ago.
            for path in file_mtimes(data_dir):
                os.utime(path, (0, 0))
        loaded = releases.incremental_ingest(spark, data_dir, output_dir)
    assert rows_of(loaded, "first_name") == [("a",), ("b",)]
    assert stored("ingest/misnamed_files", "file_name") == [("x-file3.sql",)]


def test_a_week_includes_both_ends_on_whichever_day_it_starts(spark, deliver):
    days = range(10, 17)
    starts = {"10:59:59": 0, "11:00:00": 0, "11:00": 7, "11:00:01": 7}
    data_dir = deliver(
        fact_dsr=[
            review(day, audit_created_date_time=at(f"2024-05-{day} 11:00"))
            for day in days
        ],
        fact_task=[
            {
                "task_id": day * 10 + i,
                "generic_type": "DSR",
                "generic_id": day,
                "start_date": at(f"2024-05-{day + later} {clock}"),
            }
            for day in days
            for i, (clock, later) in enumerate(starts.items())
        ],
    )
    matches = tasks.stream_review_task_match(spark, data_dir, salts=3)
    expected = [(day, wait) for day in days for wait in (0, 168 * 3600)]
    assert rows_of(matches, "dsr_id", "wait_seconds") == expected


def test_real_files_of_one_version_are_ingested_once(spark, tmp_path, output_dir):
    def ingest(*paths):
        for path in paths:
            (tmp_path / path).parent.mkdir(exist_ok=True)
            (tmp_path / path).write_text("Ada,Example,ada@example.com\n")
        loaded = releases.ingest_version_folder(
            spark, str(tmp_path), "1.0.0", "csv", BATCH_ROW.struct, output_dir
        )
        return rows_of(loaded, "source_file")

    first = [
        "version-1.0.0/2- a.csv",
        "version-1.0.0/notes.csv",
        "version-2.0.0/1-b.csv",
    ]
    assert ingest(*first) == [("2- a.csv",)]
    assert ingest("version-1.0.0/1-c.csv") == ingest() == [("1-c.csv",), ("2- a.csv",)]


def test_the_task_report_resolves_its_tables_once_and_leaves_no_batch_behind(
    spark, deliver, output_dir, monkeypatch
):
    deliver(
        fact_task=[{"task_id": 1, "task_type_id": 1}],
        ref_codes=[{"kind": "task_type", "code_id": 1}],
    )
    for number in (1, 900, 1):
        data_dir = deliver(
            rel_task_user=[{"task_user_id": number, "task_id": 1, "user_id": 1}]
        )
    write, folders = scratch._written, []
    monkeypatch.setattr(
        scratch, "_written", lambda *to: folders.append(to[2]) or write(*to)
    )
    report = tasks.stream_task_report(spark, data_dir, output_dir, batch_bytes=1)
    assert rows_of(report, "task_user_id") == [(1,), (900,)]
    assert list(map(os.path.exists, (f.removeprefix("file:") for f in folders))) == [
        0,
        1,
        1,
        0,
        0,
    ]


def test_the_matches_of_one_busy_week_come_from_several_tasks(spark, deliver):
    moment = at("2024-05-10")
    task = {"generic_type": "DSR", "generic_id": 1, "start_date": moment}
    data_dir = deliver(
        fact_dsr=[review(1, audit_created_date_time=moment)],
        fact_task=[task | {"task_id": number} for number in range(800)],
    )
    matches = tasks.stream_review_task_match(spark, data_dir)
    made = [
        count for _, count in matches.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(made) == 800 and max(made) < 400
