"""Tests for the sign-off report's individual transformations and source change detection."""

import os
from pathlib import Path

from pyspark.sql.functions import udf

from countersign.functions.reviews import is_active
from countersign.plans.reports import signoff
from countersign.plans.reports.dependencies import SourceDigests
from countersign.plans.reports.refresh import StoredReport
from countersign.sources.inputs import Inputs
from countersign.sources.stored import StoredTable
from tests.rows import association, review
from tests.support import rows_of, write_inputs


def test_chained_transformations_match_full_report(spark, awkward_dir):
    tables = Inputs(spark, awkward_dir)
    chained_df = (
        signoff.join_qualifying_associations(tables.reviews.filter(is_active()), tables)
        .transform(signoff.with_status, tables)
        .transform(signoff.with_reviewer_name, tables)
        .join(tables.models, "model_id", "left")
        .join(signoff.get_review_platforms(tables), "dsr_id")
        .withColumns(signoff.approval_flags())
        .withColumnsRenamed(signoff.REVIEW_COLUMN_ALIASES)
    )
    expected = rows_of(signoff.build_signoff_report(tables), *signoff.COLUMNS)
    assert expected and rows_of(chained_df, *signoff.COLUMNS) == expected


def test_refresh_skips_tables_with_unchanged_files(spark, deliver, output_dir):
    data_dir = deliver(fact_dsr=[review(1)], rel_dsr_association=[association(1, 1)])
    report = StoredReport(spark, output_dir)
    report.create_if_absent(Inputs(spark, data_dir))

    def refresh(**overrides) -> list[tuple]:
        return rows_of(
            report.refresh(Inputs(spark, data_dir, **overrides)), "dsr_id", "rows_after"
        )

    # After a DataFrame overrides a table, its original files are treated as changed.
    assert refresh(associations=Inputs(spark, data_dir).associations.limit(0)) == [
        (1, 0)
    ]
    assert refresh() == [(1, 1)]

    # Simulate corruption: make the rows unreadable but preserve the footer, size and mtime.
    (file,) = Path(data_dir).glob("rel_dsr_association.parquet/*.parquet")
    original_stat = file.stat()
    file.write_bytes(b"PAR1" + b"\xff" * 20 + file.read_bytes()[24:])
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert refresh() == []


def test_digests_skip_recorded_files_and_detect_late_arriving_files(
    spark, tmp_path, output_dir
):
    folder = tmp_path / "in [1] 50%20+"
    data_dir = write_inputs(
        folder, fact_dsr=[review(1)], rel_dsr_association=[association(1, 1)]
    )
    tables = Inputs(spark, data_dir)
    assert tables.reviews.count() == 1
    write_inputs(folder, fact_dsr=[review(2), review(2), review(None)])
    digests = SourceDigests(StoredTable(spark, output_dir, "digests"))
    digests.record_all(tables)

    # Simulate corruption: overwrite the whole file, footer included, preserving size and mtime.
    (file,) = folder.glob("rel_dsr_association.parquet/*.parquet")
    original_stat = file.stat()
    file.write_bytes(b"\xff" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    changed_keys_df = digests.changed_keys(Inputs(spark, data_dir))
    assert rows_of(changed_keys_df.filter("role != 'files'"), "role", "key") == [
        ("reviews", None),
        ("reviews", 2),
    ]
    digests.record(changed_keys_df)
    assert digests.changed_keys(Inputs(spark, data_dir)) is None


def test_change_detection_evaluates_overridden_table_once(spark, deliver, output_dir):
    tables = Inputs(spark, deliver(fact_dsr=[review(1), review(2)]))
    digests = SourceDigests(StoredTable(spark, output_dir, "digests"))
    digests.record_all(tables)
    assert digests.changed_keys(tables.replace(reviews=tables.reviews)) is None

    udf_calls = spark.sparkContext.accumulator(0)
    title_udf = udf(
        lambda dsr_id: udf_calls.add(1) or ("Title" if dsr_id == 1 else "Renamed")
    )
    reviews_df = tables.reviews.withColumn("dsr_title", title_udf("dsr_id"))
    changed_keys_df = digests.changed_keys(tables.replace(reviews=reviews_df))
    assert rows_of(changed_keys_df.filter("role != 'files'"), "role", "key") == [
        ("reviews", 2)
    ]
    assert udf_calls.value == 2
