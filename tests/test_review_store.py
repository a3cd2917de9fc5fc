"""Tests for the review store's constraint checks and physical partition layout."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from countersign import catalog
from countersign.plans.loading.review_store import ReviewStore, clustered_review_store
from countersign.sources.inputs import Inputs
from tests.rows import association, review
from tests.support import assert_matches_sql, file_mtimes, rows_of, write_inputs


def review_ids_by_partition(store_dir: str, table: str) -> dict[int, list]:
    """Return the review IDs in the table's latest directory, keyed by partition number."""
    files = list(max(Path(store_dir, table).iterdir()).glob("*.parquet"))
    partitions = [int(re.search(r"_(\d+)\.", file.name)[1]) + 1 for file in files]
    assert len(set(partitions)) == len(files)
    return {
        n: pq.ParquetFile(file).read()["dsr_id"].to_pylist()
        for n, file in zip(partitions, files)
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_overview_matches_stored_counts_and_partition_layout(
    spark, request, output_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    overview_df = clustered_review_store(spark, data_dir, output_dir)
    counts_df = overview_df.drop("part_no", "row_no")
    assert_matches_sql(counts_df, catalog.load_sql("stored_review_counts"), data_dir)

    locations = rows_of(
        overview_df.dropna(subset=["dsr_title"]), "part_no", "row_no", "dsr_id"
    )
    partitions = review_ids_by_partition(output_dir, "fact_dsr")
    assert locations == [
        (n, *row)
        for n in sorted(partitions)
        for row in enumerate(sorted(partitions[n]), 1)
    ]
    assert (
        len(locations) < 1000
        or max(Counter(n for n, *_ in locations).values()) <= len(locations) / 8
    )
    partition_by_id = {dsr_id: partition for partition, _, dsr_id in locations}
    for link_table in (
        "rel_dsr_association",
        "rel_dsr_platform",
        "rel_dsr_ims_association",
    ):
        for partition, ids in review_ids_by_partition(output_dir, link_table).items():
            assert ids == sorted(ids) and {
                partition_by_id.get(dsr_id, partition) for dsr_id in ids
            } == {partition}


def test_load_rejects_invalid_rows_and_is_idempotent(
    spark, tmp_path, output_dir, stored, stopping_at
):
    def load(name: str):
        inputs = Inputs(spark, str(tmp_path / name))
        store = ReviewStore(spark, output_dir)
        store.load(name, reviews=inputs.reviews, associations=inputs.associations)

    invalid_reviews = [review(3, model_id=None), review(4, dsr_title="x" * 501)]
    write_inputs(
        tmp_path / "a", fact_dsr=[review(1)], rel_dsr_association=[association(1, 2)]
    )
    write_inputs(
        tmp_path / "b", fact_dsr=[*map(review, (1, 2, 2, 4)), *invalid_reviews]
    )
    ReviewStore(spark, output_dir).create(parts=4)
    load("a")
    with stopping_at("fact_dsr"):
        load("b")
    load("b")
    assert stored("fact_dsr", "dsr_id") == [(1,), (2,), (4,)]
    assert stored("refused_fact_dsr", "dsr_id", "load", "constraint") == [
        (1, "b", "dsr_id is the key"),
        (2, "b", "dsr_id is the key"),
        (3, "b", "model_id is required"),
        (4, "b", "dsr_title has at most 500 characters"),
    ]
    mtimes_before = file_mtimes(output_dir)
    load("b")
    assert file_mtimes(output_dir) == mtimes_before

    # Corrupt all other partitions so the lookup fails if it opens any of them.
    for table in ("fact_dsr", "rel_dsr_association"):
        for file in max(Path(output_dir, table).iterdir()).glob("*.parquet"):
            if 2 not in pq.ParquetFile(file).read()["dsr_id"].to_pylist():
                file.write_bytes(b"not Parquet")
    fetched = ReviewStore(spark, output_dir).fetch([2])
    assert (
        rows_of(fetched.reviews, "dsr_id")
        == rows_of(fetched.associations, "dsr_id")
        == [(2,)]
    )
    assert file_mtimes(output_dir) != mtimes_before
