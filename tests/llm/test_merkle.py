"""Tests for the Merkle manifest and its audits against a pure-Python reference."""

import random
from collections import Counter

import pytest

from countersign.llm.id_ranks import rank_by_id
from countersign.llm.jobs import corpus_manifest
from countersign.llm.merkle import MerkleManifest, RootMismatchError, load_manifest
from tests.llm.corpora import DOCUMENT_COLUMNS, EDGE_CASE_ROWS, collect_multiset
from tests.llm.plain_merkle import root_from_proof, leaf_hash, reference_manifest
from tests.support import physical_plan


def collect_proofs(proofs_df) -> Counter:
    return Counter(
        (*row[:-1], tuple(map(tuple, row.proof))) for row in proofs_df.collect()
    )


def mixed_density_rows() -> list[tuple]:
    """Return rows with dense and sparse IDs, with group sizes near tile boundaries."""
    rng = random.Random(3)
    ids = [*range(-70, 130), *(rng.getrandbits(64) - 2**63 for _ in range(100))]
    rng.shuffle(ids)
    group_sizes = {
        None: 17,
        "": 1,
        "B": 2,
        "a": 4,
        "é": 5,
        "\uff21": 16,
        "😀": 65,
        "z": 190,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    return [
        (n, f"tëxt {n}", lang, rng.choice(["a", "", None]), 7)
        for n, lang in zip(ids, langs)
    ]


@pytest.mark.parametrize(("arity", "tile_slots"), [(2, 4), (2, 256), (3, 10)])
def test_proofs_match_reference_across_tile_sizes(
    spark, many_partitions, arity, tile_slots
):
    rows = mixed_density_rows()
    docs = spark.createDataFrame(rows, DOCUMENT_COLUMNS)
    manifest = MerkleManifest(docs, arity=arity, tile_slots=tile_slots)
    assert collect_proofs(manifest.proofs()) == Counter(reference_manifest(rows, arity))


def test_rank_by_id_avoids_window_and_range_partitioning(spark):
    df = spark.range(-100_000, 200_000, 3).selectExpr("id AS doc_id", "0 AS group")
    ranked_df = rank_by_id(df, "doc_id")
    assert not any(
        operator in physical_plan(ranked_df)
        for operator in ("Window", "rangepartitioning")
    )
    assert (
        ranked_df.filter("doc_id = 3 * position - 100000 AND width = 100000").count()
        == 100_000
    )


def test_audit_fails_only_changed_and_unknown_rows(spark):
    rows = [(n, f"text {n}", "xa", "web", 6) for n in range(9)]
    manifest = MerkleManifest(spark.createDataFrame(rows, DOCUMENT_COLUMNS))
    current_rows = [
        (0, "text", "xa", "web", 6),
        (1, "text 1", "xb", "web", 6),
        *rows[2:],
    ]
    audit_df = manifest.audit(
        spark.createDataFrame([*current_rows, (99, *rows[0][1:])], DOCUMENT_COLUMNS)
    )
    proofs = [entry[-1] for entry in reference_manifest(rows)]
    expected = [
        (n, root_from_proof(leaf_hash(*current_rows[n]), proofs[n]), n > 1)
        for n in range(9)
    ]
    actual = collect_multiset(audit_df, "doc_id", "folded_root", "verified")
    assert actual == Counter([*expected, (99, None, False)])


def test_edge_case_rows_have_valid_proofs(odd_documents):
    manifest = MerkleManifest(odd_documents)
    assert collect_proofs(manifest.proofs()) == Counter(
        reference_manifest(EDGE_CASE_ROWS)
    )
    assert collect_multiset(manifest.audit(odd_documents), "verified") == {
        (True,): len(EDGE_CASE_ROWS)
    }


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, no_documents):
    row = (None,) * 5
    single_row_manifest = MerkleManifest(spark.createDataFrame([row], DOCUMENT_COLUMNS))
    assert (
        single_row_manifest.root == leaf_hash(*row)
        and single_row_manifest.proofs().first().proof == []
    )
    empty_manifest = MerkleManifest(no_documents)
    assert (
        empty_manifest.root is None
        and empty_manifest.audit(no_documents).collect() == []
    )


def test_job_matches_reference(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    assert collect_proofs(corpus_manifest(spark, sample_dir)) == Counter(
        reference_manifest(rows)
    )


def test_saved_manifest_round_trips_and_detects_tampering(
    spark, odd_documents, tmp_path
):
    manifest_dir = str(tmp_path / "manifest [1]")
    with pytest.raises(FileNotFoundError):
        load_manifest(spark, manifest_dir)
    MerkleManifest(odd_documents, arity=3).save(manifest_dir)
    loaded = load_manifest(spark, manifest_dir)
    assert collect_proofs(loaded.proofs()) == Counter(
        reference_manifest(EDGE_CASE_ROWS, 3)
    )
    assert loaded.differences(odd_documents).isEmpty()
    with pytest.raises(RootMismatchError):
        load_manifest(spark, manifest_dir, trusted_root="0" * 64)

    # Tamper with the saved manifest by appending a forged leaf.
    schema = "doc_id bigint, group string, leaf string, position bigint, width bigint"
    forged_df = spark.createDataFrame([(99, "zz", "f" * 64, 0, 1)], schema)
    forged_df.write.mode("append").parquet(f"{manifest_dir}/leaves")
    with pytest.raises(RootMismatchError):
        load_manifest(spark, manifest_dir)


def test_differences_reports_deletions_and_duplicates_missed_by_audit(
    spark, no_documents
):
    rows = [(n, "text", "xa", "web", 4) for n in (0, 1, 2, 3, 3, 4, None)]
    manifest = MerkleManifest(spark.createDataFrame(rows, DOCUMENT_COLUMNS))
    current_rows = [
        rows[0],
        (2, None, "xa", "web", 4),
        rows[3],
        *[rows[5]] * 3,
        (9, *rows[0][1:]),
    ]
    assert collect_multiset(
        manifest.differences(spark.createDataFrame(current_rows, DOCUMENT_COLUMNS))
    ) == Counter(
        [
            *((n, 1, 0, "removed") for n in (1, 3, None)),
            (2, 1, 1, "changed"),
            (4, 0, 2, "added"),
            (9, 0, 1, "added"),
        ]
    )
    assert collect_multiset(manifest.differences(no_documents), "change") == {
        ("removed",): 6
    }
