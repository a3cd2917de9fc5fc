"""Tests for the corpus pipeline stages, individually and end to end."""

import random
from collections import Counter
from string import ascii_lowercase
from zlib import crc32

import pytest

import corpus_pipeline
from countersign.llm.corpus import read_table
from countersign.sources.scratch import materialize
from tests.llm.corpora import (
    CLASHING_NAMES,
    DOCUMENT_COLUMNS,
    collect_multiset,
    generate_text,
)
from tests.support import physical_plan

SMALLEST, GREATEST = -(2**63), 2**63 - 1
EXPECTED_EDGE_CASE_IDS = {
    "language_id": [5, 5, 6, 7, 8, None, None, SMALLEST, GREATEST],
    "exact_dedup": [1, 3, 4, 5, 7, 8, None, None, SMALLEST, GREATEST],
    "simhash_near_dedup": [1, 4, 5, 7, 8, None, None, SMALLEST],
    "secret_scan": [1, 2, 3, 4, 5, 5, 6, 7, 8, None, None, SMALLEST, GREATEST],
}


def test_each_stage_output_feeds_the_next_stage(spark, tmp_path):
    texts = [generate_text(seed, 200) for seed in range(20)]
    # Fake password, used only for this test.
    text_with_secret = "Kato password=x7Gq2LmZ9 ri"
    texts += [
        "#### 123",
        texts[0].replace(" ", "\t"),
        texts[1].upper(),
        text_with_secret,
    ]
    rows = [(doc_id, text, "xa", "web", len(text)) for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENT_COLUMNS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, [20, 21, 22]):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows = [row for row in rows if row[0] != dropped_id]
        assert collect_multiset(docs) == Counter(rows)
    redacted_df = corpus_pipeline.redact_secrets(spark, docs, str(tmp_path))
    assert collect_multiset(redacted_df) == Counter(
        [*rows[:-1], (23, "Kato [REDACTED] ri", "xa", "web", 18)]
    )
    packed_df = corpus_pipeline.pack_sequences(spark, redacted_df, str(tmp_path))
    pipeline_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_multiset(pipeline_df, "doc_id", "ids_crc32") == collect_multiset(
        packed_df, "doc_id", "ids_crc32"
    )

    sequences_df = read_table(spark, tmp_path / "out", "sequences").select(
        "sequence_id", "ids"
    )
    ids_by_sequence = dict(sequences_df.collect())
    for row in pipeline_df.collect():
        assert (
            crc32(ids_by_sequence[row.sequence_id][4 * row.offset :][: 4 * row.length])
            == row.ids_crc32
        )


def test_language_filter_drops_gibberish_and_keeps_sample_texts(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rng = random.Random(0)
    gibberish = [
        "".join(rng.choices(ascii_lowercase + " " * 5, k=40 * n)) for n in range(2, 50)
    ]
    gibberish_df = spark.createDataFrame(
        [(-1, text, None, None, None) for text in gibberish], DOCUMENT_COLUMNS
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs.union(gibberish_df), sample_dir
    )
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(docs, "doc_id")


def test_exact_dedup_shuffles_only_flagged_rows(documents):
    deduped_df = corpus_pipeline.remove_exact_copies(
        None, documents(["a", "a", "b"]), ""
    )
    unflagged_plan = physical_plan(deduped_df).split("FileScan")[0]
    full_plan = physical_plan(deduped_df)
    assert (
        "LeftAnti" in unflagged_plan and "hashpartitioning(doc_id" not in unflagged_plan
    )
    assert "LeftSemi" in full_plan.partition("hashpartitioning(doc_id")[2]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_columns_on_edge_case_rows(spark, odd_documents, name, stage):
    result_df = stage(spark, odd_documents, "")
    extras = ("extra",) * len(CLASHING_NAMES)
    assert result_df.dtypes == odd_documents.dtypes
    assert collect_multiset(result_df, "doc_id", *CLASHING_NAMES) == Counter(
        (n, *extras) for n in EXPECTED_EDGE_CASE_IDS[name]
    )


def test_empty_input_returns_no_sequences(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
