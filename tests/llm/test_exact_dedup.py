"""Tests for exact deduplication by progressive refinement."""

import random
import re
from collections import Counter

from countersign.llm import jobs
from countersign.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import collect_multiset, generate_text, run_reference_sql


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("exact_copies", sample_dir, "documents")
    assert collect_multiset(jobs.exact_copies(spark, sample_dir)) == expected


def test_duplicate_groups_match_reference(documents):
    rng, groups = random.Random(0), {}
    texts = ["".join(rng.choices("ab \t\n", k=rng.randrange(8))) for _ in range(600)]
    for doc_id, text in enumerate(texts):
        groups.setdefault(re.sub(r"\s+", " ", text), []).append(doc_id)
    expected = Counter(
        (n, ids[0], len(ids), n == ids[0]) for ids in groups.values() for n in ids
    )
    assert (
        collect_multiset(find_exact_duplicates(documents(texts), prefix_length=2))
        == expected
    )


def test_distinguishes_texts_by_length_prefix_or_last_character(documents):
    texts = "abcd x|abcd\t\n x|abcd xy|Abcd x|abcd y|abcd\xa0x| abcd x|abcd y".split(
        "|"
    )
    actual = find_exact_duplicates(documents(texts), prefix_length=4)
    assert dict(collect_multiset(actual, "doc_id", "keep_id").keys()) == dict(
        enumerate([0, 0, 2, 3, 4, 5, 6, 4])
    )


def test_handles_edge_case_rows(odd_documents):
    min_id, max_id = -(2**63), 2**63 - 1
    assert collect_multiset(find_exact_duplicates(odd_documents)) == Counter(
        [(1, 1, 2, True), (2, 1, 2, False), (5, 5, 2, True), (6, 5, 2, False)]
        + [
            (doc_id, doc_id, 1, True)
            for doc_id in (3, 4, 7, 8, None, None, min_id, max_id)
        ]
    )


def test_prefers_non_null_id_and_separates_distinct_texts_with_same_id(spark):
    rows = [(None, "a"), (9, "a"), (9, "b"), (3, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    actual = collect_multiset(find_exact_duplicates(docs), "doc_id", "keep_id")
    assert actual == Counter([(None, 9), (9, 9), (9, 3), (3, 3)])


def test_keeps_one_document_from_large_duplicate_group(documents, many_partitions):
    docs = documents(
        [generate_text(0 if doc_id % 3 else doc_id) for doc_id in range(900)]
    )
    assert sorted(collect_multiset(drop_exact_duplicates(docs), "doc_id")) == [
        (n,) for n in range(0, 900, 3)
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert find_exact_duplicates(no_documents).collect() == []
