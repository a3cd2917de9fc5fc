"""Tests for SimHash fingerprints, near-duplicate pairs and connected components."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from countersign.llm import jobs
from countersign.llm.simhash import (
    find_hamming_pairs,
    find_near_duplicates,
    fingerprint,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    reference_component_ids,
)
from tests.support import physical_plan


def reference_fingerprint(text: str | None, size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - size + 1, bool(words)))
    shingles = (" ".join(words[start : start + size]).encode() for start in starts)
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(texts: dict[int, str]) -> dict[int, int]:
    simhashes = {doc_id: reference_fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]
    return reference_component_ids(simhashes, edges)


def test_near_duplicates_job_matches_brute_force(spark, sample_dir, sample_texts):
    components = reference_components(sample_texts)
    expected = [
        (n, f"{reference_fingerprint(t):016x}", components[n])
        for n, t in sample_texts.items()
    ]
    assert collect_multiset(jobs.near_duplicates(spark, sample_dir)) == Counter(
        expected
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_matches_reference_on_edge_cases(documents, size):
    texts = [text for _, text in EDGE_CASE_TEXTS] + [
        "One",
        "one\vTWO",
        "É a\x1cb\xa0c d",
    ]
    for text, actual in (
        documents(texts).select("text", fingerprint("text", size)).collect()
    ):
        assert actual % 2**64 == reference_fingerprint(text, size)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_each_pair_within_hamming_distance_is_returned_once(spark, distance):
    rng, values = random.Random(distance), [0, -1]
    while len(values) < 60:
        values.append(
            rng.choice(values) ^ rng.choice([1, 2, 4, 1 << 31, 1 << 62, -(1 << 63)])
        )
    values = sorted(set(values))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    distances = {
        (a, b): ((a ^ b) % 2**64).bit_count() for a, b in combinations(values, 2)
    }
    expected_pairs = [
        pair for pair, pair_distance in distances.items() if pair_distance <= distance
    ]
    assert collect_multiset(find_hamming_pairs(fingerprints_df, distance)) == Counter(
        expected_pairs
    )


def test_hamming_pairs_does_not_broadcast_small_inputs(spark):
    assert "Broadcast" not in physical_plan(
        find_hamming_pairs(spark.range(9).toDF("fingerprint"), 2)
    )


def test_gradual_edits_are_connected_transitively(documents, many_partitions):
    words = generate_text(1, 1500).split()
    texts = [" ".join(words[start : start + 1200]) for start in range(0, 300, 2)]
    expected = reference_components(dict(enumerate(texts)))
    assert max(Counter(expected.values()).values()) > 10
    result_df = find_near_duplicates(documents(texts))
    assert collect_multiset(result_df, "doc_id", "component_id") == Counter(
        expected.items()
    )


def test_components_match_reference_on_edge_cases(odd_documents):
    components = reference_components(
        {doc_id: text for doc_id, text in EDGE_CASE_TEXTS if doc_id is not None}
    )
    expected = Counter(
        (doc_id, components.get(doc_id)) for doc_id, _ in EDGE_CASE_TEXTS
    )
    assert (
        collect_multiset(find_near_duplicates(odd_documents), "doc_id", "component_id")
        == expected
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).collect() == []
