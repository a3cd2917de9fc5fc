"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from countersign.llm.cells import CellSearch
from countersign.llm.jaccard_join import JaccardJoin
from countersign.llm.jobs import similar_documents
from countersign.llm.shingle_sets import PrefixFilter, hash_shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    reference_component_ids,
)


def shingles(text, size) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, bool(words)))
    return frozenset(b" ".join(words[start : start + size]) for start in starts)


def reference_similar_pairs(sets: dict, percent: int) -> list[tuple]:
    pairs = []
    for (left_id, left), (right_id, right) in combinations(sets.items(), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            pairs.append((left_id, right_id, intersection_size, union_size))
    return pairs


def reference_clusters(texts: dict, size: int, percent: int) -> Counter:
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    component_ids = reference_component_ids(
        sets, (pair[:2] for pair in reference_similar_pairs(sets, percent))
    )
    return Counter(
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_near_duplicates() -> list[str]:
    """Generate clusters near the threshold, an edit chain, short texts and partial overlaps."""
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(seed % 3, 120), rng.randrange(9), rng)
        for seed in range(240)
    ]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [" ".join(rng.choices("ab", k=rng.randrange(9))) for _ in range(60)]
    texts += [
        f"{generate_text(50, 100)} {generate_text(seed, rng.randrange(1, 60))}"
        for seed in range(60, 120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "block_sets"), [(4, 85, 8), (5, 80, 512), (1, 50, 32)]
)
def test_clusters_and_pairs_match_brute_force(
    documents, many_partitions, size, percent, block_sets
):
    texts = dict(enumerate(generate_near_duplicates()))
    join = JaccardJoin(documents(texts.values()), size, percent, block_sets=block_sets)
    assert collect_multiset(join.classes()) == reference_clusters(texts, size, percent)

    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    first_ids = {}
    members = [
        (n, first_ids.setdefault(shingle_set, n) if shingle_set else n)
        for n, shingle_set in sets.items()
    ]
    assert collect_multiset(join.membership()) == Counter(members)
    actual = Counter((*sorted(pair[:2]), *pair[2:]) for pair in join.links().collect())
    assert actual == Counter(
        reference_similar_pairs(
            {n: shingle_set for shingle_set, n in first_ids.items()}, percent
        )
    )

    degrees = Counter(
        node for pair in reference_similar_pairs(sets, percent) for node in pair[:2]
    )
    assert collect_multiset(join.link_counts()) == Counter(
        (n, degrees[n]) for n in sets
    )


@pytest.mark.parametrize("size", [1, 2, 5])
def test_shingles_are_independent_of_window_size(size):
    rng = random.Random(size)
    fragments = ["a", "B", "é", "😀", "long" * 9, " ", " ", "\n", " " * 30]
    for _ in range(100):
        text = "".join(rng.choices(fragments, k=rng.randrange(60)))
        hashes, counts = hash_shingles(pa.array([text]), size)
        windowed_hashes, windowed_counts = hash_shingles(
            pa.array([text]), size, rng.randint(1, 40)
        )
        assert list(windowed_hashes) == list(hashes)
        assert list(windowed_counts) == list(counts) == [len(shingles(text, size))]


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(part) for part in (words, words[3:], words[:16])]
    clusters_df = JaccardJoin(documents(texts), shingle_words=1, percent=85).classes()
    assert collect_multiset(clusters_df) == Counter(
        [(0, 20, 0), (1, 17, 0), (2, 16, 2)]
    )


def test_extra_orderings_prune_candidates_but_keep_true_match():
    rng = random.Random(1)
    sets = [sorted(rng.sample(range(60), 20)) for _ in range(100)]
    sets.append(sets[0][2:])
    masks = [
        PrefixFilter(Fraction(85, 100), n).candidates(pa.array(sets)) for n in (1, 2, 3)
    ]
    assert masks[0].sum() > masks[1].sum() > masks[2].sum() and masks[2][0, -1]


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(
    documents, monkeypatch
):
    original_in_cells = CellSearch._in_cells
    visit_counts = []

    def spy_in_cells(join, routed_df, *args):
        visit_counts.append(routed_df.selectExpr("explode(cells)").count())
        return original_in_cells(join, routed_df, *args)

    monkeypatch.setattr(CellSearch, "_in_cells", spy_in_cells)
    texts = [f"{generate_text(1, 200)} copy {i}" for i in range(3000)]
    clusters_df = JaccardJoin(documents(texts), block_sets=64).classes()
    assert collect_multiset(clusters_df, "component_id") == {(0,): 3000} and sum(
        visit_counts
    ) < 2 * len(texts)


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    component_ids = {6: 5, 2**63 - 1: -(2**63)}
    expected = Counter(
        (n, len(shingles(text, 5)), component_ids.get(n, n))
        for n, text in EDGE_CASE_TEXTS
    )
    edge_case_join = JaccardJoin(odd_documents)
    empty_join = JaccardJoin(no_documents)
    assert collect_multiset(edge_case_join.classes()) == expected
    assert empty_join.classes().collect() == empty_join.link_counts().collect() == []

    sets = {i: shingles(text, 5) for i, (_, text) in enumerate(EDGE_CASE_TEXTS)}
    degrees = Counter(
        node for pair in reference_similar_pairs(sets, 80) for node in pair[:2]
    )
    assert collect_multiset(edge_case_join.link_counts()) == Counter(
        (EDGE_CASE_TEXTS[i][0], degrees[i]) for i in sets
    )


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_multiset(similar_documents(spark, sample_dir)) == reference_clusters(
        sample_texts, 4, 85
    )
