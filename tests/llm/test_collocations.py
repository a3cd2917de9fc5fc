"""Tests for the phrase graph and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, col, lit

from countersign.llm.collocations import split_score, mine_collocations
from countersign.llm.jobs import top_collocations
from countersign.llm.phrase_graph import PhraseGraph
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, run_reference_sql


def phrase_counts(rows, max_length) -> Counter:
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(word.decode() for word in re.findall(rb"[^ \t]+", segment))
            for size in range(1, max_length + 1):
                starts = range(len(words) - size + 1)
                counts.update(
                    (lang or "und", words[start : start + size]) for start in starts
                )
    return counts


def reference_collocations(
    rows, max_length, min_count, subsumption_percent, top_k
) -> Counter:
    counts = phrase_counts(rows, max_length)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    subsumed = {
        (lang, words[start:stop])
        for (lang, words), freq in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 100 * freq >= subsumption_percent * counts[lang, words[start:stop]]
    }
    expected = Counter()
    for lang in {lang for lang, _ in counts}:
        total_words = sum(
            freq
            for (phrase_lang, words), freq in counts.items()
            if phrase_lang == lang and len(words) == 1
        )
        scored = []
        for (phrase_lang, words), freq in candidates.items():
            if phrase_lang == lang and (lang, words) not in subsumed:
                split_points = range(1, len(words))
                split_counts = [
                    (counts[lang, words[:k]], counts[lang, words[k:]])
                    for k in split_points
                ]
                left, right = min(
                    split_counts,
                    key=lambda pair: 10**6 * freq * freq // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        " ".join(words),
                        freq,
                        left,
                        right,
                        total_words,
                        10**6 * freq * freq // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected.update(
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        )
    return expected


def random_rows() -> list[tuple]:
    rng = random.Random(4)
    fragments = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "",
        "x\xa0y",
        "new york city hall",
        "la la",
        ".",
        "\n",
    ]
    texts = [
        rng.choice(" \t").join(rng.choices(fragments, k=rng.randrange(40)))
        for _ in range(400)
    ]
    return [(text, rng.choice(["xa", "xb", "und", None])) for text in texts]


@pytest.mark.parametrize("longest", [2, 3, 5])
def test_graph_recovers_counts_for_all_phrase_lengths(spark, longest):
    rows = random_rows()
    docs = spark.createDataFrame(rows, "text string, lang string")
    graph = PhraseGraph.build(docs, coalesce("lang", lit("und")), longest)
    counts = phrase_counts(rows, longest).items()
    expected = Counter(
        (lang, " ".join(words), len(words), freq) for (lang, words), freq in counts
    )
    assert collect_multiset(graph.frequent_phrases(1)) == expected


def test_unary_paths_are_compacted_and_end_at_junctions(documents):
    docs = documents(["a b c d e f", "a b c d e f", "x d e y"]).coalesce(1)
    walks = PhraseGraph.build(docs, lit("xa")).walks
    paths = {("a b c d e", 2), ("d e f", 2), ("x d e", 1), ("d e y", 1)}
    suffixes = {("e f", 2), ("f", 2), ("e y", 1), ("y", 1)}
    assert collect_multiset(walks, "phrase", "weight") == Counter(paths | suffixes)


@pytest.mark.parametrize("settings", [(3, 10, 50, 2000), (4, 2, 80, 25)])
def test_collocations_match_reference(spark, many_partitions, settings):
    rows = random_rows()
    actual = mine_collocations(
        spark.createDataFrame(rows, "text string, lang string"), *settings
    )
    assert collect_multiset(actual) == reference_collocations(rows, *settings)


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15 + 1, 10**15),
        (3 * 10**12, 3 * 10**12, 3 * 10**12),
        (10, 2**62, 11),
    ]
    counts_df = spark.createDataFrame(counts, "a bigint, l bigint, r bigint")
    scores = counts_df.select(split_score(*map(col, "alr"))).collect()
    assert [score for (score,) in scores] == [999_999, 1_000_000, 0]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = reference_collocations(
        [row[1:3] for row in EDGE_CASE_ROWS], 3, 2, 50, 300
    )
    assert collect_multiset(mine_collocations(odd_documents, 3, 2, 50, 300)) == expected
    assert mine_collocations(no_documents).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("top_collocations", sample_dir, "documents")
    assert (
        expected and collect_multiset(top_collocations(spark, sample_dir)) == expected
    )


@pytest.mark.parametrize(("longest", "window_bytes"), [(2, 1), (3, 25), (4, 7)])
def test_counts_are_independent_of_window_size(spark, longest, window_bytes):
    rows = [*random_rows()[:60], ("la " * 200, "xa"), ("x" * 300 + " " * 300, "xa")]
    docs = spark.createDataFrame(rows, "text string, lang string").fillna("und", "lang")
    graph = PhraseGraph.build(docs, col("lang"), longest, window_bytes=window_bytes)
    counts = phrase_counts(rows, longest)
    totals = Counter()
    expected = [
        (lang, " ".join(words), len(words), freq)
        for (lang, words), freq in counts.items()
    ]
    assert collect_multiset(graph.frequent_phrases(1)) == Counter(expected)
    for lang, _, length, freq in expected:
        totals[lang] += freq * (length == 1)
    assert dict(graph.word_totals().collect()) == totals
