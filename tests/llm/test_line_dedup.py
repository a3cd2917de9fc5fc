"""Tests for the edit distance join and line deduplication against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from countersign.llm import edit_join, jobs
from countersign.llm.edit_join import EditDistanceJoin
from countersign.llm.line_dedup import remove_repeated_lines
from countersign.sources import scratch
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    reference_component_ids,
)


def reference_edit_distance(a: str, b: str, max_edits: int) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        if min(row) > max_edits:
            break
    return min(row[-1], max_edits + 1)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def reference_line_dedup(texts: list[str], join: EditDistanceJoin) -> list[tuple]:
    lines = {
        (doc_id, line_number): line.strip()
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
    }

    def is_match(a: str, b: str) -> bool:
        if (
            min(len(a), len(b)) < join.min_length
            or abs(len(a) - len(b)) > join.max_edits
        ):
            return a == b != ""
        return reference_edit_distance(a, b, join.max_edits) <= join.max_edits

    pairs = [(a, b) for a, b in combinations(lines, 2) if is_match(lines[a], lines[b])]
    component_ids = reference_component_ids(lines, pairs)
    results = []
    for doc_id, text in enumerate(texts):
        doc_lines = [
            (n, line, component_ids[doc_id, n])
            for n, line in enumerate(text.split("\n"))
        ]
        deduped_text = "\n".join(
            line for n, line, first in doc_lines if first == (doc_id, n)
        )
        results.append(
            (
                doc_id,
                deduped_text,
                [(n, *first) for n, _, first in doc_lines if first != (doc_id, n)],
            )
        )
    return results


@pytest.mark.parametrize("edits", [0, 1, 2, 5, 31])
def test_banded_edit_distance_is_exact_up_to_max_edits(spark, edits):
    rng = random.Random(edits)
    originals = ["".join(rng.choices("ab😀", k=rng.randrange(90))) for _ in range(400)]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(2 * edits + 3)))
        for text in originals
    ]
    pairs += [("", ""), ("", "ab"), ("a" * 70, "")]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    for a, b, actual in pairs_df.select(
        "a", "b", EditDistanceJoin(edits, 40).distance("a", "b")
    ).collect():
        assert actual == reference_edit_distance(a, b, edits)


@pytest.mark.parametrize(
    "join",
    [
        EditDistanceJoin(0, 1),
        EditDistanceJoin(1, 2),
        EditDistanceJoin(),
        EditDistanceJoin(3, 4),
    ],
)
def test_dedup_matches_brute_force(documents, many_partitions, join):
    rng = random.Random(join.max_edits)
    lengths = [5, 16, 17, 47, 48, 54, 96, 108]
    originals = [generate_text(seed, 30)[: rng.choice(lengths)] for seed in range(90)]
    lines = [
        apply_random_edits(rng, line, rng.randrange(5)) for line in originals * 3
    ] + ["", " ", "\r"] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    deduped_df = remove_repeated_lines(documents(texts), join)
    assert sorted(deduped_df.collect()) == reference_line_dedup(texts, join)


def test_skewed_join_key_is_split_without_losing_matches(documents, monkeypatch):
    monkeypatch.setattr(edit_join, "_STRINGS_PER_KEY", 8)
    rng = random.Random(0)
    texts = [f"Posted under number {rng.randrange(10**5):05}\nHome" for _ in range(120)]
    expected = reference_line_dedup(texts, EditDistanceJoin())
    assert 20 < sum(bool(text) for _, text, _ in expected) < 100
    assert sorted(remove_repeated_lines(documents(texts)).collect()) == expected


@pytest.mark.parametrize("join", [EditDistanceJoin(1, 2), EditDistanceJoin()])
def test_dedup_matches_brute_force_when_all_keys_are_skewed(
    documents, monkeypatch, join
):
    monkeypatch.setattr(edit_join, "_STRINGS_PER_KEY", 1)
    rng = random.Random(5)
    originals = [
        generate_text(seed, 30)[: rng.choice([4, 17, 48])].strip() for seed in range(20)
    ]
    texts = [apply_random_edits(rng, line, rng.randrange(5)) for line in originals * 8]
    deduped_df = remove_repeated_lines(documents(texts), join)
    assert sorted(deduped_df.collect()) == reference_line_dedup(texts, join)


def test_templated_lines_materialize_fewer_rows_than_matching_pairs(
    documents, monkeypatch
):
    original_write, written_dfs = scratch._written, []
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda *args: written_dfs.append(original_write(*args)) or written_dfs[-1],
    )
    numbers = random.Random(0).sample(range(10**5), 4000)
    texts = [f"Posted by a reader under number {number:05}" for number in numbers]
    assert remove_repeated_lines(documents(texts)).filter("text != ''").count() == 1
    digits = np.array([list(text[-5:]) for text in texts])
    num_pairs = np.triu((digits[:, None] != digits).sum(axis=2) <= 2, 1).sum()
    assert max(df.count() for df in written_dfs) < num_pairs / 2


def test_long_line_matches_with_edits_at_both_ends(documents):
    line = generate_text(0, 5000)
    deduped_df = remove_repeated_lines(documents([line, f"#{line[:-1]}", f"##{line}#"]))
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(0, line), (1, ""), (2, f"##{line}#")]
    )


def test_handles_edge_case_rows(odd_documents):
    last_line = LONG_TEXT.rpartition("\n")[2] + " Kato"
    expected = Counter([*EDGE_CASE_TEXTS[:-1], (2**63 - 1, last_line)])
    assert (
        collect_multiset(remove_repeated_lines(odd_documents), "doc_id", "text")
        == expected
    )


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_lines(no_documents).collect() == []


def test_job_deduplicates_lines_and_reconciles_line_counts(
    spark, sample_dir, sample_texts
):
    rows = jobs.texts_without_repeated_lines(spark, sample_dir).collect()
    input_lines, output_lines = (
        [line for text in texts for line in map(str.strip, text.split("\n")) if line]
        for texts in (sample_texts.values(), [row.text for row in rows])
    )
    assert len(output_lines) == len(set(output_lines)) > 0.95 * len(set(input_lines))
    assert len(input_lines) == len(output_lines) + sum(row.n_removed for row in rows)
