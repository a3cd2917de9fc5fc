"""Tests for splitting documents into pieces of token IDs and bin packing them into sequences."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from countersign.llm import jobs
from countersign.llm.packing import PackingRules, assemble_sequences, pack
from countersign.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *("a", "The", "J̌", "Á", "́", "ΟΔΟΣ", "İ", "ß", "0", "100", "⁰", "日本", "😀"),
    *(" ", " ", "\n", "\t", "\xa0", "\x1c", ".", ",", "...", "'s", "'S", "'", '"', "!"),
    *("<|endoftext|>", "<|ENDOFTEXT|>"),
]


def reference_pieces(tokenizer_file, texts, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    pieces = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for index, start in enumerate(range(0, len(ids), max_tokens)):
            chunk = ids[start : start + max_tokens]
            pieces.append(
                (
                    doc_id,
                    index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def sequences(rows) -> list[list[int]]:
    """Return the piece lengths in each sequence, asserting that the pieces are contiguous."""
    rows_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        rows_by_sequence[row.sequence_id].append(row)
    lengths = [
        [row.length or 0 for row in seq_rows] for seq_rows in rows_by_sequence.values()
    ]
    for seq_rows, piece_lengths in zip(rows_by_sequence.values(), lengths):
        assert [row.offset for row in seq_rows] == list(
            accumulate(piece_lengths[:-1], initial=0)
        )
    return sorted(lengths)


def pack_lengths(spark, lengths, rules: PackingRules, **options) -> list[list[int]]:
    pieces_df = spark.createDataFrame([(length,) for length in lengths], "length int")
    return sequences(pack(pieces_df, rules, **options).collect())


def test_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, sample_texts, vocabulary_dir
):
    rows = jobs.packed_pieces(spark, sample_dir).collect()
    pieces = reference_pieces(
        vocabulary_dir / "word_bpe_49k.json", sample_texts.items(), 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    totals = [sum(lengths) for lengths in sequences(rows)]
    assert max(totals) <= 2048 and len(totals) <= 1.005 * math.ceil(sum(totals) / 2048)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(documents, vocabulary_dir, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([1, 2, 40]))) for _ in range(1500)
    ]
    pieces_df = tokenize_into_pieces(
        documents(texts), str(vocabulary_dir / name), max_tokens=16
    )
    assert collect_multiset(pieces_df) == Counter(
        reference_pieces(vocabulary_dir / name, enumerate(texts), 16)
    )


def test_handles_edge_case_rows(odd_documents, vocabulary_dir):
    tokenizer_file = vocabulary_dir / "word_bpe_49k.json"
    rows = pack(tokenize_into_pieces(odd_documents, str(tokenizer_file))).collect()
    assert Counter(row[:5] for row in rows) == Counter(
        reference_pieces(tokenizer_file, EDGE_CASE_TEXTS, 2048)
    )
    assert max(map(sum, sequences(rows))) == 2048


def test_packing_uses_best_fit_not_first_fit(spark):
    assert pack_lengths(spark, [12, 10, 9, 1], PackingRules(20)) == [[10, 9, 1], [12]]


@pytest.mark.parametrize("measure", ["norm", "dot"])
def test_weights_control_capacity_priority(spark, measure):
    attention_rules = PackingRules(20, weights=(0, 0, 1), measure=measure)
    token_rules = PackingRules(20, weights=(1, 0, 0), measure=measure)
    assert pack_lengths(spark, [15, 9, 9, 1], attention_rules) == [[9, 9], [15, 1]]
    assert pack_lengths(spark, [15, 9, 9, 1], token_rules) == [[9, 9, 1], [15]]


def test_capacity_limits_are_enforced_in_every_pool(spark):
    rng = random.Random(1)
    rules = PackingRules(100, max_pieces=5, max_attention=3700)
    lengths = [rng.choice([1, 1, rng.randint(1, 60)]) for _ in range(2000)]
    packed = pack_lengths(spark, lengths, rules, pool_size=300)
    assert sorted(length for seq in packed for length in seq) == sorted(lengths)
    assert all(sum(seq) <= 100 and len(seq) <= 5 for seq in packed)
    assert max(sum(length**2 for length in seq) for seq in packed) <= 3700


def test_oversized_pieces_are_packed_alone_and_null_lengths_count_as_zero(spark):
    rules = PackingRules(10, max_attention=50)
    assert pack_lengths(spark, [30, 8, 2, None], rules) == [[2, 0], [8], [30]]


def test_extra_columns_are_preserved(spark):
    pieces_df = (
        with_clashing_columns(spark.range(3))
        .drop("length")
        .selectExpr("*", "4 AS length")
    )
    actual = collect_multiset(pack(pieces_df, PackingRules(12)), "row", "offset")
    assert actual == Counter([("extra", 0), ("extra", 4), ("extra", 8)])


def test_assembled_sequences_contain_each_piece_at_its_offset(
    documents, vocabulary_dir
):
    docs = documents(generate_text(seed, seed) for seed in range(40))
    tokenizer_file = str(vocabulary_dir / "word_bpe_49k.json")
    packed_df = pack(tokenize_into_pieces(docs, tokenizer_file, 64), PackingRules(64))
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    assert sum(map(len, ids_by_sequence.values())) == sum(
        len(row.ids) for row in pieces
    )


def test_empty_input_returns_no_rows(no_documents):
    assert jobs.packing_plan(no_documents).collect() == []


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr("id", "100 * (1 + id % 9) AS length")

    def collect_packed_groups(df) -> set:
        grouped_df = (
            pack(df, pool_size=500).groupBy("sequence_id").agg({"id": "collect_list"})
        )
        return {frozenset(ids) for _, ids in grouped_df.collect()}

    assert collect_packed_groups(pieces_df) == collect_packed_groups(
        pieces_df.repartition(3)
    )


def test_underfilled_sequences_are_repacked_across_pools(spark):
    lengths = random.Random(2).choices(range(1, 10), k=3000)
    packed = pack_lengths(spark, lengths, PackingRules(200), pool_size=100)
    assert sorted(length for seq in packed for length in seq) == sorted(lengths)
    assert (
        max(map(sum, packed)) == 200
        and len(packed) <= math.ceil(sum(lengths) / 200) + 1
    )


def test_packing_terminates_when_every_pool_yields_one_underfilled_sequence(spark):
    packed = pack_lengths(spark, [1] * 200, PackingRules(2048), pool_size=20)
    assert sum(map(len, packed)) == 200 and len(packed) <= 10


def test_packing_matches_reference_best_fit_decreasing(spark):
    rules = PackingRules(128, max_pieces=4, max_attention=8192, weights=(1, 0.5, 0.25))
    lengths = random.Random(3).choices(range(1, 90), k=300)
    expected = []

    def compute_residuals(seq: list[int]) -> list[float]:
        usage = sum(seq), len(seq), sum(length**2 for length in seq)
        return [1 - used / capacity for used, capacity in zip(usage, rules.capacities)]

    def compute_cost(seq: list[int]) -> float:
        return sum(
            weight * residual**2
            for weight, residual in zip(rules.weights, compute_residuals(seq))
        )

    for length in sorted(lengths, reverse=True):
        if candidates := [
            seq for seq in expected if min(compute_residuals([*seq, length])) >= 0
        ]:
            min(candidates, key=lambda seq: compute_cost([*seq, length])).append(length)
        else:
            expected.append([length])
    assert pack_lengths(spark, lengths, rules) == sorted(expected)
