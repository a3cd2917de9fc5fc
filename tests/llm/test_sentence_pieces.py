"""Tests for Viterbi encoding and decoding against the sentencepiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from countersign.llm import jobs
from countersign.llm.sentence_pieces import PieceModel
from tests.llm.corpora import EDGE_CASE_ROWS

HARD_TEXTS = [
    " ",
    "   lead",
    "trail   ",
    "a" * 3000,
    " " * 70 + "x",
    "=" * 99,
    "𝔘𝔫𝔦 日本語 ᚠᚢ\n\t",
]


@pytest.fixture(scope="module")
def model_file(vocabulary_dir) -> str:
    return str(vocabulary_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def concatenate_vocab_pieces(processor: SentencePieceProcessor) -> list[str]:
    """Concatenate random vocabulary pieces into texts with many competing segmentations."""
    rng = random.Random(0)
    id_lists = (
        rng.choices(range(259, rng.choice([500, 5000, 32000])), k=30)
        for _ in range(500)
    )
    return [processor.decode(ids) for ids in id_lists]


def test_job_matches_library_ids_and_round_trips(
    spark, sample_dir, sample_texts, library
):
    rows = jobs.piece_encodings(spark, sample_dir).toArrow().to_pylist()
    expected = {doc_id: library.encode(text) for doc_id, text in sample_texts.items()}
    assert {row["doc_id"]: row["ids"] for row in rows} == expected
    assert all(row["round_trips"] for row in rows)


def test_bpe_model_matches_library_on_adversarial_texts(documents, model, library):
    docs = documents(HARD_TEXTS + concatenate_vocab_pieces(library)).withColumn(
        "ids", model.encode("text")
    )
    for text, ids, decoded in docs.select("text", "ids", model.decode("ids")).collect():
        assert ids == library.encode(text) and decoded == text


def test_encodes_very_long_words(documents, model, library):
    letters = "".join(random.Random(0).choices("aeinrst", k=20_000))
    docs = documents(["a" * 1_000_003, "abc" * 5000, "x" + " " * 5000, letters])
    for row in (
        docs.select("text", model.encode("text").alias("ids")).toArrow().to_pylist()
    ):
        assert row["ids"] == library.encode(row["text"])


def test_handles_edge_case_rows(odd_documents, model, library):
    docs = odd_documents.withColumn("ids", model.encode("text"))
    rows = docs.select("text", "ids", model.decode("ids")).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "") and decoded == (text or "").replace(
            "▁", " "
        )


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_matches_library(documents, library, tmp_path, byte_fallback):
    # No unigram vocabulary is available, so reuse the BPE pieces with synthetic scores.
    proto = ModelProto.FromString(library.serialized_model_proto())
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.trainer_spec.byte_fallback = byte_fallback
    for piece in proto.pieces[259:]:
        piece.score = -rng.randrange(1 << 12, 1 << 15) / (1 << 11)
    if not byte_fallback:
        del proto.pieces[3:259]
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    unigram_model = PieceModel(str(tmp_path / "unigram.model"))
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    docs = documents(["𝔘𝔫𝔦", "𝔘 ᚠᚢ日本"] + concatenate_vocab_pieces(library))

    rows = docs.select("text", unigram_model.encode("text")).collect()
    assert all(ids == reference.encode(text) for text, ids in rows)
    assert all(
        reference.decode(ids) == reference.decode(reference.encode(text))
        for text, ids in rows
    )


def test_decodes_null_control_and_invalid_ids(spark, model, library):
    rows = [(None,), ([],), ([1, 264, 2],), ([264, None, -5, 10**6],), ([264, 200],)]
    decoded = (
        spark.createDataFrame(rows, "ids array<int>")
        .select(model.decode("ids"))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        "",
        "",
        "a",
        library.decode([264, 0, 0, 0]),
        "a�",
    ]


def test_handles_empty_texts_and_empty_input(documents, no_documents, model):
    assert documents(["", None]).select(model.encode("text")).collect() == [
        ([],),
        ([],),
    ]
    assert no_documents.select(model.decode(model.encode("text"))).collect() == []


def test_ties_are_broken_by_longest_last_piece(documents, library, tmp_path):
    # Synthetic vocabulary in which every permutation of the same pieces has the same score.
    proto = ModelProto.FromString(library.serialized_model_proto())
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del proto.pieces[3:]
    for piece in ("▁", "a", "aa"):
        proto.pieces.add(piece=piece, score=-1)
    (tmp_path / "tied.model").write_bytes(proto.SerializeToString())
    tied_model = PieceModel(str(tmp_path / "tied.model"))
    (ids,) = documents(["aaaaa"]).select(tied_model.encode("text")).first()
    assert [proto.pieces[token_id].piece for token_id in ids] == ["▁", "a", "aa", "aa"]
