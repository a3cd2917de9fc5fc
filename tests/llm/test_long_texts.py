"""Tests that processing long texts in windows bounds worker memory without changing results."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from countersign.llm import (
    batches,
    sentence_pieces,
    text_features,
    token_pieces,
    word_cache,
)
from tests.llm.corpora import generate_text

FRAGMENTS = ["The", "the", "ΟΔΟΣ", "日本", *"7a.!   ", "  ", "\n", "\r\n", "\t"]


@pytest.fixture
def ragged_texts() -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 30, 2000])))
        for _ in range(40)
    ]


def shrink_windows(monkeypatch) -> None:
    monkeypatch.setattr(batches, "SLICE_SIZE", 7)
    monkeypatch.setattr(word_cache, "_WINDOW", 50)
    monkeypatch.setattr(text_features, "SLICE_SIZE", 7)
    monkeypatch.setattr(text_features, "_WORDS_AT_ONCE", text_features._STRETCH)


@pytest.mark.parametrize("tidy", [False, True])
def test_windowing_preserves_sentencepiece_ids(
    vocabulary_dir, ragged_texts, monkeypatch, tidy
):
    proto = ModelProto.FromString((vocabulary_dir / "piece_bpe_32k.model").read_bytes())
    proto.normalizer_spec.add_dummy_prefix = not tidy
    proto.normalizer_spec.remove_extra_whitespaces = tidy
    serialized = proto.SerializeToString()
    shrink_windows(monkeypatch)
    actual = sentence_pieces._Codec(serialized).encode(pa.array(ragged_texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=serialized).encode(
        ragged_texts
    )


def test_windowing_preserves_token_ids(vocabulary_dir, ragged_texts, monkeypatch):
    tokenizer_json = (vocabulary_dir / "word_bpe_49k.json").read_text(encoding="utf-8")
    shrink_windows(monkeypatch)
    ids, counts = token_pieces._get_encoder(tokenizer_json)(pa.array(ragged_texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        ragged_texts, add_special_tokens=False
    )
    assert counts.tolist() == [len(encoding.ids) for encoding in expected]
    assert ids.tolist() == [
        token_id for encoding in expected for token_id in encoding.ids
    ]


def test_windowing_preserves_text_features(ragged_texts, monkeypatch):
    expected = [text_features.describe(text) for text in ragged_texts]
    shrink_windows(monkeypatch)
    assert [text_features.describe(text) for text in ragged_texts] == expected


def test_peak_memory_is_a_small_multiple_of_text_size(vocabulary_dir):
    passage = generate_text(0, 5000) + "\n"
    texts = pa.array([passage * (20_000_000 // len(passage))])
    kernels = [
        sentence_pieces._Codec(
            (vocabulary_dir / "piece_bpe_32k.model").read_bytes()
        ).encode,
        token_pieces._get_encoder(
            (vocabulary_dir / "word_bpe_49k.json").read_text(encoding="utf-8")
        ),
    ]
    assert all(peak_bytes(kernel, texts) < 10 * texts.nbytes for kernel in kernels)
    shorter_texts = pa.array([passage * (2_000_000 // len(passage))])
    assert (
        peak_bytes(text_features.feature_matrix, shorter_texts)
        < 10 * shorter_texts.nbytes
    )


def peak_bytes(kernel, texts: pa.Array) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy during the call."""
    tracemalloc.start()
    try:
        kernel(texts)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
