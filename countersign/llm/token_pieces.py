"""Tokenize documents and split them into pieces that each fit in one training sequence."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from countersign.llm.batches import (
    offsets,
    run_indices,
    sanitize_text,
    get_row_sizes,
    iter_slices,
    utf8_bytes,
)
from countersign.llm.shipping import with_shipped_package
from countersign.llm.word_cache import ID_TYPE, WordCache, split_ids

# Word-level tokenizers lowercase the text, drop whitespace and split letters from punctuation.
# Only for these is word-by-word encoding known to match encoding the whole text.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_END_OF_WORD_SUFFIX = "</w>"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# All ASCII punctuation except the characters used in special tokens.
_IS_PUNCTUATION = np.isin(
    np.arange(256), [ord(c) for c in string.punctuation if c not in "<|>"]
)
_WORDS_AT_ONCE = 512
_ENCODE_SLICE_SIZE = 1 << 19

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Return one row per piece, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded using a ``tokenizers`` file, without adding special tokens, and
    ``eos_token_id`` is appended. ``ids`` holds the token ids as little-endian uint32. A document
    longer than ``max_tokens`` is split into full pieces and a remainder. A null or empty text
    yields only the EOS token. Rows are processed independently, even with null or duplicate ids.
    Other columns are ignored, and empty input produces empty output. Only the process that owns
    the session needs access to the file.

    With a word-level tokenizer, long texts are encoded in windows, limiting worker memory to about
    15 times the text size. With other tokenizers, and for single words, the input is encoded whole.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(definition)
        for batch in batches:
            for row_slice in iter_slices(
                get_row_sizes(batch["text"]), _ENCODE_SLICE_SIZE
            ):
                doc_ids, texts = batch[row_slice].columns
                ids, counts = encode(texts)
                ids_with_eos = np.insert(ids, np.cumsum(counts), eos_token_id)
                yield _build_piece_batch(doc_ids, ids_with_eos, counts + 1, max_tokens)

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    output_schema = (
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    )
    return texts.mapInArrow(with_shipped_package(tokenize_partition), output_schema)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // max_tokens)
    doc_idx = run_indices(piece_counts)
    piece_idx = np.arange(len(doc_idx)) - offsets(piece_counts)[doc_idx]
    lengths = np.minimum(counts[doc_idx] - piece_idx * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_tokens,
            "length": lengths,
            "ids": pa.array(split_ids(ids, np.cumsum(lengths)), pa.binary()),
        }
    )


def _is_word_level(definition: dict) -> bool:
    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    added_token_names = [
        token["content"].strip("<|>") for token in definition["added_tokens"]
    ]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and definition["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and steps[:1] == [_WORD_LEVEL_SPLIT]
        and [step["type"] for step in steps[1:]] == ["ByteLevel"]
        and not steps[1]["add_prefix_space"]
        and all(name.isalpha() and name.islower() for name in added_token_names)
        and all(
            token["content"].startswith("<") for token in definition["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the encoder, cached per worker so that tasks reuse it and its word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _is_word_level(json.loads(definition)):
        return lambda texts: _encode_whole(tokenizer, texts)

    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(_END_OF_WORD_SUFFIX)
        ]
    ] = True
    cache = WordCache(lambda words: _tokenize_words(tokenizer, is_word_end, words))
    return lambda texts: _encode_by_word(cache, texts)


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [_ids(tokenizer, text) for text in texts.to_pylist()]
    return np.concatenate(ids), np.array(list(map(len, ids)))


def _encode_by_word(cache: WordCache, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts word by word using the cache.

    Lowercasing initial letters and splitting off punctuation leaves far fewer distinct words.
    """
    utf8 = utf8_bytes(texts).copy()
    is_word_start = (utf8 == ord(" ")) | (utf8 == ord("\n"))
    utf8[utf8 == ord("\n")] = ord(" ")
    is_initial_capital = (
        is_word_start[:-2] & (utf8[1:-1] >= ord("A")) & (utf8[1:-1] <= ord("Z"))
    )
    # A capital followed by a combining mark may compose differently from its lowercase form.
    utf8[1:-1][is_initial_capital & (utf8[2:] < 0x80)] += ord("a") - ord("A")
    is_letter, is_punctuation = (
        np.frombuffer(utf8.tobytes().translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION)
    )
    is_word_start[1:] |= is_letter[:-1] & is_punctuation[1:]
    return cache.encode(utf8, get_row_sizes(texts), is_word_start)


def _tokenize_words(
    tokenizer: Tokenizer, is_word_end: np.ndarray, utf8: list[bytes]
) -> list[bytes]:
    """Return the serialized token ids of each word.

    Each tokenizer call adds about one word's worth of overhead, so alphabetic words are batched
    into one string and the result is split at end-of-word tokens.
    """
    words = list(map(bytes.decode, map(bytes.strip, utf8)))
    ids_by_word = {}
    alpha_words = list(filter(str.isalpha, words))
    for start in range(0, len(alpha_words), _WORDS_AT_ONCE):
        batch = alpha_words[start : start + _WORDS_AT_ONCE]
        ids = _ids(tokenizer, " ".join(batch))
        ends = np.flatnonzero(is_word_end[ids]) + 1
        # Normalization can split an alphabetic word, e.g. when lowercasing "İ".
        if len(ends) == len(batch):
            ids_by_word.update(zip(batch, split_ids(ids, ends)))
    return [ids_by_word.get(word) or _ids(tokenizer, word).tobytes() for word in words]


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )
