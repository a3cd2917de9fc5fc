"""SentencePiece encoding and decoding, using a Viterbi search vectorized across words with NumPy.

Text is split into words at boundaries that no piece can span, and each worker searches only the
words missing from its cache. Words of equal length are batched and processed one character at a
time: the hashes of all substrings ending at that position are looked up in the sorted piece index,
and the highest-scoring match sets each word's backpointer.

This is sufficient for unigram models. For BPE models, two pieces may be adjacent only if BPE would
keep them separate, which leaves exactly one valid path: the model's own encoding.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from countersign.llm.batches import (
    HASH_BASE,
    apply_kernel,
    as_lists,
    code_points,
    offsets,
    run_indices,
    sanitize_text,
    get_row_sizes,
    iter_text_windows,
    utf8_bytes,
)
from countersign.llm.piece_lattice import NO_PIECE, MergeOrder, PieceIndex, segment
from countersign.llm.word_cache import WordCache, split_ids

_SPACE_MARK = "▁"
_PAIR_BITS = 20
# Large enough to vectorize each search step over thousands of uncached words.
_ENCODE_SLICE_SIZE = 1 << 20
# No normalisation rule spans a single space between two words, so it is a safe split point.
_SINGLE_SPACE_PATTERN = re.compile(r"(?<=\w) (?=\w)")


class PieceModel:
    """A SentencePiece unigram or BPE model. The model file is only needed on the driver.

    Each method transforms one column row by row: duplicate rows get identical results, other
    columns are ignored regardless of their names, and empty input produces empty output.
    """

    def __init__(self, model_file: str):
        self._serialized = Path(model_file).read_bytes()
        model = ModelProto.FromString(self._serialized)
        piece_types = ModelProto.SentencePiece
        trainer_spec = model.trainer_spec
        supported_types = {
            piece_types.NORMAL,
            piece_types.UNKNOWN,
            piece_types.CONTROL,
            piece_types.BYTE,
        }
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
            or any(piece.type not in supported_types for piece in model.pieces)
        ):
            raise ValueError(
                "Only unigram and BPE models with leading spaces and no user symbols."
            )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as piece IDs, without BOS/EOS. Null or empty text yields no IDs.

        Ties between paths are broken by the longest last piece, working backwards.
        Long texts are normalised and looked up in windows split at word boundaries.
        """
        return apply_kernel(
            sanitize_text(text),
            "array<int>",
            lambda: _get_codec(self._serialized).encode,
            _ENCODE_SLICE_SIZE,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode piece IDs to normalised text, converting "▁" to a space.

        A null or empty array returns an empty string. Null or out-of-vocabulary IDs decode as the
        unknown piece, and invalid UTF-8 bytes as U+FFFD.
        """
        id_array = coalesce(ids, array()).cast("array<int>")
        return apply_kernel(
            id_array, "string", lambda: _get_codec(self._serialized).decode
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and their ``decoded`` text, using one worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            codec = _get_codec(self._serialized)
            ids = codec.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["ids", "decoded"]
            )

        schema = "ids array<int>, decoded string"
        return apply_kernel(
            sanitize_text(text), schema, lambda: encode_and_decode, _ENCODE_SLICE_SIZE
        )


class _Codec:
    """An encoder and decoder holding a model's lookup tables and a cache of encoded words."""

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        piece_types = ModelProto.SentencePiece
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        self._normalizer = SentencePieceProcessor(model_proto=serialized)
        self._cache = WordCache(self._encode_words)

        indexed_pieces = list(enumerate(model.pieces))
        ids = {
            piece.piece: i
            for i, piece in indexed_pieces
            if piece.type == piece_types.NORMAL
        }
        self._index = PieceIndex(
            ids, [piece.score for piece in model.pieces], trainer_spec.unk_id
        )
        is_bpe = trainer_spec.model_type == TrainerSpec.BPE
        self._merges = MergeOrder(ids, self._index) if is_bpe else None
        self._byte_ids = np.flatnonzero(
            [piece.type == piece_types.BYTE for piece in model.pieces]
        )

        self._spaces_lead = not any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in ids
        )
        points, lengths = code_points(pa.array(list(ids)))
        self._spanned = np.zeros(1 << _PAIR_BITS, bool)
        self._spanned[_pair_slots(points)[np.diff(run_indices(lengths)) == 0]] = True

        decoders = {
            piece_types.NORMAL: lambda piece: piece.replace(_SPACE_MARK, " ").encode(),
            piece_types.BYTE: lambda piece: bytes.fromhex(piece[3:5]),
            piece_types.UNKNOWN: lambda piece: trainer_spec.unk_surface.encode(),
            piece_types.CONTROL: lambda piece: b"",
        }
        self._surfaces = pa.array(
            [decoders[piece.type](piece.piece) for piece in model.pieces]
        )
        self._added_prefix = " " if normalizer_spec.add_dummy_prefix else ""

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(map(self._normalized, texts.to_pylist()), pa.binary())
        utf8 = utf8_bytes(normalized)
        is_word_start = _mark_space_run_starts(utf8) & self._spaces_lead
        return as_lists(
            *self._fuse_unknowns(
                *self._cache.encode(utf8, get_row_sizes(normalized), is_word_start)
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._index.unknown_id
        )
        joined = pc.binary_join(
            as_lists(self._surfaces.take(ids), get_row_sizes(id_lists)), b""
        )
        texts = (utf8.decode(errors="replace") for utf8 in joined.to_pylist())
        return pa.array([text.removeprefix(self._added_prefix) for text in texts])

    def _normalized(self, text: str) -> bytes:
        separator = b"" if self._added_prefix else _SPACE_MARK.encode()
        windows = iter_text_windows(text, _SINGLE_SPACE_PATTERN)
        return separator.join(
            self._normalizer.normalize(window).encode() for window in windows
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        points, word_lengths = code_points(pa.array(words, pa.string()))
        bounds = offsets(word_lengths)
        # To handle scripts without spaces, split wherever no piece spans two adjacent characters.
        is_boundary = np.concatenate(
            [[True], ~self._spanned[_pair_slots(points)], [True]]
        )
        is_boundary[bounds] = True
        piece_ids = segment(
            points, np.flatnonzero(is_boundary), self._index, self._merges
        )

        counts = (piece_ids != NO_PIECE).astype(np.int64)
        if len(self._byte_ids):
            is_unknown = piece_ids == self._index.unknown_id
            unknown_chars = pa.array(list(map(chr, points[is_unknown])), pa.string())
            counts[is_unknown] = get_row_sizes(unknown_chars)
            ids = np.repeat(piece_ids, counts)
            ids[ids == self._index.unknown_id] = self._byte_ids[
                utf8_bytes(unknown_chars)
            ]
        else:
            ids = piece_ids[piece_ids != NO_PIECE]
        return split_ids(ids, offsets(counts)[bounds[1:]])

    def _fuse_unknowns(
        self, ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown IDs within each text into a single unknown piece."""
        unknown_idx = np.flatnonzero(ids == self._index.unknown_id)
        bounds = offsets(counts)
        drop_idx = np.setdiff1d(unknown_idx[1:][np.diff(unknown_idx) == 1], bounds)
        return np.delete(ids, drop_idx), counts - np.diff(
            np.searchsorted(drop_idx, bounds)
        )


@lru_cache(maxsize=1)
def _get_codec(serialized: bytes) -> _Codec:
    """Return the model's codec, cached per worker for reuse across tasks."""
    return _Codec(serialized)


def _mark_space_run_starts(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte in each run of space markers."""
    first, second, third = _SPACE_MARK.encode()
    is_marker = np.zeros(len(utf8), bool)
    is_marker[:-2] = (utf8[:-2] == first) & (utf8[1:-1] == second) & (utf8[2:] == third)
    is_marker[3:] &= ~is_marker[:-3]
    return is_marker


def _pair_slots(points: np.ndarray) -> np.ndarray:
    """Hash each character bigram to a slot. A collision only causes a missed word split."""
    return (points[:-1] * HASH_BASE + points[1:]) * HASH_BASE >> 64 - _PAIR_BITS
