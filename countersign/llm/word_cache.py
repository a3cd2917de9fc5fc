"""A per-word token id cache for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count, pairwise

import numpy as np

from countersign.llm.batches import HASH_BASE, offsets, concat_ranges

ID_TYPE = np.dtype("<i4")

_MAX_ID_BYTES = 1 << 25
_SLOT_BITS = 20
# Lookups use about 30 times the input size in memory, so long texts are processed in windows.
_WINDOW = 1 << 21
# A word's cache key is its first three 8-byte blocks, padded with a byte that is invalid in UTF-8.
_KEY_BLOCKS = 3
_PADDING_MASKS = np.array(
    [(1 << 64) - (1 << 8 * num_bytes) for num_bytes in range(9)], np.uint64
)


class WordCache:
    """A cache from words to token ids that uses about 64 MB and is cleared when full.

    A direct-mapped hash table holds the latest word in each slot, so lookups are vectorized. Cache
    misses are passed to ``tokenize``, which converts UTF-8 words to serialized token ids.
    """

    def __init__(self, tokenize: Callable[[list[bytes]], list[bytes]]):
        self._tokenize = tokenize
        self._forget()

    def encode(
        self, utf8: np.ndarray, text_sizes: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated UTF-8 texts, returning the token ids and the token count per text.

        ``is_word_start`` marks the bytes before which the texts may be split.
        """
        text_bounds = offsets(text_sizes)
        is_boundary = np.append(is_word_start, True)
        is_boundary[text_bounds] = True
        ids = [np.zeros(0, ID_TYPE)]
        counts = np.zeros(len(text_sizes), np.int64)
        start = 0
        while start < len(utf8):
            stop = min(start + _WINDOW, len(utf8))
            stop += int(is_boundary[stop:].argmax())
            word_bounds = np.flatnonzero(is_boundary[start : stop + 1])
            window_ids, tokens_per_word = self._encode_words(
                utf8[start:stop].tobytes(), word_bounds
            )
            first_word_idx = np.searchsorted(
                word_bounds, np.clip(text_bounds, start, stop) - start
            )
            ids.append(window_ids)
            counts += np.diff(offsets(tokens_per_word)[first_word_idx])
            start = stop
        return np.concatenate(ids), counts

    def _encode_words(
        self, data: bytes, word_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + len(self._id_bounds) > _MAX_ID_BYTES:
            self._forget()
        word_idx = self._look_up(data, word_bounds[:-1], word_bounds[1:])
        id_bounds = np.frombuffer(self._id_bounds, np.int64)
        starts = id_bounds[word_idx]
        counts = id_bounds[word_idx + 1] - starts
        return np.frombuffer(self._ids, ID_TYPE)[concat_ranges(starts, counts)], counts

    def _look_up(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        key_bytes = 8 * _KEY_BLOCKS
        lengths = ends - starts
        blocks = np.ndarray(
            len(data) + key_bytes - 7, "<u8", data + bytes(key_bytes), strides=1
        )
        key = [
            blocks[starts + offset] | _PADDING_MASKS.take(lengths - offset, mode="clip")
            for offset in range(0, key_bytes, 8)
        ]
        hashes = np.zeros(len(starts), np.uint64)
        for block in key:
            hashes = (hashes >> 32 ^ hashes ^ block) * HASH_BASE
        slots = (hashes >> 64 - _SLOT_BITS).view(np.int64)
        *cached_key, word_idx = self._latest.take(slots, axis=0).T
        misses = np.flatnonzero(
            np.not_equal(cached_key, key).any(axis=0) | (lengths >= key_bytes)
        )
        words = map(
            data.__getitem__, map(slice, starts[misses].tolist(), ends[misses].tolist())
        )
        word_idx[misses] = self._number(words)
        self._latest[slots[misses]] = np.column_stack(
            [column[misses] for column in (*key, word_idx)]
        )
        return word_idx.astype(np.int64)

    def _number(self, words: Iterable[bytes]) -> np.ndarray:
        """Assign the next free indices to words and tokenize the distinct ones in a single call."""
        index_by_word = defaultdict(count(self._word_count).__next__)
        word_idx = np.fromiter(map(index_by_word.__getitem__, words), np.uint64)
        if index_by_word:
            encoded = self._tokenize(list(index_by_word))
            ends = len(self._ids) + np.cumsum(list(map(len, encoded)))
            self._id_bounds += (ends // ID_TYPE.itemsize).tobytes()
            self._ids += b"".join(encoded)
            self._word_count += len(index_by_word)
        return word_idx

    def _forget(self) -> None:
        self._latest = np.zeros((1 << _SLOT_BITS, _KEY_BLOCKS + 1), np.uint64)
        self._ids, self._id_bounds = bytearray(), bytearray(np.zeros(1, np.int64))
        self._word_count = 0


def split_ids(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Split a flat array of token ids at the given end offsets and return each slice as bytes."""
    data = ids.astype(ID_TYPE).tobytes()
    return [
        data[start:end]
        for start, end in pairwise([0, *(ends * ID_TYPE.itemsize).tolist()])
    ]
