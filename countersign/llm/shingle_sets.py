"""Hashed word shingle sets, and Jaccard similarity matching within a bounded batch of sets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from countersign.llm.batches import (
    HASH_BASE,
    apply_kernel,
    as_lists,
    offsets,
    run_indices,
    concat_ranges,
    sanitize_text,
    get_row_sizes,
)
from countersign.llm.words import Words, iter_word_windows

_SHINGLE_SET_TYPE = "struct<size: bigint, digest: binary, tokens: array<bigint>>"
_SLICE_BYTES = 1 << 19
# Number of 64-bit bitmap words compared per batch during candidate verification.
_WORDS_AT_ONCE = 1 << 18


def shingle_set(
    text: Column | str, shingle_size: int, sample_rate: Fraction = Fraction(1)
) -> Column:
    """Return a text's distinct shingles as a struct of ``size``, 128-bit ``digest`` and ``tokens``.

    A token is a shingle's 64-bit hash. Only tokens in the lowest ``sample_rate`` fraction of the
    hash range are listed. Text with fewer than ``shingle_size`` words yields one shingle; null text
    or text with no words yields the empty set.
    """
    max_hash = np.uint64(int(sample_rate * (2**64 - 1)))

    def build_sets(texts: pa.Array) -> pa.Array:
        tokens, counts = hash_shingles(texts, shingle_size)
        digests = [
            xxhash.xxh3_128_digest(tokens[a:b]) for a, b in pairwise(offsets(counts))
        ]
        is_sampled = tokens <= max_hash
        token_lists = as_lists(
            tokens[is_sampled].view(np.int64), _count_kept_per_run(is_sampled, counts)
        )
        columns = [pa.array(counts), pa.array(digests, pa.binary()), token_lists]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "tokens"])

    return apply_kernel(
        sanitize_text(text), _SHINGLE_SET_TYPE, lambda: build_sets, _SLICE_BYTES
    )


def hash_shingles(
    texts: pa.Array, shingle_size: int, window_bytes: int = _SLICE_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text.

    Long texts are processed in windows that overlap by a full shingle, so no window is mistaken
    for a short text.
    """
    window_results = [
        _distinct_shingles(Words.of(window), shingle_size)
        for window, _ in iter_word_windows(texts, window_bytes, shingle_size)
    ]
    if len(window_results) == 1:
        return window_results[0]
    tokens = np.concatenate([window_tokens for window_tokens, _ in window_results])
    tokens.sort()
    tokens = tokens[np.append(True, tokens[1:] != tokens[:-1])]
    return tokens, np.array([len(tokens)])


@dataclass(frozen=True)
class PrefixFilter:
    """Finds pairs of sets with a Jaccard similarity of at least ``threshold`` (Rong et al., 2013).

    Under any global token ordering, two such sets share a prefix token. ``orders`` is the number of
    orderings to check: the first is the input order, and the rest use seeded hashes.
    """

    threshold: Fraction
    orders: int

    def candidates(self, sets: pa.ListArray) -> np.ndarray:
        """Return a boolean matrix of which non-empty sets share a prefix token in every ordering."""
        tokens = sets.flatten().to_numpy().view(np.uint64)
        counts = get_row_sizes(sets)
        max_distance = 1 - self.threshold
        prefix_lengths = counts * max_distance.numerator // max_distance.denominator + 1
        prefix_idx = concat_ranges(offsets(counts)[:-1], prefix_lengths)
        set_ids = run_indices(prefix_lengths)
        bitmaps = []
        for seed in range(self.orders):
            sorted_tokens = (
                _sort_within_runs(_mix64(tokens + np.uint64(seed)), counts)
                if seed
                else tokens
            )
            token_ids = np.unique(sorted_tokens[prefix_idx], return_inverse=True)[1]
            postings = _build_bit_matrix(
                token_ids, set_ids, (token_ids.max() + 1, len(counts))
            )
            bitmaps.append(
                np.bitwise_or.reduceat(
                    postings[token_ids], offsets(prefix_lengths)[:-1]
                )
            )
        candidate_bits = np.bitwise_and.reduce(bitmaps).view(np.uint8)
        return np.unpackbits(
            candidate_bits, axis=1, count=len(counts), bitorder="little"
        ).view(bool)

    def links(
        self, sets: pa.ListArray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return indices, intersection sizes and union sizes of the similar pairs in ``pair_mask``."""
        left, right = np.nonzero(pair_mask & self.candidates(sets))
        intersections = _count_intersections(sets, left, right)
        counts = get_row_sizes(sets)
        unions = counts[left] + counts[right] - intersections
        is_similar = (
            intersections * self.threshold.denominator
            >= unions * self.threshold.numerator
        )
        return (
            left[is_similar],
            right[is_similar],
            intersections[is_similar],
            unions[is_similar],
        )


def _distinct_shingles(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes, and the count per text."""
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.ids
    ]
    counts = np.maximum(words.per_text - shingle_size + 1, words.per_text > 0)
    starts = concat_ranges(offsets(words.per_text)[:-1], counts)
    word_counts = np.repeat(words.per_text, counts)
    tokens = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        tokens = _mix64(
            tokens + hashes.take(starts + offset, mode="clip") * (offset < word_counts)
        )
    tokens = _sort_within_runs(tokens, counts)
    is_first_occurrence = tokens != np.roll(tokens, 1)
    is_first_occurrence[offsets(counts)[:-1][counts > 0]] = True
    return tokens[is_first_occurrence], _count_kept_per_run(is_first_occurrence, counts)


def _count_intersections(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, using bitmaps of tokens found in multiple paired sets."""
    if not len(left):
        return np.zeros(0, np.int64)
    is_paired = np.zeros(len(sets), bool)
    is_paired[left] = is_paired[right] = True
    row_idx = np.cumsum(is_paired) - 1
    sets = sets.filter(is_paired)
    token_ids = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(token_ids) > 1
    mask = is_shared[token_ids]
    col_idx = np.cumsum(is_shared) - 1
    bitmaps = _build_bit_matrix(
        run_indices(get_row_sizes(sets))[mask],
        col_idx[token_ids[mask]],
        (len(sets), is_shared.sum()),
    )
    splits = np.arange(0, len(left), max(_WORDS_AT_ONCE // bitmaps.shape[1], 1))[1:]
    batches = zip(np.split(row_idx[left], splits), np.split(row_idx[right], splits))
    return np.concatenate(
        [
            np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(1, dtype=np.int64)
            for a, b in batches
        ]
    )


def _build_bit_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a bit matrix packed into 64-bit words, with the given (row, column) positions set."""
    packed = np.zeros((shape[0], shape[1] // 64 + 1), "<u8")
    np.bitwise_or.at(
        packed, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64)
    )
    return packed


def _sort_within_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    for start, stop in pairwise(offsets(lengths)):
        values[start:stop].sort()
    return values


def _count_kept_per_run(mask: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(offsets(mask)[offsets(lengths)])


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixing function to 64-bit values."""
    values = values * HASH_BASE
    values ^= values >> np.uint64(32)
    values *= HASH_BASE
    return values
