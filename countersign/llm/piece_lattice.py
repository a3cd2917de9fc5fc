"""Vectorized Viterbi segmentation of words into vocabulary pieces."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from countersign.llm.batches import (
    HASH_BASE,
    code_points,
    offsets,
    make_substring_hasher,
)

NO_PIECE = -1

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 524_287
_TRAILING_BITS = 46
_WORDS_AT_ONCE = 4096
_LONG_WORD_LENGTH = 2048
# A multiple of most piece lengths, so splits in a repetitive word all have the same alignment.
_TRIAL_LENGTH = 240


class PieceIndex:
    """An index of vocabulary pieces sorted by 64-bit hash, with a score for each piece ID."""

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[float], unknown_id: int
    ):
        points, lengths = code_points(pa.array(list(ids)))
        bounds = offsets(lengths)
        piece_ids = np.array(list(ids.values()), np.int32)
        self.unknown_id = unknown_id
        self.longest = int(lengths.max())
        self.scores = np.array(scores)
        self.scores[unknown_id] = self.scores[piece_ids].min() - _UNKNOWN_PENALTY

        self._key_of = np.zeros(len(scores), np.uint64)
        self._key_of[piece_ids] = make_substring_hasher(points + 1)(
            bounds[:-1], bounds[1:]
        )
        self._shift_of = np.zeros(len(scores), np.uint64)
        self._shift_of[piece_ids] = HASH_BASE ** lengths.astype(np.uint64)
        self._ids = piece_ids[np.argsort(self._key_of[piece_ids])]
        self._keys = self._key_of[self._ids]
        # A lookup starts at the first key with the same leading bits, so it takes only a step or two.
        buckets = self._keys >> _TRAILING_BITS
        bucket_starts = np.searchsorted(
            buckets, np.arange(1 << 64 - _TRAILING_BITS, dtype=np.uint64)
        )
        self._directory = bucket_starts.astype(np.int32)
        self._longest_walk = int(np.unique(buckets, return_counts=True)[1].max()) - 1

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece ID for each hash, or ``NO_PIECE`` if there is no match."""
        positions = self._directory[(hashes >> _TRAILING_BITS).view(np.int64)].astype(
            np.int64
        )
        for _ in range(self._longest_walk):
            positions += self._keys.take(positions, mode="clip") < hashes
        is_match = self._keys.take(positions, mode="clip") == hashes
        return np.where(is_match, self._ids.take(positions, mode="clip"), NO_PIECE)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the ID of the piece formed by concatenating each pair, or ``NO_PIECE``."""
        merged_ids = self.probe(
            self._key_of[left] * self._shift_of[right] + self._key_of[right]
        )
        return np.where(
            (left == self.unknown_id) | (right == self.unknown_id), NO_PIECE, merged_ids
        )


class MergeOrder:
    """Determines which pieces can be adjacent in a BPE encoding.

    A sequence of pieces is the encoding of its text if and only if the same holds for every
    adjacent pair (Berglund and van der Merwe, 2023). A pair is valid if, while both pieces are
    built up from their characters, no merge across their boundary ever has the highest score.
    """

    def __init__(self, ids: Mapping[str, int], index: PieceIndex):
        self._index = index
        # Indexed by piece ID and merge step: the next merge's score, and the first and last symbols.
        shape = (len(index.scores), index.longest)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first, self._last = (
            np.full(shape, index.unknown_id, np.int32) for _ in range(2)
        )
        self.reachable = np.ones(len(index.scores), bool)
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)
        scores = {
            piece: float(index.scores[piece_id]) for piece, piece_id in ids.items()
        }
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step] = ids.get(symbols[0], index.unknown_id)
                self._last[piece_id, step] = ids.get(symbols[-1], index.unknown_id)
                merge_scores = [
                    scores.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                if max(merge_scores, default=-np.inf) == -np.inf:
                    break
                pos = merge_scores.index(max(merge_scores))
                self._next_score[piece_id, step] = merge_scores[pos]
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.reachable[piece_id] = len(symbols) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE keeps each pair separate, using a fixed-size cache of recent results."""
        pair_keys = left.astype(np.int64) * len(self.reachable) + right
        entries = self._verdicts[pair_keys % _PAIR_CACHE_SIZE]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = new_keys << 1 | self._replay(
                *np.divmod(new_keys, len(self.reachable))
            )
            self._verdicts[new_keys % _PAIR_CACHE_SIZE] = new_entries
            entries[misses] = new_entries[inverse]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay merges by descending score (leftmost on ties) and check none crosses the boundary."""
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(active):
            left_state = (left[active], left_step)
            right_state = (right[active], right_step)
            cross_ids = self._index.joined(
                self._last[left_state], self._first[right_state]
            )
            cross_score = np.where(
                cross_ids == NO_PIECE, -np.inf, self._index.scores[cross_ids]
            )
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            is_separate[active] = (cross_score <= left_score) | (
                cross_score < right_score
            )
            is_pending = is_separate[active] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = (left_step + (left_score >= right_score))[is_pending]
            right_step = (right_step + (left_score < right_score))[is_pending]
            active = active[is_pending]
        return is_separate


def segment(
    points: np.ndarray, bounds: np.ndarray, index: PieceIndex, merges: MergeOrder | None
) -> np.ndarray:
    """Segment concatenated words and return the piece ID ending at each character, or ``NO_PIECE``."""
    output_ids = np.empty(len(points), np.int32)
    starts = bounds[:-1]
    ends = bounds[1:]
    needs_split = (ends - starts > _LONG_WORD_LENGTH) & (merges is not None)
    _search(points, starts[~needs_split], ends[~needs_split], index, merges, output_ids)
    for word_slice in map(slice, starts[needs_split], ends[needs_split]):
        _segment_long_word(points[word_slice], index, merges, output_ids[word_slice])
    return output_ids


def _search(
    points: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    index: PieceIndex,
    merges: MergeOrder | None,
    output_ids: np.ndarray,
) -> None:
    """Segment the given words into ``output_ids``, batching words of equal length."""
    for length in np.unique(ends - starts):
        group_starts = starts[ends - starts == length]
        for offset in range(0, len(group_starts), _WORDS_AT_ONCE):
            positions = (
                group_starts[offset : offset + _WORDS_AT_ONCE]
                + np.arange(length)[:, None]
            )
            output_ids[positions] = _find_best_paths(points[positions], index, merges)


def _segment_long_word(
    word: np.ndarray, index: PieceIndex, merges: MergeOrder, output_ids: np.ndarray
) -> None:
    """Speculatively split a long word into chunks so that its search can be vectorized.

    A split is valid if BPE keeps the pieces on either side separate. Invalid splits are dropped.
    In a repetitive word that only moves the failure to the next split, so all later splits are
    periodically shifted back to realign with a piece boundary.
    """
    splits = np.arange(_TRIAL_LENGTH, len(word), _TRIAL_LENGTH)
    for realign in [False, False, False, True] * 3:
        _search(
            word,
            np.append(0, splits),
            np.append(splits, len(word)),
            index,
            merges,
            output_ids,
        )
        piece_ends = np.flatnonzero(output_ids != NO_PIECE)
        next_piece = np.searchsorted(piece_ends, splits)
        is_valid = merges.stay_apart(
            output_ids[splits - 1], output_ids[piece_ends[next_piece]]
        )
        if is_valid.all():
            return
        if realign:
            failed_idx = is_valid.argmin()
            splits[failed_idx:] -= (
                splits[failed_idx] - piece_ends[max(next_piece[failed_idx] - 5, 0)] - 1
            )
        splits = np.unique(splits[is_valid | realign])
    _search(word, np.array([0]), np.array([len(word)]), index, merges, output_ids)


def _find_best_paths(
    points: np.ndarray, index: PieceIndex, merges: MergeOrder | None
) -> np.ndarray:
    """Given one word per column, return the piece ID ending at each character, or ``NO_PIECE``."""
    length, num_words = points.shape
    word_idx = np.arange(num_words)
    # Row e holds the score and last piece of the best Viterbi path through the first e characters.
    path_scores = np.zeros((length + 1, num_words))
    last_piece = np.full((length + 1, num_words), index.unknown_id, np.int32)
    backpointers = np.zeros((length + 1, num_words), np.int32)
    hashes = np.zeros((length, num_words), np.uint64)
    for end in range(1, length + 1):
        starts = slice(max(0, end - index.longest), end)
        hashes[starts] = (hashes[starts] + points[end - 1] + 1) * HASH_BASE
        pieces = index.probe(hashes[starts])
        pieces[-1, pieces[-1] == NO_PIECE] = index.unknown_id
        is_valid = pieces != NO_PIECE
        if merges:
            prev_ids = last_piece[starts][is_valid]
            next_ids = pieces[is_valid]
            is_valid[is_valid] = merges.reachable[next_ids] & merges.stay_apart(
                prev_ids, next_ids
            )
        candidate_scores = np.where(
            is_valid, path_scores[starts] + index.scores[pieces], -np.inf
        )
        best = candidate_scores.argmax(axis=0)
        path_scores[end], last_piece[end] = (
            candidate_scores[best, word_idx],
            pieces[best, word_idx],
        )
        backpointers[end] = starts.start + best

    output_ids = np.full((length, num_words), NO_PIECE, np.int32)
    ends = np.full(num_words, length)
    while len(word_idx):
        output_ids[ends - 1, word_idx] = last_piece[ends, word_idx]
        ends = backpointers[ends, word_idx]
        word_idx = word_idx[ends > 0]
        ends = ends[ends > 0]
    return output_ids
