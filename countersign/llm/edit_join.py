"""Building blocks for an edit-distance self-join using segment partitioning (Li et al., 2011).

Each string has k + 1 disjoint segments, so k edits leave at least one unchanged. Moreover, some
unchanged segment i has at most i edits before it and k - i after, which bounds its shift relative
to the nearer end. Segment width depends on string length, and each width has its own index. A
string probes the indexes for lengths up to k below its own, using its substrings at the allowed
offsets. Widths are rounded so that these lengths usually share one index.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    expr,
    posexplode,
    size,
)

from countersign.llm.batches import (
    HASH_BASE,
    apply_kernel,
    as_lists,
    code_points,
    offsets,
    run_indices,
    concat_ranges,
    get_row_sizes,
    iter_slices,
    make_substring_hasher,
)
from countersign.operators.joins import prefilter

SKETCH_COLUMNS = "parity bigint, segments array<bigint>, shifted array<bigint>"

_WIDTH_BITS = 4
# An edit removes at most two character bigrams and adds at most two.
_FLIPS_PER_EDIT = 4
# A key indexed or probed by more strings than this is a hot key; its strings are compared in cells.
_STRINGS_PER_KEY = 32
# Large enough to vectorize each verification step over hundreds of pairs.
_VERIFY_SLICE_SIZE = 1 << 19


@dataclass(frozen=True)
class EditDistanceJoin:
    """Match strings within ``max_edits`` code point insertions, deletions and substitutions.

    Strings shorter than ``min_length`` never match, since even unrelated short strings are only
    a few edits apart.
    """

    max_edits: int = 2
    min_length: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < min(self.min_length, 32):
            raise ValueError("max_edits must lie from 0 to 31, and below min_length.")

    def sketch(self, strings: pa.Array) -> dict[str, pa.Array]:
        """Compute the ``SKETCH_COLUMNS`` of non-empty strings, for candidate generation.

        ``parity`` has one bit for each of 64 bigram hash buckets, set if the bucket's count is odd.
        A string's probe keys are its own ``segments`` and its ``shifted`` substrings.
        """
        points, lengths = code_points(strings)
        bounds = offsets(lengths)
        hash_substring = make_substring_hasher(points)
        max_edits = self.max_edits
        segment_keys, shifted_keys = [], []
        for length_diff in range(max_edits + 1):
            width = self._segment_width(lengths - length_diff)
            mask = lengths - length_diff >= self.min_length
            if length_diff:
                mask &= width != self._segment_width(lengths - length_diff + 1)
            for segment in range(max_edits + 1):
                remaining = max_edits - segment
                base_offset = (
                    segment * width
                    if segment <= remaining
                    else lengths - (remaining + 1) * width
                )
                index_id = (width * (max_edits + 1) + segment).astype(np.uint64)
                for shift in range(
                    -min(segment, remaining), min(segment, remaining) + 1
                ):
                    start = np.where(mask, bounds[:-1] + base_offset + shift, 0)
                    key = (
                        hash_substring(start, start + width * mask) * HASH_BASE
                        + index_id
                    ) * HASH_BASE
                    (shifted_keys if shift or length_diff else segment_keys).append(
                        (key, mask)
                    )

        bigram_bits = np.uint64(1) << (
            (points * HASH_BASE + np.roll(points, 1)) * HASH_BASE >> 58
        )
        bigram_bits[bounds[:-1]] = 0
        return {
            "parity": pa.array(
                np.bitwise_xor.reduceat(bigram_bits, bounds[:-1]).view(np.int64)
            ),
            "segments": _build_key_lists(segment_keys, len(strings)),
            "shifted": _build_key_lists(shifted_keys, len(strings)),
        }

    def crowded_keys(self, sketches: DataFrame) -> DataFrame:
        """Return each hot ``key``: a segment shared by too many strings to enumerate all pairs."""
        counts = (
            _explode_join_keys(sketches)
            .groupBy("key")
            .agg(count("*"), bool_or("is_segment"))
        )
        segment_counts = counts.toDF("key", "strings", "is_segment").filter(
            "is_segment"
        )
        return segment_counts.filter(col("strings") > _STRINGS_PER_KEY).select("key")

    def crowd_visits(self, sketches: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Assign each ``id`` to one bucket (``place``) per hot key that it indexes or probes."""
        probes = prefilter(_explode_join_keys(sketches), hot_keys, "key").join(
            hot_keys, "key", "semi"
        )
        return probes.selectExpr("key AS place", "id").distinct()

    def candidates(self, sketches: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Return candidate id pairs (``src`` < ``dst``) covering all matches outside ``hot_keys``.

        The parity filter runs inside the join, so sharing a segment is not enough to produce a
        row. The number of candidates per string is bounded.
        """
        probes = _explode_join_keys(sketches).join(hot_keys, "key", "anti")
        probe_side = probes.selectExpr("key", "id AS src", "parity AS src_parity")
        index_side = probes.filter("is_segment").selectExpr(
            "key", "id AS dst", "parity AS dst_parity"
        )
        hamming_distance = expr("bit_count(src_parity ^ dst_parity)")
        pairs = probe_side.join(index_side.hint("merge"), "key").filter("src != dst")
        candidate_pairs = pairs.filter(
            hamming_distance <= _FLIPS_PER_EDIT * self.max_edits
        )
        return candidate_pairs.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()

    def links(
        self, strings: pa.Array, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the pairs in ``pair_mask`` that match, within a hot-key bucket.

        The prefix and suffix common to all strings are stripped, and the rest is re-segmented.
        """
        lengths = pc.utf8_length(strings).to_numpy()
        parity = self.sketch(strings)["parity"].to_numpy().view(np.uint64)
        pair_mask = pair_mask & (np.abs(lengths[:, None] - lengths) <= self.max_edits)
        pair_mask &= (
            np.bitwise_count(parity[:, None] ^ parity)
            <= _FLIPS_PER_EDIT * self.max_edits
        )
        for _ in ("start", "end"):
            min_max = pc.min_max(strings).as_py().values()
            prefix_length = len(os.path.commonprefix(list(min_max)))
            strings = pc.utf8_reverse(pc.utf8_slice_codeunits(strings, prefix_length))
        left, right = np.nonzero(pair_mask & self._share_a_segment(strings))
        chunks = iter_slices(
            get_row_sizes(strings)[left] + get_row_sizes(strings)[right],
            _VERIFY_SLICE_SIZE,
        )
        distances = [
            self._banded(strings.take(left[chunk]), strings.take(right[chunk]))
            for chunk in chunks
        ]
        is_match = np.concatenate([np.zeros(0), *distances]) <= self.max_edits
        return left[is_match], right[is_match]

    def distance(self, left: Column | str, right: Column | str) -> Column:
        """Return the edit distance between two non-null strings, capped at ``max_edits`` + 1."""

        def compute_distances(pairs: pa.Array) -> pa.Array:
            strings = pairs.flatten()
            lefts, rights = strings[0::2], strings[1::2]
            chunks = iter_slices(
                get_row_sizes(lefts) + get_row_sizes(rights), _VERIFY_SLICE_SIZE
            )
            return pa.array(
                np.concatenate(
                    [self._banded(lefts[chunk], rights[chunk]) for chunk in chunks]
                )
            )

        return apply_kernel(array(left, right), "int", lambda: compute_distances)

    def _share_a_segment(self, strings: pa.Array) -> np.ndarray:
        """Return a mask of pairs passing the segment filter. Strings too short to split all pass."""
        min_length = self.max_edits + 1
        splittable = np.flatnonzero(pc.utf8_length(strings).to_numpy() >= min_length)
        pair_mask = np.ones((len(strings), len(strings)), bool)
        if len(splittable):
            sketch = replace(self, min_length=min_length).sketch(
                strings.take(splittable)
            )
            segments = sketch["segments"].flatten().to_numpy()
            keys, key_indices = np.unique(segments, return_inverse=True)
            postings = np.zeros((len(keys), len(splittable)), bool)
            postings[key_indices, run_indices(get_row_sizes(sketch["segments"]))] = True
            hits = np.zeros((len(splittable), len(splittable)), bool)
            for key_lists in (sketch["segments"], sketch["shifted"]):
                probes = key_lists.flatten().to_numpy()
                probe_rows = run_indices(get_row_sizes(key_lists))
                in_index = np.isin(probes, keys)
                np.logical_or.at(
                    hits,
                    probe_rows[in_index],
                    postings[np.searchsorted(keys, probes[in_index])],
                )
            pair_mask[np.ix_(splittable, splittable)] = hits | hits.T
        return pair_mask

    def _segment_width(self, lengths: np.ndarray) -> np.ndarray:
        """Return the largest width that fits, rounded down to ``_WIDTH_BITS`` significant bits."""
        max_width = np.maximum(lengths, 0) // (self.max_edits + 1)
        dropped_bits = np.maximum(np.frexp(max_width)[1] - _WIDTH_BITS, 0)
        return max_width >> dropped_bits << dropped_bits

    def _banded(self, lefts: pa.Array, rights: pa.Array) -> np.ndarray:
        """Compute capped edit distances with Hyyrö's banded bit-parallel algorithm (2003).

        One word per pair holds the 2k + 1 central diagonals. Each column is vectorized over all
        pairs, sorted longest first so that finished pairs can be sliced off. In the paper's
        notation, ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal
        deltas, and ``d0`` marks zero diagonal deltas.
        """
        max_edits = self.max_edits
        (left_chars, left_lengths), (right_chars, right_lengths) = code_points(
            lefts
        ), code_points(rights)
        pair_idx = run_indices(right_lengths)
        row_bounds = offsets(left_lengths)
        first_row = row_bounds[pair_idx]
        end_row = row_bounds[pair_idx + 1]
        diagonal = concat_ranges(row_bounds[:-1], right_lengths)
        left_chars = np.append(left_chars, 0)
        matches = np.zeros(len(right_chars), np.uint64)
        for bit in range(2 * max_edits + 1):
            row = diagonal + bit - max_edits
            eq = (
                (first_row <= row)
                & (row < end_row)
                & (left_chars.take(row, mode="clip") == right_chars)
            )
            matches |= eq.astype(np.uint64) << bit

        distance = np.abs(left_lengths - right_lengths)
        target_bit = np.clip(
            max_edits + left_lengths - right_lengths, 0, 2 * max_edits
        ).astype(np.uint64)
        starts, steps = _differing_columns(
            matches >> max_edits,
            matches >> target_bit[pair_idx],
            offsets(right_lengths),
        )
        order = np.argsort(-steps)
        order = order[distance[order] <= max_edits]
        starts = starts[order]
        steps = steps[order]
        target_bit = target_bit[order]
        band_mask = (1 << 2 * max_edits + 1) - 1
        upper_mask = (1 << max_edits) - 1
        vp, vn = (
            np.full(len(order), bits, np.uint64)
            for bits in (band_mask - upper_mask, upper_mask)
        )
        zero_cost_steps = np.zeros(len(order), np.uint64)
        for column, num_active in enumerate(
            np.searchsorted(-steps, -np.arange(steps.max(initial=0)))
        ):
            eq = matches[starts[:num_active] + column]
            vp = vp[:num_active]
            vn = vn[:num_active]
            d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
            hp, hn = vn | ~(d0 | vp), d0 & vp
            vp = hn | ~(d0 >> 1 | hp)
            vn = d0 >> 1 & hp
            zero_cost_steps[:num_active] += d0 >> target_bit[:num_active] & 1
        distance[order] += steps - zero_cost_steps.astype(np.int64)
        return np.minimum(distance, max_edits + 1).astype(np.int32)


def _explode_join_keys(sketches: DataFrame) -> DataFrame:
    keys = posexplode(concat("segments", "shifted")).alias("at", "key")
    is_segment = (col("at") < size("segments")).alias("is_segment")
    return sketches.select("*", keys).select("key", "id", "parity", is_segment)


def _differing_columns(
    prefix_matches: np.ndarray, suffix_matches: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each pair's column range between common prefix and suffix.

    The lowest input bits mark the columns that match with the strings aligned at the start or end.
    """
    mismatches = np.append(np.flatnonzero(prefix_matches & 1 == 0), bounds[-1])
    first = mismatches[np.searchsorted(mismatches, bounds[:-1])]
    mismatches = np.append(-1, np.flatnonzero(suffix_matches & 1 == 0))
    last = mismatches[np.searchsorted(mismatches, bounds[1:]) - 1]
    return first, np.maximum(last + 1 - first, 0)


def _build_key_lists(
    columns: list[tuple[np.ndarray, np.ndarray]], num_rows: int
) -> pa.Array:
    """Build one list per row from (key, mask) columns, keeping the keys whose mask is set."""
    keys = np.array([key for key, _ in columns], np.uint64).reshape(-1, num_rows).T
    mask = np.array([mask for _, mask in columns], bool).reshape(-1, num_rows).T
    return as_lists(keys[mask].view(np.int64), mask.sum(axis=1))
