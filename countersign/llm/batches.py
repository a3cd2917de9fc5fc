"""Run NumPy kernels over a column in size-limited slices.

Within a slice, ragged data such as the characters of multiple texts is stored as one flat array,
plus an array with the length of each segment.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from countersign.llm.shipping import with_shipped_package

Kernel = Callable[[pa.Array], pa.Array]

# Small enough that a slice's arrays fit in the CPU cache and their memory is reused.
SLICE_SIZE = 1 << 16
# Odd multiplier for polynomial hashes modulo 2**64, derived from the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: map null to an empty string and invalid UTF-8 to U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_kernel(
    values: Column,
    result_type: str,
    make_kernel: Callable[[], Kernel],
    size: int = SLICE_SIZE,
) -> Column:
    """Apply a kernel to slices of a non-null string or list column, using one kernel per task."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for row_slice in iter_slices(get_row_sizes(batch), size):
                yield kernel(batch[row_slice])

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every expression
    # that uses its result.
    return arrow_udf(
        with_shipped_package(process_batches), result_type
    ).asNondeterministic()(values)


def get_row_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy().astype(np.int64)


def iter_slices(row_sizes: np.ndarray, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``size``; oversized rows get their own slice."""
    bounds, start = offsets(row_sizes), 0
    while start < len(row_sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_windows(text: str, separator: re.Pattern) -> Iterator[str]:
    """Split text at the first ``separator`` after every ``SLICE_SIZE`` characters.

    The separator at each split is discarded.
    """
    start = 0
    while match := separator.search(text, start + SLICE_SIZE):
        yield text[start : match.start()]
        start = match.end()
    yield text[start:]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def as_lists(items: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert a flat array to a list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), items)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the character count of each text."""
    joined = utf8_bytes(texts).tobytes().decode().encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), pc.utf8_length(texts).to_numpy().astype(
        np.int64
    )


def utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated UTF-8 bytes of all texts."""
    joined = pc.binary_join(
        as_lists(texts, np.array([len(texts)])), pa.scalar("", texts.type)
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def make_substring_hasher(
    chars: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a function that hashes substrings by start and end offset, each in constant time.

    The polynomial hash starts at 0 and applies ``h = (h + char) * HASH_BASE`` for each character.
    """
    inverse = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
    powers = np.cumprod(np.full(len(chars) + 1, HASH_BASE))
    prefix_sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(np.cumprod(np.full(len(chars), inverse)) * chars, out=prefix_sums[1:])
    return lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts]) * powers[ends]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
