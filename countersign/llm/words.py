"""Vectorized word splitting over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countersign.llm.batches import offsets, get_row_sizes, utf8_bytes

_WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Words as a flat array of ``ids`` into ``vocabulary``, with word counts per text and piece."""

    ids: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray
    per_piece: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, delimiters: str = "") -> Words:
        """Lowercase A-Z and split on ASCII whitespace. ``delimiters`` end both words and pieces."""
        data = utf8_bytes(pc.ascii_lower(texts))
        text_bounds = offsets(get_row_sizes(texts))
        in_word = ~_byte_mask(data, _WHITE_SPACE + delimiters.encode("ascii"))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        word_bounds = offsets(
            np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        )
        buffers = pa.py_buffer(word_bounds.astype(np.int32)), pa.py_buffer(
            data[in_word]
        )
        words = pa.StringArray.from_buffers(len(starts), *buffers).dictionary_encode()

        split_points = (
            np.flatnonzero(_byte_mask(data, delimiters.encode("ascii")))
            if delimiters
            else text_bounds[:0]
        )
        piece_bounds = np.sort(np.concatenate([text_bounds, split_points]))
        return cls(
            words.indices.to_numpy(),
            words.dictionary,
            np.diff(np.searchsorted(starts, text_bounds)),
            np.diff(np.searchsorted(starts, piece_bounds)),
        )


def iter_word_windows(
    texts: pa.Array, size: int, overlap_words: int, delimiters: str = ""
) -> Iterator[tuple[pa.Array, pa.Array | None]]:
    """Split a single text on word boundaries into overlapping windows of about ``size`` bytes.

    Yields ``(window, overlap)``, where the overlap is the window's last ``overlap_words`` words,
    which also start the next window. The final overlap is None. A batch of several texts, or one
    short text, is yielded as a single window.
    """
    if len(texts) != 1 or get_row_sizes(texts)[0] <= size:
        yield texts, None
        return
    separators = re.escape(_WHITE_SPACE + delimiters.encode("ascii"))
    overlap_pattern = re.compile(
        b"[^%b]*((?:[%b]+[^%b]+){%d})"
        % (separators, separators, separators, overlap_words)
    )
    text, start = memoryview(texts[0].as_buffer()), 0

    def slice_text(begin: int, end: int) -> pa.Array:
        return pa.array([bytes(text[begin:end])], texts.type)

    while start + size < len(text) and (
        overlap := overlap_pattern.match(text, start + size)
    ):
        yield slice_text(start, overlap.end()), slice_text(*overlap.span(1))
        start = overlap.start(1)
    yield slice_text(start, len(text)), None


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    table = bytes(value in byte_values for value in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)
