"""Language-agnostic document features for distinguishing prose from low-quality text."""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from itertools import chain, islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from countersign.llm.batches import SLICE_SIZE, iter_text_windows

_SENTENCE_ENDS = tuple(".!?。！？")
_SHORT_WORD, _SHORT_LINE = 3, 40
# Lexical diversity falls with text length, so it is measured over segments of this many words.
_STRETCH = 100
_WORDS_AT_ONCE = 100 * _STRETCH
_WORD_GAP = re.compile(r"\s")
_LINE_GAP = re.compile(r"[\n\r]")


class TextFeatures(NamedTuple):
    """Features of one text. Ratios are per character, word or line, and 0 if there are none."""

    log_words: float
    word_length: float
    letters: float
    capitals: float
    digits: float
    symbols: float
    short_words: float
    plain_words: float
    commonest_word: float
    varied_words: float
    doubled_words: float
    repeated_trigrams: float
    sentences_per_word: float
    words_per_line: float
    short_lines: float
    finished_lines: float
    repeated_lines: float


FEATURES = TextFeatures._fields


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of features per text."""
    return np.array([describe(text) for text in texts.to_pylist()]).reshape(
        -1, len(FEATURES)
    )


def describe(text: str) -> TextFeatures:
    """Compute features in windows, retaining only distinct words and a hash per word and line."""
    letters, capitals, digits = _count_characters(text)
    word_stats = _count_words(text)
    line_stats = _count_lines(text)
    non_space_chars = word_stats["characters"]
    per_word = 1 / max(word_stats["all"], 1)
    per_line = 1 / max(line_stats["all"], 1)
    return TextFeatures(
        log_words=math.log1p(word_stats["all"]),
        word_length=non_space_chars * per_word,
        letters=letters / max(non_space_chars, 1),
        capitals=capitals / max(letters, 1),
        digits=digits / max(non_space_chars, 1),
        symbols=(non_space_chars - letters - digits) / max(non_space_chars, 1),
        short_words=word_stats["short"] * per_word,
        plain_words=word_stats["plain"] * per_word,
        commonest_word=word_stats["commonest"] * per_word,
        varied_words=word_stats["varied"] * per_word,
        doubled_words=word_stats["doubled"] * per_word,
        repeated_trigrams=word_stats["repeated_trigrams"] * per_word,
        sentences_per_word=sum(map(text.count, _SENTENCE_ENDS)) * per_word,
        words_per_line=word_stats["all"] * per_line,
        short_lines=line_stats["short"] * per_line,
        finished_lines=line_stats["finished"] * per_line,
        repeated_lines=line_stats["repeated"] * per_line,
    )


def _count_characters(text: str) -> list[int]:
    """Count letters, uppercase letters and digits."""
    counts = [0, 0, 0]
    for start in range(0, len(text), SLICE_SIZE):
        chars = np.frombuffer(
            text[start : start + SLICE_SIZE].encode("utf-32-le"), "<U1"
        )
        for i, predicate in enumerate(
            (np.strings.isalpha, np.strings.isupper, np.strings.isdigit)
        ):
            counts[i] += np.count_nonzero(predicate(chars))
    return counts


def _count_words(text: str) -> Counter:
    word_iter = chain.from_iterable(
        window.lower().split() for window in iter_text_windows(text, _WORD_GAP)
    )
    counts = Counter()
    frequencies = Counter()
    trigram_hashes = array("q")
    last_two = []
    while words := list(islice(word_iter, _WORDS_AT_ONCE)):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        segments = (
            words[start : start + _STRETCH] for start in range(0, len(words), _STRETCH)
        )
        bigram_words = last_two[-1:] + words
        trigram_words = last_two + words
        counts["all"] += len(words)
        counts["characters"] += int(lengths.sum())
        counts["short"] += np.count_nonzero(lengths <= _SHORT_WORD)
        counts["plain"] += sum(map(str.isalpha, words))
        counts["varied"] += sum(len(set(segment)) for segment in segments)
        counts["doubled"] += sum(map(eq, bigram_words, bigram_words[1:]))
        trigram_hashes.fromlist(
            list(map(hash, zip(trigram_words, trigram_words[1:], trigram_words[2:])))
        )
        frequencies.update(words)
        last_two = trigram_words[-2:]
    counts["commonest"] = max(frequencies.values(), default=0)
    counts["repeated_trigrams"] = _count_duplicates(trigram_hashes)
    return counts


def _count_lines(text: str) -> Counter:
    counts, hashes = Counter(), array("q")
    for window in iter_text_windows(text, _LINE_GAP):
        lines = [line for line in map(str.strip, window.splitlines()) if line]
        counts["short"] += sum(len(line) < _SHORT_LINE for line in lines)
        counts["finished"] += sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        hashes.extend(map(hash, lines))
    counts["all"], counts["repeated"] = len(hashes), _count_duplicates(hashes)
    return counts


def _count_duplicates(hashes: array) -> int:
    sorted_hashes = np.sort(hashes)
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
