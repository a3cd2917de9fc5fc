"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent n-grams, with ties broken by code point order. N-grams are
sequences of one to three characters taken from lowercased, space-padded words. A text is assigned
the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from countersign.llm.batches import (
    Kernel,
    apply_kernel,
    sanitize_text,
    get_row_sizes,
    iter_slices,
)
from countersign.llm.shipping import with_shipped_package

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# An n-gram is packed into one integer: three code points, first in the high bits, zero-padded.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_WINDOW = 1 << 17
_TRAINING_SLICE_SIZE = 1 << 23


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams per language, most frequent first, and the number of n-grams to compare per text."""

    ngrams: Mapping[str, Sequence[str]]
    text_profile_size: int = 300

    @classmethod
    def fit(cls, docs: DataFrame, profile_size: int = 1000) -> LanguageProfiles:
        """Fit profiles on the full ``text`` of every row with a ``lang``, including duplicates.

        Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew.
        """
        labelled = docs.select("lang", sanitize_text("text").alias("text")).dropna(
            subset=["lang"]
        )
        counts = labelled.mapInArrow(
            with_shipped_package(_count_by_language),
            "lang string, ngram bigint, count bigint",
        )
        totals = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
        by_frequency = Window.partitionBy("lang").orderBy(desc("count"), "ngram")
        ranked = totals.withColumn("rank", row_number().over(by_frequency))
        top_ngrams = ranked.filter(col("rank") <= profile_size).orderBy("rank", "lang")
        ngrams = {}
        for row in top_ngrams.limit(MAX_LANGUAGES * profile_size + 1).collect():
            ngrams.setdefault(row.lang, []).append(_unpack_ngram(row.ngram))
        if len(ngrams) > MAX_LANGUAGES:
            raise ValueError(
                f"The lang column holds more than {MAX_LANGUAGES} languages."
            )
        return cls(ngrams)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest ``lang`` and its ``score`` (1 - distance / max distance).

        Texts are never truncated. Ties go to the language that sorts first. Returns ``und`` and 0
        if the text is null or has no letters, or if there are no profiles.
        """
        return apply_kernel(
            sanitize_text(text), "lang string, score double", self._kernel
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.05) -> DataFrame:
        """Filter to rows whose text matches a language profile, preserving all columns.

        Drops texts that have no letters or use a script that no profile covers. If there are no
        profiles to compare against, every text containing a letter is kept.
        """
        if not self.ngrams:
            return docs.filter(col("text").rlike(r"\p{L}"))
        return docs.filter(self.identify("text")["score"] > min_score)

    def _kernel(self) -> Kernel:
        languages = sorted(self.ngrams)
        profiles = [
            [_pack_ngram(ngram) for ngram in self.ngrams[lang]] for lang in languages
        ]
        penalty = max([self.text_profile_size, *map(len, profiles)])
        vocabulary = np.array(sorted({np.iinfo(np.int64).max}.union(*profiles)))
        # The last row is a sentinel for unknown n-grams. Missing ranks incur the full penalty.
        ranks = np.full((len(vocabulary), len(languages)), 2 * penalty, np.int32)
        for column, profile in enumerate(profiles):
            ranks[np.searchsorted(vocabulary, profile), column] = np.arange(
                len(profile)
            )

        def classify(text: str) -> dict:
            ngrams, counts = _count_ngrams(text)
            if not len(ngrams) or not languages:
                return {"lang": UNDETERMINED, "score": 0.0}
            top = ngrams[np.argsort(-counts, kind="stable")[: self.text_profile_size]]
            rows = np.searchsorted(vocabulary, top)
            rows[vocabulary[rows] != top] = -1
            out_of_place = np.abs(ranks[rows] - np.arange(len(top))[:, None])
            distances = np.minimum(out_of_place, penalty).sum(axis=0)
            best = distances.argmin()
            return {
                "lang": languages[best],
                "score": 1 - distances[best] / (len(top) * penalty),
            }

        return lambda texts: pa.array([classify(text) for text in texts.to_pylist()])


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in iter_slices(get_row_sizes(batch["text"]), _TRAINING_SLICE_SIZE):
            languages, texts = batch[part].columns
            for language in languages.unique():
                lang_texts = texts.filter(pc.equal(languages, language))
                ngrams, counts = _count_ngrams(" ".join(lang_texts.to_pylist()))
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": labels, "ngram": ngrams, "count": counts}
                )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and their counts, processing one window at a time."""
    padded = f" {text.lower()} "
    ngrams, counts = _count_window(padded[: _WINDOW + 2])
    for start in range(_WINDOW, len(padded) - 2, _WINDOW):
        window_ngrams, window_counts = _count_window(
            padded[start : start + _WINDOW + 2]
        )
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, window_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, window_counts])).astype(
            np.int64
        )
    return ngrams, counts


def _count_window(window: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams around each letter. The first and last characters are context only."""
    codes = np.frombuffer(window.encode("utf-32-le"), "<u4")
    codes = np.where(np.strings.isalpha(codes.view("<U1")), codes, _SPACE).astype(
        np.int64
    )
    indices = np.flatnonzero(codes[1:-1] != _SPACE)
    before = codes[indices]
    letter = codes[indices + 1]
    after = codes[indices + 2]
    unigrams = letter << 2 * _CODE_POINT_BITS
    left_bigrams = before << 2 * _CODE_POINT_BITS | letter << _CODE_POINT_BITS
    ngrams = [
        unigrams,
        unigrams | after << _CODE_POINT_BITS,
        left_bigrams[before == _SPACE],
        left_bigrams | after,
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _pack_ngram(ngram: str) -> int:
    return sum(ord(char) << (2 - i) * _CODE_POINT_BITS for i, char in enumerate(ngram))


def _unpack_ngram(ngram: int) -> str:
    codes = [
        (ngram >> i * _CODE_POINT_BITS) % (1 << _CODE_POINT_BITS) for i in (2, 1, 0)
    ]
    return "".join(chr(code) for code in codes if code)
