"""Toxicity classification using a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a short vector of latent factors. A text's log-odds are the sum of its
term weights plus the inner product of the factors of every pair of its terms. An insult and a group
name can therefore be harmless separately but toxic together, which a linear model cannot express.

Terms are lowercased words and their stems, hashed to 32 bits. Repeated occurrences add extra terms
on a logarithmic scale, which distinguishes heavy use of a term from a single mention.

The model is sparse: a term's parameters are zero unless it is significant alone or in a pair, and
the number of selected terms is not capped. Pairs are tested across all terms of the texts that an
initial model gets wrong, which finds terms that are not predictive on their own.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from countersign.llm.batches import (
    apply_kernel,
    as_lists,
    code_points,
    logistic,
    offsets,
    run_indices,
    concat_ranges,
    sanitize_text,
    get_row_sizes,
    iter_slices,
    make_substring_hasher,
)
from countersign.llm.corpus import sample_labelled_docs
from countersign.sources.scratch import materialize, materialized

# Long texts are processed in passages that end on word boundaries.
_PASSAGE_PATTERN = re.compile(r".{1,32768}\w*", re.DOTALL)
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# A term adds another feature each time its frequency grows by this factor: at 2, 3, 5, 9, 15...
_TERM_FREQUENCY_GROWTH = 1.7
# A term is significant if its G-test has a p-value below 0.001.
_TERM_SIGNIFICANCE_THRESHOLD = 10.83
# A pair is significant if the errors on its texts are biased by this many standard deviations.
_PAIR_SIGNIFICANCE_THRESHOLD = 6
_PAIR_BLOCK_SIZE = 1024
# The most frequent terms skip the significance test, so the model can learn from very few labels.
_COMMON_TERMS = 128
_MAX_HASH = 1 << 32

_STEPS, _BATCH_ROWS = 1000, 256
_WEIGHT_RATE, _FACTOR_RATE = 0.1, 0.01
# L2 penalties. The factor penalty shrinks at the same rate as sampling noise, so the factors stay
# at zero unless some pairs explain more than chance would.
_WEIGHT_PENALTY, _FACTOR_PENALTY = 1.0, 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine: sorted term hashes, each with a weight and a row of factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 30_000,
        max_interaction_rows: int = 2_000,
        rank: int = 8,
    ) -> ToxicityModel:
        """Train on at most ``max_rows`` labelled documents; see ``sample_labelled_docs``.

        Term interactions are tested on up to about ``max_interaction_rows`` of them. With no labels
        every score is 0.5; with a single class, all scores are biased towards that class.
        """
        terms_col = apply_kernel(
            sanitize_text("text"), "array<int>", lambda: _hash_terms
        ).alias("terms")
        texts = sample_labelled_docs(docs, labels, max_rows)
        with materialized(
            texts.select("doc_id", "label", terms_col), docs.sparkSession
        ) as sample:
            model = cls._trained(sample, _select_significant_terms(sample), rank)
            interaction_terms = _select_interaction_terms(
                model._hard_cases(sample, max_interaction_rows)
            )
            terms = np.union1d(model.terms, interaction_terms)
            return (
                cls._trained(sample, terms, rank)
                if len(terms) > len(model.terms)
                else model
            )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic, using all of its words.

        Null and empty texts are scored from the bias alone. The score depends only on the text, so
        any table can be scored and identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return self._chances(_hash_terms(texts))

        return apply_kernel(sanitize_text(text), "double", lambda: score_batch)

    @classmethod
    def _trained(cls, sample: DataFrame, terms: np.ndarray, rank: int) -> ToxicityModel:
        """Train locally, collecting each document as one bit per term regardless of its length."""

        def encode_bitmaps(term_lists: pa.Array) -> pa.Array:
            has_term = np.zeros((len(term_lists), len(terms)), bool)
            has_term[_lookup_terms(term_lists, terms)] = True
            return pa.array(
                [row.tobytes() for row in np.packbits(has_term, axis=1)], pa.binary()
            )

        bitmap = apply_kernel(col("terms"), "binary", lambda: encode_bitmaps).alias(
            "bitmap"
        )
        rows = sample.select("doc_id", "label", bitmap).toArrow().sort_by("doc_id")
        bitmaps = np.frombuffer(b"".join(rows["bitmap"].to_pylist()), np.uint8)
        bitmaps = bitmaps.reshape(len(rows), math.ceil(len(terms) / 8))
        return cls(terms, *_train(bitmaps, len(terms), rows["label"].to_numpy(), rank))

    def _hard_cases(self, sample: DataFrame, max_rows: int) -> pa.Table:
        """Sample rows in proportion to their prediction error (Fithian and Hastie, 2014).

        If the model is correctly specified, both labels are equally likely in the sampled rows,
        regardless of their terms.
        """
        probability = apply_kernel(col("terms"), "double", lambda: self._chances)
        errors = materialize(
            sample.select("doc_id", F.abs(col("label") - probability).alias("error"))
        )
        rate = min(2.0, max_rows / (errors.agg(F.sum("error")).first()[0] or 1))
        uniform_hash = pmod(xxhash64("doc_id", lit(1)), lit(_MAX_HASH)) / _MAX_HASH
        selected = errors.filter(uniform_hash < rate * col("error"))
        return sample.join(broadcast(selected), "doc_id").toArrow()

    def _chances(self, term_lists: pa.Array) -> pa.Array:
        text_idx, term_idx = _lookup_terms(term_lists, self.terms)
        linear_weights = self.weights - (self.factors**2).sum(axis=1) / 2
        log_odds = self.bias + np.bincount(
            text_idx, linear_weights[term_idx], len(term_lists)
        )
        for factor in self.factors.T:
            log_odds += (
                np.bincount(text_idx, factor[term_idx], len(term_lists)) ** 2 / 2
            )
        return pa.array(logistic(log_odds))


def _hash_terms(texts: pa.Array) -> pa.Array:
    """Return each text's term hashes. A repeated term also emits hash + 1, hash + 2 and so on."""
    passage_lists = pa.array(
        map(_PASSAGE_PATTERN.findall, texts.to_pylist()), pa.list_(pa.string())
    )
    passages, text_idx = passage_lists.flatten(), run_indices(
        get_row_sizes(passage_lists)
    )
    key_chunks = [
        _hash_passage_terms(passages[chunk], text_idx[chunk])
        for chunk in iter_slices(get_row_sizes(passages))
    ]
    keys = np.sort(np.concatenate([np.zeros(0, np.int64), *key_chunks]))
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    log_tf = 1 + (
        np.log(np.diff(run_starts, append=len(keys))) / math.log(_TERM_FREQUENCY_GROWTH)
    ).astype(int)
    text_idx, hashes = np.divmod(keys[run_starts], _MAX_HASH)
    counts = np.bincount(text_idx, log_tf, len(texts)).astype(np.int64)
    return as_lists(concat_ranges(hashes, log_tf).astype(np.int32), counts)


def _hash_passage_terms(passages: pa.Array, text_idx: np.ndarray) -> np.ndarray:
    """Pack each word and stem into an int64: text index in the high bits, hash in the low bits."""
    points, lengths = code_points(
        pc.utf8_lower(pc.binary_join_element_wise(passages, "", " "))
    )
    in_word = np.strings.isalnum(points.view("<U1"))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    text_idx = (
        text_idx[np.searchsorted(offsets(lengths), starts, "right") - 1].astype(
            np.uint64
        )
        << 32
    )
    hash_substrings = make_substring_hasher(points)
    keys = [text_idx | hash_substrings(starts, ends) >> 32]
    for length in _STEM_LENGTHS:
        is_longer = ends - starts > length
        text_idx = text_idx[is_longer]
        starts = starts[is_longer]
        ends = ends[is_longer]
        keys.append(text_idx | hash_substrings(starts, starts + length) >> 32)
    return np.concatenate(keys).view(np.int64)


def _lookup_terms(
    term_lists: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and term indices of the hashes found in ``terms``."""
    hashes = term_lists.flatten().to_numpy()
    term_idx = np.searchsorted(terms, hashes)
    is_known = np.append(terms.astype(np.int64), _MAX_HASH)[term_idx] == hashes
    return run_indices(get_row_sizes(term_lists))[is_known], term_idx[is_known]


def _select_interaction_terms(hard_cases: pa.Table) -> np.ndarray:
    """Return the terms that belong to a significant pair.

    Pairs are tested block by block, skipping terms too rare to reach the threshold.
    """
    term_lists = hard_cases["terms"].combine_chunks()
    signs = 2 * hard_cases["label"].to_numpy() - 1
    hashes = term_lists.flatten().to_numpy()
    term_signs = np.repeat(signs, get_row_sizes(term_lists))
    by_label = (
        np.unique(hashes[term_signs == label], return_counts=True) for label in (-1, 1)
    )
    terms = np.union1d(
        *(
            label_terms[counts >= _PAIR_SIGNIFICANCE_THRESHOLD**2]
            for label_terms, counts in by_label
        )
    )
    has_term = np.zeros((len(term_lists), len(terms)), np.float32)
    has_term[_lookup_terms(term_lists, terms)] = 1
    is_significant = np.zeros(len(terms), bool)
    for start in range(0, len(terms), _PAIR_BLOCK_SIZE):
        block = has_term[:, start : start + _PAIR_BLOCK_SIZE].T
        remaining = has_term[:, start:]
        signed_counts = (block * signs.astype(np.float32)) @ remaining
        passed = signed_counts**2 >= _PAIR_SIGNIFICANCE_THRESHOLD**2 * np.maximum(
            block @ remaining, 1
        )
        is_significant[start : start + _PAIR_BLOCK_SIZE] |= passed.any(axis=1)
        is_significant[start:] |= passed.any(axis=0)
    return terms[is_significant]


def _select_significant_terms(sample: DataFrame) -> np.ndarray:
    num_rows, num_toxic = sample.select(count("*"), count_if(col("label") == 1)).first()
    occurrences = sample.select("label", explode("terms").alias("term"))
    counts = occurrences.groupBy("term").agg(
        count("*").alias("rows"), F.sum("label").alias("toxic")
    )
    doc_freq = col("rows")
    toxic_freq = col("toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(num_toxic - toxic_freq, num_rows - doc_freq)
        - _log_likelihood(lit(num_toxic), lit(num_rows))
    )
    scored = materialize(counts.filter(doc_freq > 1).withColumn("gain", g_statistic))
    most_frequent = scored.orderBy(desc("rows"), "term").limit(_COMMON_TERMS)
    selected = scored.filter(col("gain") >= _TERM_SIGNIFICANCE_THRESHOLD).union(
        most_frequent
    )
    return np.unique(selected.select("term").toArrow()["term"].to_numpy())


def _log_likelihood(positives: Column, total: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``positives`` in ``total`` at the observed rate."""
    pos_term, neg_term, total_term = (
        n * log(greatest(n, lit(1))) for n in (positives, total - positives, total)
    )
    return pos_term + neg_term - total_term


def _train(
    bitmaps: np.ndarray, num_terms: int, labels: np.ndarray, rank: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the bias, weights and factors by minimizing logistic loss with Adam on seeded batches.

    Each weight is scaled by its term's log-odds ratio (Wang and Manning, 2012), so that a few
    strongly predictive terms are not outweighed by many weak ones.
    """
    num_rows = len(labels)
    prior = (labels.sum() + 1) / (num_rows + 2)

    def unpack_features(row_idx: np.ndarray) -> np.ndarray:
        return np.unpackbits(bitmaps[row_idx], axis=1, count=num_terms)

    def count_docs_per_term(row_idx: np.ndarray) -> np.ndarray:
        chunks = np.array_split(row_idx, len(row_idx) // _BATCH_ROWS + 1)
        return sum(
            unpack_features(chunk).sum(axis=0, dtype=np.int64) for chunk in chunks
        )

    toxic_freq, clean_freq = (
        count_docs_per_term(np.flatnonzero(labels == label)) for label in (1, 0)
    )
    odds_with = (toxic_freq + prior) / (clean_freq + 1 - prior)
    odds_without = (labels.sum() - toxic_freq + prior) / (
        num_rows - labels.sum() - clean_freq + 1 - prior
    )
    scales = np.abs(np.log(odds_with / odds_without))

    rng = np.random.default_rng(0)
    bias = _Adam(np.log([prior / (1 - prior)]), _WEIGHT_RATE)
    weights = _Adam(np.zeros(num_terms), _WEIGHT_RATE)
    factors = _Adam(rng.normal(0, 0.01, (num_terms, rank)), _FACTOR_RATE)
    for lr_scale in np.linspace(1, 0, _STEPS if num_rows else 0):
        batch = rng.integers(num_rows, size=_BATCH_ROWS)
        features = unpack_features(batch).astype(float)
        factor_sums = features @ factors.value
        linear_weights = weights.value * scales - (factors.value**2).sum(axis=1) / 2
        probabilities = logistic(
            bias.value + features @ linear_weights + (factor_sums**2).sum(axis=1) / 2
        )
        errors = (probabilities - labels[batch]) / _BATCH_ROWS
        weight_grad = errors @ features
        factor_grad = (
            features.T @ (factor_sums * errors[:, None])
            - factors.value * weight_grad[:, None]
        )
        bias.step(errors.sum(), lr_scale)
        weights.step(
            weight_grad * scales + weights.value * _WEIGHT_PENALTY / num_rows, lr_scale
        )
        factors.step(
            factor_grad + factors.value * _FACTOR_PENALTY / num_rows**0.5, lr_scale
        )
    return bias.value.item(), weights.value * scales, factors.value


class _Adam:
    """Adam optimizer state: parameters and moving averages of the gradient and its square."""

    def __init__(self, value: np.ndarray, learning_rate: float):
        self.value, self._rate = value, learning_rate
        self._mean = np.zeros_like(value)
        self._square = np.zeros_like(value)

    def step(self, gradient: np.ndarray, lr_scale: float) -> None:
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        self.value -= (
            self._rate * lr_scale * self._mean / (np.sqrt(self._square) + 1e-7)
        )
