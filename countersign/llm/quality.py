"""Quality scoring using a generalised additive model with pairwise interactions (Lou et al., 2013).

A text's log-odds are a sum of table lookups: one table per binned feature, and one per selected
feature pair. The tables are trained by cyclic boosting with depth-2 trees and a low learning rate,
so correlated features share their contribution and each table shows its feature's effect.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from countersign.llm.batches import apply_kernel, as_lists, logistic, sanitize_text
from countersign.llm.corpus import sample_labelled_docs
from countersign.llm.text_features import FEATURES, feature_matrix

_SINGLE_BINS, _PAIR_BINS = 64, 16
_SINGLE_CYCLES, _PAIR_CYCLES = 60, 30
_LEARNING_RATE = 0.05
_TREE_DEPTH = 2
# Added to a leaf's Hessian to limit the step size for small or already confident leaves.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class LogOddsTable:
    """A log-odds lookup table over one or two binned features; bin i ends at the feature's edge i."""

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    log_odds: np.ndarray

    @classmethod
    def blank(
        cls, matrix: np.ndarray, features: Sequence[str], num_bins: int
    ) -> LogOddsTable:
        edges = tuple(
            _bin_edges(matrix[:, FEATURES.index(name)], num_bins) for name in features
        )
        return cls(
            tuple(features),
            edges,
            np.zeros([len(axis_edges) + 1 for axis_edges in edges]),
        )

    def cells(self, matrix: np.ndarray) -> np.ndarray:
        """Return each feature row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, matrix[:, FEATURES.index(name)])
            for name, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.log_odds.shape)


@dataclass(frozen=True)
class QualityModel:
    """A text quality classifier made of baseline log-odds and additive lookup tables."""

    intercept: float
    tables: Sequence[LogOddsTable]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 30_000,
        num_pairs: int = 10,
    ) -> QualityModel:
        """Fit on a sample of at most ``max_rows`` labelled documents; see ``sample_labelled_docs``.

        Features, rather than texts, are collected to the driver. Without labels every score is
        0.5; with a single class, all scores are biased towards that class.
        """

        def extract_features(texts: pa.Array) -> pa.Array:
            return as_lists(
                feature_matrix(texts).ravel(), np.full(len(texts), len(FEATURES))
            )

        features = apply_kernel(
            sanitize_text("text"), "array<double>", lambda: extract_features
        )
        sample_df = sample_labelled_docs(docs, labels, max_rows)
        rows = sample_df.select("doc_id", "label", features.alias("features")).toArrow()
        rows = rows.sort_by("doc_id")
        matrix = (
            rows["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls.from_features(matrix, rows["label"].to_numpy(), num_pairs)

    @classmethod
    def from_features(
        cls, matrix: np.ndarray, labels: np.ndarray, num_pairs: int
    ) -> QualityModel:
        """Boost the main effects, then the pairs whose first tree best explains the residuals."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        main_effects = [
            LogOddsTable.blank(matrix, [name], _SINGLE_BINS) for name in FEATURES
        ]
        log_odds = _boost(
            main_effects,
            matrix,
            labels,
            np.full(len(labels), intercept),
            _SINGLE_CYCLES,
        )

        probs = logistic(log_odds)
        interactions = [
            LogOddsTable.blank(matrix, names, _PAIR_BINS)
            for names in combinations(FEATURES, 2)
        ]
        interactions.sort(
            key=lambda table: -_fit_tree(table, table.cells(matrix), labels, probs)[1]
        )
        _boost(interactions[:num_pairs], matrix, labels, log_odds, _PAIR_CYCLES)
        return cls(intercept, main_effects + interactions[:num_pairs])

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality.

        Null is treated as empty text, whose features are all 0. Long texts are processed in
        windows. Identical texts get identical scores, other columns are ignored regardless of
        their names, and empty input produces empty output.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.chances(feature_matrix(texts)))

        return apply_kernel(sanitize_text(text), "double", lambda: score_batch)

    def chances(self, matrix: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each feature row."""
        contributions = (
            table.log_odds.ravel()[table.cells(matrix)] for table in self.tables
        )
        return logistic(self.intercept + sum(contributions))


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values: most at quantiles, some in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_idx = np.flatnonzero(
        np.diff((np.cumsum(counts) - counts) * num_bins // len(values))
    )
    widest_gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    edge_idx = np.union1d(quantile_idx, widest_gap_idx)
    return (distinct[edge_idx] + distinct[edge_idx + 1]) / 2


def _boost(
    tables: Sequence[LogOddsTable],
    matrix: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_cycles: int,
) -> np.ndarray:
    """Update the tables in place by cyclic boosting and return each row's new log-odds."""
    table_cells = [(table, table.cells(matrix)) for table in tables]
    for table, cells in table_cells * num_cycles:
        step = _LEARNING_RATE * _fit_tree(table, cells, labels, logistic(log_odds))[0]
        table.log_odds[...] += step
        log_odds = log_odds + step.ravel()[cells]
    return log_odds


def _fit_tree(
    table: LogOddsTable, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit one tree and return the Newton step per table cell and the estimated loss reduction."""
    residual, hessian = (
        np.bincount(cells, weights, table.log_odds.size).reshape(table.log_odds.shape)
        for weights in (labels - probs, probs * (1 - probs))
    )
    step = _grow_tree(residual, hessian, _TREE_DEPTH)
    return step, float((step * residual).sum())


def _grow_tree(residual: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Recursively split the cells at the highest gain and return each cell's leaf value."""
    splits = [
        (*_find_best_split(residual.swapaxes(0, axis), hessian.swapaxes(0, axis)), axis)
        for axis, num_bins in enumerate(residual.shape)
        if depth and num_bins > 1
    ]
    if not splits:
        return np.full(
            residual.shape, residual.sum() / (hessian.sum() + _L2_REGULARIZATION)
        )
    _, split_bin, axis = max(splits)
    children = zip(
        np.split(residual, [split_bin], axis), np.split(hessian, [split_bin], axis)
    )
    return np.concatenate([_grow_tree(*child, depth - 1) for child in children], axis)


def _find_best_split(residual: np.ndarray, hessian: np.ndarray) -> tuple[float, int]:
    """Return the gain of the best split along the first axis, and the first bin after the split."""
    cum_resid, cum_hess = (
        hist.reshape(len(hist), -1).sum(axis=1).cumsum() for hist in (residual, hessian)
    )
    children = [
        (cum_resid, cum_hess),
        (cum_resid[-1] - cum_resid, cum_hess[-1] - cum_hess),
    ]
    gain = sum(
        resid_sum**2 / (hess_sum + _L2_REGULARIZATION)
        for resid_sum, hess_sum in children
    )
    best = int(gain[:-1].argmax())
    return gain[best], best + 1
