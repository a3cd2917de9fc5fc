"""Exact top-k maximum inner product search (Teflioudi et al., 2015; Li et al., 2017).

Vectors are scanned by descending norm, in rounds that grow eightfold. A query's pruning threshold
is its k-th best score so far. By Cauchy-Schwarz, a query is complete once its norm times the next
vector's norm is below that threshold, so it is excluded from later rounds.

Each round compares blocks of queries with blocks of vectors. Both are rotated onto the singular
vectors of the data, so that the leading coordinates dominate the inner product. Their partial sum
plus the product of the residual norms is an upper bound on the score, and exact scores are computed
only for pairs whose bound reaches the threshold.

Bounds cannot separate identical vectors, so duplicates are handled before the search. Queries are
deduplicated, and identical vectors are limited to the few that could appear in a result after
tie-breaking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    forall,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.types import IntegralType

from countersign.llm.batches import get_row_sizes, iter_slices
from countersign.llm.shipping import with_shipped_package
from countersign.operators.joins import join_summary
from countersign.operators.ordered import with_row_numbers
from countersign.sources.scratch import materialize

_FIRST_WAVE = 4096
_ROUND_GROWTH_FACTOR = 8
_QUERIES_PER_KEY = 64
# Fraction of the sum of squared singular values captured by the leading coordinates.
_LEADING_ENERGY = 0.9
# Bounds are relaxed by this fraction of the product of the norms, well above any rounding error.
_TOLERANCE = 1e-9
_QUERY_TILE = 512
_FIRST_TILE = 64
_LARGEST_TILE = 2048
_PAIRS_AT_ONCE = 4096


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and a ``vector``; other columns are ignored. A query
    never matches its own id, and ties go to the smaller id. Integer vectors give exact 64-bit
    scores and raise ``ValueError`` if those could overflow. Rows with a null id or vector, or a
    null or non-finite component, are dropped. For duplicate ids, the greatest vector is used.
    Shorter vectors, including empty ones, are zero-padded. If either input is empty, so is the
    result.
    """
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries = materialize(_prepare_vectors(queries, numeric_type))
    min_id_and_count = F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    unique_queries = materialize(
        queries.groupBy("vector", "norm").agg(*min_id_and_count)
    )
    # Fetch one extra hit, since a query's self-match is filtered out later.
    candidates = _limit_duplicate_vectors(
        _prepare_vectors(vectors, numeric_type), k + 1
    )
    top_hits = _search_in_rounds(
        unique_queries.drop("copies"), candidates, k + 1, numeric_type, block_rows
    )
    sorted_hits = sort_array(collect_list(struct("rank", "vec_id", "score"))).alias(
        "hits"
    )
    hit_lists = top_hits.groupBy(col("query_id").alias("vec_id")).agg(sorted_hits)

    # Join results back to duplicate queries, salting in proportion to their count to avoid skew.
    salt_ranges = unique_queries.selectExpr(
        "vector", f"copies DIV {_QUERIES_PER_KEY} AS last_salt", "vec_id"
    )
    salts = explode(sequence(lit(0), col("last_salt"))).alias("salt")
    salted_hits = salt_ranges.join(hit_lists, "vec_id").select("vec_id", salts, "hits")
    keyed_queries = join_summary(
        queries.selectExpr("vec_id query_id", "vector"), salt_ranges, ["vector"]
    )
    salted_queries = keyed_queries.selectExpr(
        "query_id", "vec_id", "pmod(hash(query_id), last_salt + 1) AS salt"
    )
    non_self_hits = F.slice(
        F.filter("hits", lambda hit: hit["vec_id"] != col("query_id")), 1, k
    )
    hits = salted_queries.join(salted_hits, ["vec_id", "salt"]).select(
        "query_id", posexplode(non_self_hits)
    )
    return hits.selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")


def _search_in_rounds(
    queries: DataFrame, vectors: DataFrame, k: int, numeric_type: str, block_rows: int
) -> DataFrame:
    """Return the top ``k`` vectors for each query, without excluding self-matches."""
    ordered = with_row_numbers(vectors, [desc("norm"), "vec_id"], "place")
    ordered = ordered.withColumn("wave", _round_index(col("place")))
    max_aggs = [
        F.max("norm").alias("longest"),
        F.max(size("vector")).alias("dimensions"),
    ]
    rounds = sorted(
        ordered.groupBy("wave").agg(count("*").alias("rows"), *max_aggs).collect()
    )
    query_stats = queries.agg(*max_aggs).fillna(0).first()
    if (
        numeric_type == "bigint"
        and rounds
        and query_stats.longest * rounds[0].longest >= 2.0**63
    ):
        raise ValueError(
            "These vectors are too long for 64-bit scores; pass them as doubles."
        )

    hit_schema = f"query_id bigint, vec_id bigint, score {numeric_type}"
    top_hits = _top_k_hits(queries.sparkSession.createDataFrame([], hit_schema), k)
    dimensions = max(
        1, query_stats.dimensions, *(round_stats.dimensions for round_stats in rounds)
    )
    search = _BlockSearch.fit(ordered, dimensions, k)
    for round_stats in rounds:
        thresholds = top_hits.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        norm_bound = col("norm") * round_stats.longest * (1 + _TOLERANCE)
        threshold = coalesce(col("floor").cast("double"), lit(-math.inf))
        active_queries = queries.join(thresholds, "vec_id", "left").withColumn(
            "floor", threshold
        )
        active_queries = materialize(active_queries.filter(norm_bound >= col("floor")))
        num_query_blocks = math.ceil(active_queries.count() / block_rows)
        if not num_query_blocks:
            break
        num_vector_blocks = math.ceil(round_stats.rows / block_rows)
        round_vectors = ordered.filter(col("wave") == round_stats.wave)
        left = _cells(
            active_queries,
            _block_id(num_query_blocks),
            _explode_block_ids(num_vector_blocks),
        )
        right = _cells(
            round_vectors,
            _explode_block_ids(num_query_blocks),
            _block_id(num_vector_blocks),
        )
        hits = left.cogroup(right).applyInArrow(
            with_shipped_package(lambda a, b: search(a, b)), hit_schema
        )
        top_hits = materialize(_top_k_hits(hits.unionByName(top_hits.drop("rank")), k))
    return top_hits


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    rows = df.select(
        col("vec_id").cast("bigint"), col("vector").cast(f"array<{numeric_type}>")
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    deduplicated = (
        rows.dropna()
        .filter(is_finite)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return deduplicated.withColumn("norm", sqrt(squared_norm))


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids per distinct vector; the others can never rank in the top ``k``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, avoiding hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return vectors.withColumn("copy", row_number).filter(col("copy") <= k).drop("copy")


def _round_index(norm_rank: Column) -> Column:
    return greatest(
        lit(0), ceil(log(float(_ROUND_GROWTH_FACTOR), norm_rank / _FIRST_WAVE))
    )


def _block_id(num_blocks: int) -> Column:
    return pmod(F.hash("vec_id"), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _cells(rows: DataFrame, query_block: Column, vector_block: Column) -> GroupedData:
    with_blocks = rows.select(
        "*", query_block.alias("query_block"), vector_block.alias("vector_block")
    )
    return with_blocks.groupBy("query_block", "vector_block")


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", F.row_number().over(score_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dimensions), components.dtype)
    matrix[np.arange(dimensions) < get_row_sizes(vectors)[:, None]] = components
    return matrix


@dataclass(frozen=True)
class _BlockSearch:
    """Pruned top-k search of one query block against one vector block."""

    rotation: np.ndarray
    leading: int
    k: int

    @classmethod
    def fit(cls, vectors: DataFrame, dimensions: int, k: int) -> _BlockSearch:
        """Fit the rotation from the SVD of the Gram matrix, aggregated over all rows."""

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((dimensions, dimensions))
            for batch in batches:
                for chunk in iter_slices(np.full(len(batch), dimensions)):
                    matrix = _to_matrix(batch["vector"][chunk], dimensions).astype(
                        float
                    )
                    gram += matrix.T @ matrix
            yield pa.record_batch({"cell": np.arange(gram.size), "part": gram.ravel()})

        partials = vectors.select("vector").mapInArrow(
            with_shipped_package(compute_partial_gram), "cell bigint, part double"
        )
        sums = partials.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
        gram = np.zeros(dimensions**2)
        gram[sums["cell"].to_numpy()] = sums["total"].to_numpy()
        rotation, energy, _ = np.linalg.svd(gram.reshape(dimensions, dimensions))
        num_leading = (
            np.searchsorted(np.cumsum(energy), _LEADING_ENERGY * energy.sum()) + 1
        )
        return cls(rotation, int(num_leading), k)

    def __call__(self, queries: pa.Table, block: pa.Table) -> pa.Table:
        vectors = self._prepared(block.sort_by("place"))
        results = []
        for start in range(0, max(len(queries), 1), _QUERY_TILE):
            query_tile = queries.slice(start, _QUERY_TILE)
            results.append(
                self._scan(
                    self._prepared(query_tile),
                    query_tile["floor"].to_numpy().copy(),
                    vectors,
                )
            )
        return pa.concat_tables(results)

    def _prepared(self, rows: pa.Table) -> _Vectors:
        exact = _to_matrix(rows["vector"].combine_chunks(), len(self.rotation))
        leading, residual = np.hsplit(exact @ self.rotation, [self.leading])
        bounding = np.column_stack([leading, np.linalg.norm(residual, axis=1)])
        return _Vectors(
            rows["vec_id"].to_numpy(), rows["norm"].to_numpy(), exact, bounding
        )

    def _scan(
        self, queries: _Vectors, thresholds: np.ndarray, vectors: _Vectors
    ) -> pa.Table:
        """Scan vectors in growing tiles, so that thresholds rise before many pairs are tested."""
        query_idx = vector_idx = np.zeros(0, np.int64)
        top_scores = np.zeros(0, vectors.exact.dtype)
        start, tile_size = 0, _FIRST_TILE
        while start < len(vectors.ids):
            norm_bounds = queries.norms * vectors.norms[start]
            relaxed_thresholds = thresholds - _TOLERANCE * norm_bounds
            active = np.flatnonzero(norm_bounds >= relaxed_thresholds)
            if not len(active):
                break
            upper_bounds = (
                queries.bounding[active] @ vectors.bounding[start : start + tile_size].T
            )
            rows, columns = np.nonzero(upper_bounds >= relaxed_thresholds[active, None])
            rows, columns = active[rows], columns + start
            scores = queries.products(rows, vectors, columns)
            is_hit = scores >= thresholds[rows]
            query_idx = np.append(query_idx, rows[is_hit])
            vector_idx = np.append(vector_idx, columns[is_hit])
            top_scores = np.append(top_scores, scores[is_hit])

            order = np.lexsort((vectors.ids[vector_idx], -top_scores, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            kth = order[rank == self.k - 1]
            top_k = order[rank < self.k]
            thresholds[query_idx[kth]] = top_scores[kth]
            query_idx = query_idx[top_k]
            vector_idx = vector_idx[top_k]
            top_scores = top_scores[top_k]
            start = start + tile_size
            tile_size = min(2 * tile_size, _LARGEST_TILE)
        return pa.table(
            {
                "query_id": queries.ids[query_idx],
                "vec_id": vectors.ids[vector_idx],
                "score": top_scores,
            }
        )


@dataclass(frozen=True)
class _Vectors:
    """A vector batch. ``bounding`` holds the leading rotated coordinates, then the residual norm."""

    ids: np.ndarray
    norms: np.ndarray
    exact: np.ndarray
    bounding: np.ndarray

    def products(
        self, rows: np.ndarray, other: _Vectors, other_rows: np.ndarray
    ) -> np.ndarray:
        scores = np.zeros(len(rows), self.exact.dtype)
        for start in range(0, len(rows), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            scores[chunk] = np.vecdot(
                self.exact[rows[chunk]], other.exact[other_rows[chunk]]
            )
        return scores
