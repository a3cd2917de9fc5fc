"""Tests for exact top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from countersign.llm import inner_product, jobs
from countersign.llm.inner_product import top_inner_products
from tests.llm.corpora import collect_multiset, run_reference_sql, with_clashing_columns
from tests.support import rows_of


def table(spark, matrix: np.ndarray, element_type: str = "bigint"):
    schema = f"vec_id bigint, vector array<{element_type}>"
    return spark.createDataFrame(enumerate(matrix.tolist()), schema)


def reference_search(matrix: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(matrix), query_stride):
        scores = matrix @ matrix[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("nearest_embeddings", sample_dir, "embeddings")
    assert collect_multiset(jobs.nearest_embeddings(spark, sample_dir)) == expected


def test_handles_ties_and_hot_vector_across_waves_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "_FIRST_WAVE", 16)
    matrix = np.random.default_rng(0).integers(-2, 3, (900, 6))
    matrix[1::3], matrix[::100] = matrix[1], 0
    vectors = table(spark, matrix)
    actual = top_inner_products(
        vectors.filter("vec_id % 4 = 0"), vectors, k=20, block_rows=150
    )
    assert rows_of(actual) == reference_search(matrix, 4, 20)


def test_prunes_duplicate_vectors_without_losing_results(spark, monkeypatch):
    original_cells = inner_product._cells
    row_counts = []

    def cells_spy(df, *args):
        row_counts.append(df.count())
        return original_cells(df, *args)

    monkeypatch.setattr(inner_product, "_cells", cells_spy)
    matrix = np.tile([[3, 1], [0, 0], [-1, 2]], (200, 1))
    vectors = table(spark, matrix)
    assert rows_of(top_inner_products(vectors, vectors, k=4)) == reference_search(
        matrix, 1, 4
    )
    assert row_counts == [3, 3 * 5]


def test_skips_low_norm_vectors_once_all_queries_finish(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "_FIRST_WAVE", 100)
    original_cells, calls = inner_product._cells, []
    monkeypatch.setattr(
        inner_product, "_cells", lambda *args: calls.append(1) or original_cells(*args)
    )
    matrix = np.random.default_rng(1).integers(-8, 9, (500, 4)) / 4
    matrix[:100] *= 64
    vectors = table(spark, matrix, "float")
    actual = top_inner_products(vectors.filter("vec_id % 10 = 0"), vectors, k=3)
    assert rows_of(actual) == reference_search(matrix, 10, 3) and len(calls) == 2


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [-1.0, 0.0, 5.0]),
    ]
    rows += [
        (None, [9.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    vectors = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id int, vector array<double>")
    )
    actual = top_inner_products(vectors.filter("vec_id IN (1, 5, 7)"), vectors, k=20)
    assert rows_of(actual) == [(1, 1, 2, 3.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)]


def test_large_integer_products_are_exact_or_rejected(spark):
    matrix = np.array([[2**30, 1], [2**30, 0], [2**30, 1]])
    vectors = table(spark, matrix)
    assert rows_of(top_inner_products(vectors, vectors, k=1)) == reference_search(
        matrix, 1, 1
    )
    with pytest.raises(ValueError, match="too long"):
        top_inner_products(table(spark, matrix << 4), table(spark, matrix << 4), k=1)


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors = table(spark, np.ones((3, 2), int))
    assert top_inner_products(vectors.limit(0), vectors, k=2).collect() == []
    assert top_inner_products(vectors, vectors.limit(0), k=2).collect() == []
