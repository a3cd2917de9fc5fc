"""Unit tests for the change, lookup, join and constraint operators."""

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StringType

from countersign.operators import aggregates, changes, constraints
from countersign.operators.lookups import (
    LookupRoute,
    lookup,
    lookup_by_routes,
    resolved,
)
from countersign.schemas import WIDE_ID_TYPE, Field, TableSchema
from tests.support import at, rows_of

PEOPLE = TableSchema(
    "people",
    key=("id",),
    fields=(
        Field("id", WIDE_ID_TYPE, required=True),
        Field("name", StringType(), required=True, max_length=2),
        Field("age", IntegerType()),
    ),
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "a int, b int")


def test_update_skips_rows_with_null_condition(pairs):
    swap = {"a": col("b"), "b": col("a")}
    updated = changes.update(
        pairs((1, 2), (5, 4), (None, 7)), swap, col("a") < col("b")
    )
    assert rows_of(updated) == [(None, 7), (2, 1), (5, 4)]


def test_update_and_append_reject_unknown_columns(pairs):
    with pytest.raises(ValueError, match="'c'"):
        changes.update(pairs(), {"c": lit(1)})
    with pytest.raises(ValueError, match="'c'"):
        changes.append_rows(pairs(), pairs().toDF("a", "c"))


def test_append_matches_columns_by_name_and_keeps_duplicates(pairs):
    appended = changes.append_rows(pairs((1, 2)), pairs((8, 9), (8, 9)).select("b"))
    assert rows_of(appended) == [(None, 9), (None, 9), (1, 2)]


def test_upsert_is_idempotent(pairs):
    updates = pairs((2, None), (3, 30))
    upserted = changes.upsert(pairs((1, 10), (2, 20)), updates, ["a"])
    assert rows_of(upserted) == [(1, 10), (2, None), (3, 30)]
    assert rows_of(changes.upsert(upserted, updates, ["a"])) == rows_of(upserted)


def test_audit_columns_use_system_account(spark):
    result = changes.with_audit_columns(spark.range(1), "2024-05-06 07:08:09")
    loaded_at = at("2024-05-06 07:08:09")
    assert rows_of(result) == [(0, "Y", loaded_at, -4, loaded_at, None)]


def test_counts_are_zero_for_unmatched_and_null_keys(pairs):
    keys_df = pairs((1, 0), (2, 0), (None, 0)).select("a")
    counts = aggregates.count_by_key(
        keys_df, pairs((1, 1), (1, 1), (None, 1)), ["a"], "n"
    )
    assert rows_of(counts) == [(None, 0), (1, 2), (2, 0)]


def test_lookup_miss_does_not_fall_through_to_later_route(pairs):
    routes = [
        LookupRoute("b", pairs((1, 100)), "a", {"found": "b"}, when=col("a") < 3),
        LookupRoute(
            "b", pairs((1, 200), (2, 201), (5, 205), (None, 202)), "a", {"found": "b"}
        ),
    ]
    matched = lookup_by_routes(
        pairs((1, 1), (2, 2), (3, 1), (4, 2), (5, None)), routes, "match", "a"
    )
    result = matched.select("a", resolved("match", "found"))
    assert rows_of(result) == [(1, 100), (2, None), (3, 200), (4, 201), (5, None)]


def test_duplicate_lookup_key_fails_only_when_matched(pairs):
    route = LookupRoute("b", pairs((1, 10), (2, 20), (2, 21)), "a", {"found": "b"})
    assert rows_of(lookup(pairs((7, 1)), route, "a")) == [(7, 1, 10)]
    with pytest.raises(Exception, match="several rows with a 2"):
        lookup(pairs((7, 2)), route, "a").collect()


def test_raw_rows_are_either_accepted_or_rejected(spark):
    rows = [
        ("007", "𝒵𝒵", None),
        ("9" * 24, "", "-5"),
        ("9" * 25, "ab", "2147483648"),
        ("1.0", "abc", "1"),
        ("1", None, ""),
    ]
    raw_df = spark.createDataFrame(rows, "id string, name string, age string")
    assert rows_of(constraints.accepted(raw_df, PEOPLE)) == [
        (7, "𝒵𝒵", None),
        (10**24 - 1, "", -5),
    ]
    reasons = rows_of(constraints.find_rejected_rows(raw_df, PEOPLE), "invalid_columns")
    assert reasons == [("id,age",), ("id,name",), ("name,age",)]


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([(2, None, 1)], "no value for name"),
        ([(2, "a", 1), (2, "b", 1)], 'repeated key {"id":2}'),
        ([(1, "a", 1)], 'repeated key {"id":1}'),
    ],
)
def test_enforce_constraints_rejects_missing_values_and_duplicate_keys(
    spark, rows, problem
):
    schema = "id int, name string, age int"
    existing_df = spark.createDataFrame([(1, "x", None)], schema)
    with pytest.raises(constraints.ConstraintViolation, match=problem):
        constraints.enforce_constraints(
            spark.createDataFrame(rows, schema), PEOPLE, existing_df
        )
