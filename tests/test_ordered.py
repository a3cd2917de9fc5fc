"""Compare the ordered operators with plain Python, using a group that spans several partitions."""

import math
import random
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count_if, desc, lit, spark_partition_id

from countersign.operators import keys, ordered
from countersign.operators.intervals import count_open_intervals
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(7)
GROUPS = ["hot"] * 12 + [None] * 5 + ["a", "b", "z", ""]
ROWS = [
    (_rng.choice(GROUPS), i, _rng.choice([None, *range(-5, 40)])) for i in range(600)
]


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(ROWS, "key string, id int, value int").repartition(5)


def sorted_rows_by_group() -> dict:
    ordered_rows = sorted(ROWS, key=lambda row: (repr(row[0]), row[1]))
    return {
        key: list(rows) for key, rows in groupby(ordered_rows, key=lambda row: row[0])
    }


def test_window_aggregates_match_python_reference(frame):
    value = col("value")
    result = ordered.with_window_aggregates(
        frame,
        ["key"],
        ["id"],
        so_far=ordered.running_total(value),
        to_come=ordered.running_total(value, backwards=True),
        least=ordered.reverse_running_min(value),
        before=ordered.lag_value(value),
        after=ordered.lead_value(value),
    )
    expected = {}
    for rows in sorted_rows_by_group().values():
        values = [None, *(row[2] for row in rows), None]
        for index, row in enumerate(rows, start=1):
            prefix = [v for v in values[: index + 1] if v is not None]
            suffix = [v for v in values[index:] if v is not None]
            aggregates = sum(prefix), sum(suffix), min(suffix, default=None)
            expected[row] = (*aggregates, values[index - 1], values[index + 1])
    assert result.count() == len(ROWS)
    assert {row[:3]: row[3:] for row in rows_of(result)} == expected


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(8000).withColumn("key", lit("hot"))
    numbered = ordered.with_row_numbers(df, ["id"], "n", ["key"])
    row_counts = (
        numbered.groupBy(spark_partition_id()).agg(count_if(col("n") > 0)).collect()
    )
    assert max(count for _, count in row_counts) < 1500
    assert numbered.filter(col("n") != col("id") + 1).isEmpty()


@pytest.mark.parametrize("partitions", [1, 13])
def test_global_row_numbers_are_independent_of_partitioning(frame, partitions):
    numbered = ordered.with_row_numbers(
        frame.repartition(partitions), [desc("id")], "n"
    )
    assert rows_of(numbered, "n", "id") == [
        (n, len(ROWS) - n) for n in range(1, len(ROWS) + 1)
    ]


def test_tied_rows_get_unique_consecutive_row_numbers(frame):
    numbered = ordered.with_row_numbers(frame, ["key"], "n")
    assert rows_of(numbered, "n") == [(n,) for n in range(1, len(ROWS) + 1)]


def test_quantiles_are_exact(frame):
    probabilities = {
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    expected = {}
    for key, rows in sorted_rows_by_group().items():
        values = sorted(row[2] for row in rows if row[2] is not None)
        quantiles = [
            values[math.ceil(p * len(values)) - 1] for p in probabilities.values()
        ]
        expected[key] = (len(values), *quantiles)
    result = ordered.exact_quantiles(frame, ["key"], "value", **probabilities)
    assert {row[0]: row[1:] for row in rows_of(result)} == expected


def test_open_interval_counts_match_brute_force(spark):
    intervals = [(key, i % 37, end) for key, i, end in ROWS]
    df = spark.createDataFrame(
        [*intervals, ("a", None, 3)], "key string, start int, end int"
    )
    counts = rows_of(count_open_intervals(df, ["key"], "start", "end"))
    assert {(key, start) for key, start, _ in intervals} <= {row[:2] for row in counts}
    for key, event_time, count in counts:
        end_times = [
            end for k, start, end in intervals if k == key and start <= event_time
        ]
        assert count == sum(end is None or event_time < end for end in end_times)


def test_keys_follow_start_and_step(spark):
    keyed = keys.assign_keys(spark.range(3), "key", ["id"], start=10, step=-7)
    assert rows_of(keyed, "id", "key") == [(0, 10), (1, 3), (2, -4)]


def test_keys_are_limited_to_18_digits(spark):
    start = keys.SEQUENCE_LIMIT - 1
    assert (
        rows_of(keys.assign_keys(spark.range(2), "k", ["id"], start))[-1][0]
        == 10**18 - 1
    )
    with pytest.raises(keys.SequenceExhausted):
        keys.assign_keys(spark.range(3), "k", ["id"], start)
    with pytest.raises(keys.SequenceExhausted):
        keys.assign_keys(spark.range(3), "k", ["id"], -start, step=-1)


def test_identity_continues_across_appends_and_keeps_duplicates(spark):
    table = spark.createDataFrame([], "user_id int, name string, note string")
    for names in ("bba", "ca"):
        batch_df = spark.createDataFrame([(name,) for name in names], "name string")
        table = keys.append_with_identity(table, batch_df, "user_id", ["name"])
    assert rows_of(table) == [
        (key, name, None) for key, name in enumerate("abbac", start=1)
    ]
