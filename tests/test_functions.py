"""Unit tests for column expressions."""

import pytest
from pyspark.sql.functions import col, when

from countersign.functions import releases, text, times
from tests.support import at

VALUE = "value"


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases: dict, dtype: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"{VALUE} {dtype}")
        results = [row[0] for row in df.select(expression(col(VALUE))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_token_handles_empty_and_missing_tokens(check):
    check(
        lambda v: text.token(v, 1),
        {"a-b": "a", "ab": "ab", "-b": "", "": "", None: None},
    )
    check(
        lambda v: text.token(v, 2),
        {"a-b-c": "b", "a-": "", "a--c": "", "a": None, "": None},
    )
    check(lambda v: text.token(v, 3, "."), {"1.2.3": "3", "1.2": None, "1.2..4": ""})


def test_splice_returns_null_when_out_of_bounds(check):
    check(
        lambda v: text.splice(v, 1, 3, ""),
        {" | Ada": "Ada", "ab": "", "": None, None: None},
    )
    check(lambda v: text.splice(v, 3, 1, "XY"), {"abcd": "abXYd", "ab": None})
    check(lambda v: text.splice(v, 0, 1, "X"), {"abcd": None})
    check(lambda v: text.splice(v, 1, -1, "X"), {"abcd": None})


def test_full_match_rejects_trailing_newline(check):
    check(
        lambda v: text.is_full_match(v, "a|bc"), {"a": True, "a\n": False, "abc": False}
    )


def test_time_parsing_rounds_half_up_and_rejects_invalid_timestamps(check):
    check(
        lambda v: when(times.is_valid_time(v), times.parse_time(v)),
        {
            "2023-12-31 23:59:59.5": at("2024-01-01"),
            "2023-12-31 23:59:59.4999999999999": at("2023-12-31 23:59:59"),
            "2024-02-29 00:00:00": at("2024-02-29"),
            "2023-03-12 02:30:00": at("2023-03-12 02:30"),
            "9999-12-31 23:59:59.49": at("9999-12-31 23:59:59"),
            "9999-12-31 23:59:59.5": None,
            "2023-02-29 00:00:00": None,
            "2023-01-01 24:00:00": None,
            "2023-01-01": None,
            " 2023-01-01 00:00:00": None,
        },
    )


def test_clock_text_pads_with_spaces_and_ignores_time_zone(check):
    cases = {
        at("2022-03-05 15:07:59"): "Mar  5 2022  3:07PM",
        at("2022-12-25 00:00"): "Dec 25 2022 12:00AM",
        at("2022-12-25 12:30"): "Dec 25 2022 12:30PM",
        at("2023-03-12 02:30"): "Mar 12 2023  2:30AM",
        None: None,
    }
    check(times.clock_text, cases, "timestamp_ntz")


def test_seconds_between_ignores_dst_transitions(check):
    start = times.time_literal("2023-03-11 12:00:00")
    cases = {at("2023-03-12 12:00"): 86_400, at("2023-03-11 11:59:59"): -1}
    check(lambda v: times.seconds_between(start, v), cases, "timestamp_ntz")


def test_name_patterns_are_unanchored(check):
    check(
        releases.is_version,
        {"v1.2.3x": True, "1.2": False, "١.٢.٣": False, None: False},
    )
    check(releases.is_prefix, {"a1": True, "a": False, "": False, None: False})


def test_prefix_number_parses_only_unsigned_integers_up_to_18_digits(check):
    check(
        releases.prefix_number,
        {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "+1": None},
    )


def test_parse_version_extracts_leftmost_three_part_version(check):
    cases = {
        "v03.10.0rc": "3.10.0",
        "1234.5.6789": "234.5.678",
        "1.2.3.4": "1.2.3",
        "1.2": None,
    }
    check(lambda v: releases.format_version(releases.parse_version(v)), cases)


def test_outcome_message_is_built_from_cleaned_output(check):
    def build_message(lines):
        output = releases.clean_output(lines)
        return releases.outcome_message(output, releases.has_failed(output))

    # Synthetic release file output.
    cases = {
        ("Msg 1", None, "", "bad 'x'"): "ERROR:Msg 1  bad x",
        ("the team'sgrid",): "ERROR:the teamsgrid",
        ("2 rows",): "SUCCESS",
        (): "SUCCESS",
        None: "SUCCESS",
    }
    check(build_message, cases, "array<string>")
