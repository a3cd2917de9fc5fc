"""Expressions for ``timestamp_ntz`` columns, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    day,
    expr,
    format_string,
    lit,
    minute,
    monthname,
    substring,
    trunc,
    when,
    year,
)

from countersign.functions.text import is_full_match

# Extraction time of the input tables, used as the default as-of time for jobs that need one.
SNAPSHOT_TIME = "2025-01-01 00:00:00"

_TIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
)
_DATE_WIDTH = len("yyyy-MM-dd")
_SECONDS_WIDTH = len("yyyy-MM-dd HH:mm:ss")
# The valid range starts at year 1 and excludes timestamps that would round up to year 10000.
_MIN_TIMESTAMP = "0001-01-01 00:00:00"
_TIMESTAMP_UPPER_BOUND = "9999-12-31 23:59:59.5"


def time_literal(moment: str | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(moment)).cast("timestamp_ntz")


def is_valid_time(text: Column) -> Column:
    """Check for a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with optional fractional seconds."""
    in_range = (text >= _MIN_TIMESTAMP) & (text < _TIMESTAMP_UPPER_BOUND)
    is_valid_date = substring(text, 1, _DATE_WIDTH).try_cast("date").isNotNull()
    return in_range & is_full_match(text, _TIME_PATTERN) & is_valid_date


def parse_time(text: Column) -> Column:
    """Parse text that passes ``is_valid_time``, rounding half up to whole seconds.

    Rounding uses only the first fractional digit, so any precision is accepted.
    """
    truncated = substring(text, 1, _SECONDS_WIDTH).try_cast("timestamp_ntz")
    rounds_up = substring(text, _SECONDS_WIDTH + 2, 1) >= "5"
    return when(rounds_up, truncated + expr("INTERVAL 1 SECOND")).otherwise(truncated)


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def days_between(start: Column, end: Column) -> Column:
    """Return fractional days from ``start`` to ``end``."""
    return hours_between(start, end) / 24


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return calendar days from ``start`` to ``end``, ignoring the time of day."""
    return datediff(end.cast("date"), start.cast("date"))


def month_start(moment: Column) -> Column:
    """Return the first day of the month."""
    return trunc(moment.cast("date"), "month")


def clock_text(moment: Column) -> Column:
    """A time as the control tables store it: ``Mar  5 2022  3:07PM``."""
    hour = F.hour(moment)
    formatted = format_string(
        "%s %2d %04d %2d:%02d%s",
        monthname(moment),
        day(moment),
        year(moment),
        (hour + 11) % 12 + 1,
        minute(moment),
        when(hour < 12, "AM").otherwise("PM"),
    )
    return when(moment.isNotNull(), formatted)
