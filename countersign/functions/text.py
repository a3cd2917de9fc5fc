"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    overlay,
    substring_index,
    when,
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``^...$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def token(text: Column, position: int, separator: str = "-") -> Column:
    """Return the delimited token at the 1-based ``position``, or null if there are fewer tokens."""
    prefix = substring_index(text, separator, position)
    if position == 1:
        return prefix
    has_token = substring_index(text, separator, position - 1) != text
    return when(has_token, substring_index(prefix, separator, -1))


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case and word boundaries."""
    return lower(text).contains(substring.lower())


def splice(text: Column, start: int, length: Column | int, replacement: str) -> Column:
    """Replace ``length`` characters at the 1-based ``start``; return null if out of bounds."""
    in_bounds = lit(start).between(1, F.length(text)) & (lit(length) >= 0)
    return when(in_bounds, overlay(text, lit(replacement), lit(start), lit(length)))


def formal_name(last_name: Column, first_name: Column) -> Column:
    """Join the last and first name with a space; return null if either is null."""
    return concat(last_name, lit(" "), first_name)


def resolve_display_name(
    display_name: Column, last_name: Column, first_name: Column
) -> Column:
    """Return the display name, even if empty, falling back to the formal name if it is null."""
    return coalesce(display_name, formal_name(last_name, first_name))
