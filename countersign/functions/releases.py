"""Validate and parse release file names (``version-X.Y.Z/PREFIX-name``) and execution output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    replace,
    split,
    when,
)

from countersign.functions.labels import is_true
from countersign.functions.text import contains_ignoring_case, is_full_match, token

# Release naming convention. The patterns are unanchored, so 'v1.2.3x' and 'a1' also match.
SETUP_FOLDER = "version-0"
VERSION_PATTERN = r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})"
PREFIX_PATTERN = "[0-9]"

# The failure marker in a file's output, and the status messages recorded by a deployment.
ERROR_MARKER = "Msg"
ERROR_PREFIX = "ERROR:"
SUCCESS = "SUCCESS"


def version_token(folder: Column) -> Column:
    """Extract the token of a folder name that is expected to contain the version."""
    return token(folder, 2)


def file_prefix(file_name: Column) -> Column:
    """Extract the file name prefix that determines the file's order within a release."""
    return token(file_name, 1)


def is_setup_folder(folder: Column) -> Column:
    """Check for the setup folder, whose first file initializes a target's control state."""
    return lower(folder) == SETUP_FOLDER


def is_version(text: Column) -> Column:
    """Check whether the text contains a version number; false for null."""
    return is_true(text.rlike(VERSION_PATTERN))


def is_prefix(text: Column) -> Column:
    """Check whether the text is a valid file prefix; false for null."""
    return is_true(text.rlike(PREFIX_PATTERN))


def prefix_number(prefix: Column) -> Column:
    """Cast a prefix consisting solely of 1 to 18 digits to bigint; return null otherwise."""
    return when(is_full_match(prefix, "[0-9]{1,18}"), prefix.try_cast("bigint"))


def parse_version(version: Column) -> Column:
    """Parse a version into an array of three integers, so that 3.10.0 sorts after 3.9.5.

    Returns null if no version is found.
    """
    version_text = regexp_substr(version, lit(VERSION_PATTERN))
    return split(version_text, r"\.").cast("array<int>")


def format_version(version: Column) -> Column:
    """Format a parsed version as ``a.b.c`` without leading zeros."""
    return array_join(version.cast("array<string>"), ".")


def clean_output(lines: Column) -> Column:
    """Join output lines and remove apostrophes; return an empty string if there are no lines."""
    return replace(concat_ws(" ", lines), lit("'"), lit(""))


def has_failed(output: Column, marker: str = ERROR_MARKER) -> Column:
    """Check cleaned output for the error marker using a case-insensitive substring match."""
    return contains_ignoring_case(output, marker)


def outcome_message(output: Column, failed: Column) -> Column:
    """Build the status message that a deployment records for a file."""
    return when(failed, concat(lit(ERROR_PREFIX), output)).otherwise(SUCCESS)


def error_code(output: Column) -> Column:
    """Extract the digits after the first numbered error marker, or null if there is none."""
    digits = regexp_extract(lower(output), f"{ERROR_MARKER.lower()} ([0-9]+)", 1)
    return nullif(digits, lit(""))
