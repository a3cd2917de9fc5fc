"""Convert conditions to flags and labels. Null conditions are treated as false."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, concat_ws, lit, when


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def yes_no(condition: Column) -> Column:
    """Return ``Y`` if the condition is true, otherwise ``N``."""
    return when(condition, "Y").otherwise("N")


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in input order."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*labels))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Join the labels of all true conditions with commas; return an empty string if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return concat_ws(",", *labels)
