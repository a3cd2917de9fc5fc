"""Inserts, updates and upserts as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, localtimestamp, when
from pyspark.sql.types import StructType

from countersign.functions.times import time_literal
from countersign.schemas import WIDE_ID_TYPE, ConstraintViolation

# Audit values for rows loaded by a release: the active flag and the creating system account.
STAMPED_FLAG = "Y"
SYSTEM_ACCOUNT = -4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``schema``, filling missing columns with nulls."""
    _require_known_columns(df.columns, schema.names)
    if missing := [name for name in schema.names if name not in df.columns]:
        df = df.withColumns(dict.fromkeys(missing, lit(None)))
    return df.to(schema.toNullable())


def append_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append rows by column name, filling missing columns with nulls and keeping duplicates."""
    return target.union(align_to_schema(source, target.schema))


def update(
    df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Update all rows, or those matching ``where``; a false or null condition skips the row.

    As in SQL, every expression is evaluated against the old values, and columns keep their types.
    """
    _require_known_columns(assignments, df.columns)
    condition = lit(True) if where is None else where
    return df.withColumns(
        {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }
    )


def is_changed_by(
    df: DataFrame, assignments: Mapping[str, Column], where: Column
) -> Column:
    """Return a predicate that is true for rows whose values an ``update`` would change."""
    _require_known_columns(assignments, df.columns)
    equality_checks = (
        value.cast(df.schema[name].dataType).eqNullSafe(col(name))
        for name, value in assignments.items()
    )
    return when(where, ~reduce(Column.__and__, equality_checks, lit(True))).otherwise(
        False
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows with matching keys and insert the rest. Raise on duplicate ``source`` keys."""
    if duplicate := source.groupBy(*keys).count().filter(col("count") > 1).first():
        raise ConstraintViolation(
            f"Refused an upsert with the repeated key {duplicate[:-1]}."
        )
    unmatched_df = target.join(source.select(*keys), list(keys), "anti").select(
        target.columns
    )
    return append_rows(unmatched_df, source)


def with_audit_columns(
    df: DataFrame,
    created_at: str | datetime | None = None,
    created_by: int = SYSTEM_ACCOUNT,
) -> DataFrame:
    """Add audit columns for new rows. ``created_at`` defaults to now and ``updated_by`` is null."""
    timestamp = localtimestamp() if created_at is None else time_literal(created_at)
    return df.withColumns(
        {
            "is_active": lit(STAMPED_FLAG),
            "audit_created_date_time": timestamp,
            "audit_created_by": lit(created_by).cast(WIDE_ID_TYPE),
            "updated_date_time": timestamp,
            "updated_by": lit(None).cast(WIDE_ID_TYPE),
        }
    )


def _require_known_columns(names: Iterable[str], columns: Sequence[str]) -> None:
    if unknown := [name for name in names if name not in columns]:
        raise ValueError(f"The table has no columns {unknown}; it has {list(columns)}.")
