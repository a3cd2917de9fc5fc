"""Query-based key, not-null and type validation, since Parquet enforces none of these."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    length,
    lit,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from countersign.functions.labels import (
    matching_labels,
    is_true,
    concat_matching_labels,
)
from countersign.functions.text import is_full_match
from countersign.functions.times import is_valid_time, parse_time
from countersign.operators.changes import union_all
from countersign.schemas import ConstraintViolation, Field, TableSchema


@dataclass(frozen=True)
class Violations:
    """Violation counts and the names of the ``broken`` constraints; falsy if there are none."""

    null_rows: int = 0
    long_rows: int = 0
    repeated_keys: int = 0
    broken: tuple[str, ...] = ()

    @classmethod
    def counted(
        cls, schema: TableSchema, counts: Mapping[str, int | None]
    ) -> Violations:
        """Build from ``violation_counts`` results and an optional ``repeated_keys`` count."""
        metrics = {name: count for name, count in counts.items() if count}
        violated = [rule for rule in row_constraints(schema) if metrics.pop(rule, 0)]
        if "repeated_keys" in metrics:
            violated.append(key_constraint_name(schema))
        return cls(**metrics, broken=tuple(violated))

    def __bool__(self) -> bool:
        return bool(self.broken)

    def refuse(self, table: str) -> None:
        """Raise ``WriteRejectedError`` if any constraint is violated."""
        if self:
            raise WriteRejectedError(table, self)


class WriteRejectedError(ConstraintViolation):
    """Raised when a write is rejected because of constraint ``violations``."""

    def __init__(self, table: str, violations: Violations):
        super().__init__(f"Refused to change {table}: {violations}.")
        self.violations = violations


def row_constraints(schema: TableSchema) -> dict[str, Column]:
    """Map each row-level constraint name to a predicate that is true for violating rows."""
    return _null_checks(schema) | _length_checks(schema)


def key_constraint_name(schema: TableSchema) -> str:
    """Return the name of the unique key constraint."""
    return f"{', '.join(schema.key)} is the key"


def violation_counts(schema: TableSchema, condition: Column) -> list[Column]:
    """Build aggregates counting violating rows that match ``condition``, per rule and rule type."""
    by_metric = {"null_rows": _null_checks(schema), "long_rows": _length_checks(schema)}
    totals = {
        metric: _any(rules.values()) for metric, rules in by_metric.items() if rules
    }
    checks = by_metric["null_rows"] | by_metric["long_rows"] | totals
    return [count_if(condition & check).alias(name) for name, check in checks.items()]


def count_violations(df: DataFrame, schema: TableSchema) -> Violations:
    """Count a table's row-level violations and duplicate keys in one job."""
    counts = violation_counts(schema, lit(True))
    count_dfs = [df.agg(*counts)] if counts else []
    if schema.key:
        count_dfs.append(
            find_duplicate_keys(df, schema.key).agg(F.count("*").alias("repeated_keys"))
        )
    metrics = (
        [row.asDict().items() for row in union_all(count_dfs).collect()]
        if count_dfs
        else []
    )
    return Violations.counted(
        schema, {name: n for items in metrics for name, n in items if n}
    )


def exceeds_max_length(schema: TableSchema) -> Column:
    """Check whether any string column exceeds its maximum length; never null."""
    return _any(_length_checks(schema).values())


def find_duplicate_keys(
    stored_df: DataFrame, keys: Sequence[str], incoming_df: DataFrame | None = None
) -> DataFrame:
    """Return duplicate keys in the combined inputs, with ``stored_rows`` and ``incoming_rows``."""
    key_dfs = [stored_df.select(*keys, lit(True).alias("is_stored"))]
    if incoming_df is not None:
        key_dfs.append(incoming_df.select(*keys, lit(False).alias("is_stored")))
    return (
        union_all(key_dfs)
        .groupBy(*keys)
        .agg(
            count_if(col("is_stored")).alias("stored_rows"),
            count_if(~col("is_stored")).alias("incoming_rows"),
        )
        .filter(col("stored_rows") + col("incoming_rows") > 1)
    )


def find_null_violations(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return rows missing a required value, with ``missing_columns`` and ``missing_count``."""
    null_checks = {
        field.name: col(field.name).isNull()
        for field in schema.fields
        if field.required
    }
    incomplete_df = df.filter(_any(null_checks.values()))
    return incomplete_df.withColumns(
        {
            "missing_columns": concat_matching_labels(null_checks),
            "missing_count": size(matching_labels(null_checks)),
        }
    )


def is_valid(schema: TableSchema) -> Column:
    """Check whether a raw row has all required values and every string is valid for its type."""
    return ~_any(_column_checks(schema).values())


def invalid_columns(schema: TableSchema) -> Column:
    """Return the comma-separated names of a raw row's invalid columns."""
    return concat_matching_labels(_column_checks(schema))


def cast_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Cast string columns to their schema types without trimming or truncating.

    Invalid values become null, and ``violations`` lists the affected columns, comma-separated.
    """
    cast_failures = {field.name: _fails_cast(field) for field in schema.fields}
    values = {
        field.name: when(~cast_failures[field.name], _value(field))
        for field in schema.fields
    }
    return df.withColumns(
        {**values, "violations": concat_matching_labels(cast_failures)}
    )


def accepted(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the valid raw rows, cast to the schema's types."""
    return df.filter(is_valid(schema)).withColumns(
        {f.name: _value(f) for f in schema.fields}
    )


def find_rejected_rows(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the invalid raw rows with their original values and ``invalid_columns``."""
    annotated_df = df.withColumn("invalid_columns", invalid_columns(schema))
    return annotated_df.filter(col("invalid_columns") != "")


def enforce_constraints(
    df: DataFrame, schema: TableSchema, stored_df: DataFrame | None = None
) -> DataFrame:
    """Return ``df`` if it can be appended to ``stored_df``, else raise ``ConstraintViolation``."""
    violation_dfs = [
        find_null_violations(df, schema).select(
            _format_violation("no value for", "missing_columns")
        )
    ]
    if schema.key:
        duplicates_df = find_duplicate_keys(df, schema.key, stored_df)
        violation_dfs.append(
            duplicates_df.select(
                _format_violation("repeated key", to_json(struct(*schema.key)))
            )
        )
    count, example = (
        union_all(violation_dfs).agg(F.count("*"), F.min("problem")).first()
    )
    if count:
        raise ConstraintViolation(
            f"Refused to load {schema.name}: {example} (1 of {count})."
        )
    return df


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def _null_checks(schema: TableSchema) -> dict[str, Column]:
    return {
        f"{f.name} is required": col(f.name).isNull()
        for f in schema.fields
        if f.required
    }


def _length_checks(schema: TableSchema) -> dict[str, Column]:
    return {
        f"{f.name} has at most {f.max_length} characters": is_true(
            length(f.name) > f.max_length
        )
        for f in schema.fields
        if f.max_length is not None
    }


def _fails_cast(field: Field) -> Column:
    """Check whether a string value is invalid for the field's type; never null."""
    raw_col = col(field.name)
    match field.dtype:
        case StringType():
            is_castable = (
                lit(True)
                if field.max_length is None
                else length(raw_col) <= field.max_length
            )
        case TimestampNTZType():
            is_castable = is_valid_time(raw_col)
        case DecimalType(precision=digits, scale=0):
            is_castable = is_full_match(raw_col, f"-?[0-9]{{1,{digits}}}")
        case IntegerType() | LongType():
            is_castable = is_full_match(raw_col, "-?[0-9]+") & _value(field).isNotNull()
        case other:
            raise TypeError(
                f"There is no rule for reading {field.name} as {other.simpleString()}."
            )
    return raw_col.isNotNull() & ~is_castable


def _value(field: Field) -> Column:
    raw_col = col(field.name)
    return (
        parse_time(raw_col)
        if field.dtype == TimestampNTZType()
        else raw_col.try_cast(field.dtype)
    )


def _column_checks(schema: TableSchema) -> dict[str, Column]:
    return {
        f.name: col(f.name).isNull() | _fails_cast(f) if f.required else _fails_cast(f)
        for f in schema.fields
    }


def _format_violation(prefix: str, detail: Column | str) -> Column:
    return concat_ws(" ", lit(prefix), detail).alias("problem")
