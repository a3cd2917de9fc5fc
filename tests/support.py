"""Test helpers for writing small input tables and comparing results against DuckDB."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from countersign.schemas import INPUT_TABLES

_SCHEMAS = {schema.name: to_arrow_schema(schema.struct) for schema in INPUT_TABLES}

at = datetime.fromisoformat


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to each given table. Omitted columns are null; omitted tables get no rows."""
    for name, schema in _SCHEMAS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if rows := list(tables.pop(name, ())):
            assert {column for row in rows for column in row} <= set(schema.names)
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_dir / f"{uuid.uuid4()}.parquet",
            )
    assert not tables, f"Unknown tables {list(tables)}"
    return str(folder)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sorted(tuple(row) for row in selected_df.collect())


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def file_mtimes(folder: str) -> dict[Path, int]:
    """Map every file under a folder to its modification time, so tests can detect writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with each input table loaded under its name."""
    connection = duckdb.connect()
    for name, schema in _SCHEMAS.items():
        arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", schema=schema)
        connection.from_arrow(arrow_table).create(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the DuckDB query result and return the row count.

    Compares column names, types and the multiset of rows. Floats use a relative tolerance of 1e-9.
    """
    actual = df.toArrow()
    with create_duckdb_connection(data_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert _columns(actual) == _columns(expected)

    actual_rows = _tuples(actual)
    expected_rows = _tuples(expected)
    if any(pa.types.is_floating(field.type) for field in actual.schema):
        assert _sorted(actual_rows) == [
            tuple(map(_approx, row)) for row in _sorted(expected_rows)
        ]
    else:
        unexpected = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert not unexpected and not missing, (
            _sorted(unexpected)[:3],
            _sorted(missing)[:3],
        )
    return len(actual_rows)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _approx(value: object) -> object:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
