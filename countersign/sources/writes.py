"""A stored table's write folders, and helpers to merge them into a DataFrame or a SQL query."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from countersign.operators import changes
from countersign.sources.definitions import TableDefinition
from countersign.sources.folders import escape_glob, read_text, write_text
from countersign.sources.layouts import PARTITION_COLUMN, Clustered

# Write kinds: full snapshot, append, upsert by key, and partition overwrite.
FULL = "full"
APPEND = "append"
UPSERT = "upsert"
PARTS = "parts"
SUCCESS_MARKER = "_SUCCESS"
# Metadata column on upsert rows: the upsert's sequence number and whether the row is a tombstone.
CHANGE_COLUMN = "_change"

_METADATA_FILE = "_table.json"
_DEFAULT_LABEL = "rows"


class TableWrite:
    """A single write to a table, stored in the folder ``<number>.<kind>.<label>``."""

    def __init__(self, spark: SparkSession, path: str):
        number, self.kind, self.label = path.rsplit("/", 1)[1].split(".", 2)
        self.spark = spark
        self.path = path
        self.number = int(number)

    @property
    def definition(self) -> TableDefinition:
        """The table definition as of this write."""
        return TableDefinition.from_json(self._description["definition"])

    @cached_property
    def schema(self) -> StructType:
        """The schema of the written data, including internal columns."""
        return StructType.fromJson(self._description["schema"])

    @property
    def struct(self) -> StructType:
        """The table schema, excluding internal columns."""
        return StructType(
            [
                field
                for field in self.schema
                if field.name not in (CHANGE_COLUMN, PARTITION_COLUMN)
            ]
        )

    @property
    def keys(self) -> list[str]:
        """The key columns on which an upsert matches existing rows."""
        return self.schema[CHANGE_COLUMN].metadata["keys"]

    @property
    def is_keyed_by_bucket(self) -> bool:
        """Whether the upsert key is exactly the bucketing column and is non-nullable."""
        layout = self.definition.layout
        rules = self.definition.constraints
        if (
            not isinstance(layout, Clustered)
            or self.keys != [layout.column]
            or not rules
        ):
            return False
        return any(
            field.required and field.name == layout.column for field in rules.fields
        )

    @property
    def parts(self) -> list[int]:
        """The partitions that this write replaces."""
        return self._description["parts"]

    def describe(
        self, schema: StructType, definition: TableDefinition, partitions: Sequence[int]
    ) -> None:
        """Set the write's metadata in memory, so that its files can be read before the commit."""
        self._description = _build_metadata(schema, definition, partitions)

    def commit(self) -> None:
        """Write the metadata file, then the success marker that commits the write."""
        write_text(
            self.spark, f"{self.path}/{_METADATA_FILE}", json.dumps(self._description)
        )
        write_text(self.spark, f"{self.path}/{SUCCESS_MARKER}", "")

    @cached_property
    def _description(self) -> dict:
        if metadata_json := read_text(self.spark, f"{self.path}/{_METADATA_FILE}"):
            return json.loads(metadata_json)
        return _build_metadata(
            self.spark.read.parquet(escape_glob(self.path)).schema,
            TableDefinition(),
            (),
        )


def folder_label(label: str | None) -> str:
    """Return a write's folder suffix. A label must be path-safe and differ from the default."""
    if label is not None and (
        label == _DEFAULT_LABEL or not re.fullmatch(r"[^/:\\]+", label)
    ):
        raise ValueError(
            f"A label cannot be empty or {_DEFAULT_LABEL!r}, or hold / : \\: {label!r}."
        )
    return label or _DEFAULT_LABEL


def glob_from_number(min_number: int) -> str:
    """Build a glob pattern matching write folders numbered ``min_number`` or higher."""
    digits = f"{min_number:09d}"
    higher_prefixes = (
        f"{digits[:i]}[{int(digit) + 1}-9]"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    return f"{{{','.join([digits, *higher_prefixes])}}}*"


def scan(writes: Sequence[TableWrite]) -> DataFrame:
    """Read the files of the given writes without merging their changes."""
    latest_write = writes[-1]
    return latest_write.definition.layout.scan(
        latest_write.spark, _path_patterns(writes), latest_write.schema
    )


def combine(writes: Sequence[TableWrite]) -> DataFrame:
    """Merge the writes in order, including ``PARTITION_COLUMN`` if the table is partitioned."""
    base_group, *delta_groups = _group_writes_by_scan(writes)
    schema = StructType(
        [field for field in writes[-1].schema if field.name != CHANGE_COLUMN]
    )
    df = changes.align_to_schema(scan(base_group), schema)
    for group in delta_groups:
        if group[0].kind == UPSERT:
            df = _apply_upserts(df, group)
            continue
        if group[0].kind == PARTS:
            df = df.filter(~col(PARTITION_COLUMN).isin(group[0].parts))
        df = changes.append_rows(df, scan(group))
    return df


def register_writes(writes: Sequence[TableWrite], prefix: str) -> tuple[str, list[str]]:
    """Register the writes in the catalog. Return SQL that merges them, and the tables it reads."""
    columns = [n for n in writes[-1].schema.names if n != CHANGE_COLUMN]
    queries = []
    registered_tables = []
    for group in _group_writes_by_scan(writes):
        latest_write = group[-1]
        name, stored_columns = (
            f"{prefix}{latest_write.number}",
            latest_write.schema.names,
        )
        tables = latest_write.definition.layout.register(
            latest_write.spark, name, _path_patterns(group), latest_write.schema
        )
        source_sql = " UNION ALL ".join(f"TABLE {table}" for table in tables)
        projection = ", ".join(
            f"`{name}`" if name in stored_columns else f"NULL `{name}`"
            for name in columns
        )
        query = f"SELECT {projection} FROM ({source_sql}) held"
        previous_sql = " UNION ALL ".join(queries)
        if latest_write.kind == UPSERT:
            aliased_keys = ", ".join(
                f"`{key}` AS `_key_{key}`" for key in latest_write.keys
            )
            join_condition = _upsert_join_condition(group)
            latest_per_key_sql = f"(SELECT {aliased_keys}, max({CHANGE_COLUMN}.number) _newest FROM ({source_sql}) GROUP BY ALL)"
            queries = [
                f"SELECT * FROM ({previous_sql}) held ANTI JOIN {latest_per_key_sql} ON {join_condition}"
            ]
            # A single upsert needs no semi join: its rows are already the latest for their keys.
            if len(group) > 1:
                query += f" SEMI JOIN {latest_per_key_sql} ON {join_condition} AND {CHANGE_COLUMN}.number >= _newest"
            query += f" WHERE NOT {CHANGE_COLUMN}.removes"
        elif latest_write.kind == PARTS:
            replaced_partitions = ", ".join(map(str, latest_write.parts))
            queries = [
                f"SELECT * FROM ({previous_sql}) WHERE {PARTITION_COLUMN} NOT IN ({replaced_partitions})"
            ]
        queries.append(query)
        registered_tables += tables
    output_projection = ", ".join(f"`{name}`" for name in writes[-1].struct.names)
    return (
        f"SELECT {output_projection} FROM ({' UNION ALL '.join(queries)})",
        registered_tables,
    )


def _build_metadata(
    schema: StructType, definition: TableDefinition, partitions: Sequence[int]
) -> dict:
    return {
        "schema": schema.jsonValue(),
        "definition": definition.to_json(),
        "parts": list(partitions),
    }


def _path_patterns(writes: Sequence[TableWrite]) -> list[str]:
    return [escape_glob(write.path) for write in writes]


def _group_writes_by_scan(writes: Sequence[TableWrite]) -> list[list[TableWrite]]:
    """Group consecutive writes that can share a scan: either insert-only writes or upserts."""
    groups = groupby(
        writes,
        lambda write: write.path if write.kind == PARTS else write.kind == UPSERT,
    )
    return [list(group) for _, group in groups]


def _apply_upserts(df: DataFrame, upserts: Sequence[TableWrite]) -> DataFrame:
    """Apply the latest upsert for each key to ``df``, leaving unmatched rows unchanged."""
    upserts_df = scan(upserts)
    join_condition = expr(_upsert_join_condition(upserts))
    change_number = col(CHANGE_COLUMN)["number"]
    is_delete = col(CHANGE_COLUMN)["removes"]
    aliased_keys = (col(key).alias(f"_key_{key}") for key in upserts[0].keys)
    latest_per_key_df = upserts_df.groupBy(*aliased_keys).agg(
        F.max(change_number).alias("_newest")
    )
    current_df = upserts_df.filter(~is_delete).join(
        latest_per_key_df, join_condition & (change_number >= col("_newest")), "semi"
    )
    # Spark only detects that both sides share their bucketing if the first has re-aliased columns.
    unchanged_df = df.join(latest_per_key_df, join_condition, "anti").toDF(*df.columns)
    return changes.append_rows(unchanged_df, current_df.drop(CHANGE_COLUMN))


def _upsert_join_condition(upserts: Sequence[TableWrite]) -> str:
    """Build the SQL join condition. ``<=>`` is null-safe, but only ``=`` allows a bucketed join."""
    equality_op = "=" if all(write.is_keyed_by_bucket for write in upserts) else "<=>"
    return " AND ".join(
        f"`{key}` {equality_op} `_key_{key}`" for key in upserts[0].keys
    )
