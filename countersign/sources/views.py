"""Named views for SQL users, registered in Spark's catalog so that all sessions share them.

The catalog stores views as SQL text, so anything published must be defined in SQL.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from string import Formatter, Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countersign.sources.folders import absolute_path, canonical_path, unescape_glob

# Held while replacing a view and its backing tables, or while looking up a view.
CATALOG_LOCK = threading.RLock()


@dataclass(frozen=True)
class View:
    """A SQL template: ``{name}`` is a table and ``{tasks_wide}`` the shuffle partition count."""

    name: str
    sql: str

    @classmethod
    def load(cls, name: str, sql_path: Path, **parts: str) -> View:
        """Load the query from a file, replacing each ``$part`` with the given SQL fragment."""
        return cls(
            name, Template(sql_path.read_text(encoding="utf-8")).substitute(parts)
        )

    def over(
        self, spark: SparkSession, resolve_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Return the query result, using ``resolve_table`` to map table names to DataFrames."""
        return spark.sql(self.sql, **self._arguments(spark, resolve_table))

    def text(self, spark: SparkSession, resolve_table: Callable[[str], str]) -> str:
        """Render the SQL, using ``resolve_table`` to map table names to SQL relations."""
        return self.sql.format(**self._arguments(spark, resolve_table))

    def _arguments(
        self, spark: SparkSession, resolve_table: Callable[[str], object]
    ) -> dict:
        builtin_args = {
            "tasks_wide": int(spark.conf.get("spark.sql.shuffle.partitions"))
        }
        table_names = {
            name for _, name, _, _ in Formatter().parse(self.sql) if name
        } - set(builtin_args)
        return builtin_args | {
            name: resolve_table(name) for name in sorted(table_names)
        }


class FolderCatalog:
    """The Spark catalog database for a folder, identified by the folder's canonical path.

    All sessions of an application share it. With a metastore, later applications do too.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view, usable from any session."""
        return f"{self._database}.{name}"

    def has(self, name: str) -> bool:
        catalog = self.spark.catalog
        return catalog.databaseExists(self._database) and catalog.tableExists(
            self.qualified(name)
        )

    def define(self, name: str, sql: str) -> str:
        """Create a view, or alter it so it is never missing, and return its qualified name."""
        command = "ALTER" if self.has(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS {sql}")
        return self.qualified(name)

    @contextmanager
    def replacing_files(self, view_name: str) -> Iterator[tuple[str, list[str]]]:
        """Replace the external tables backing a view.

        Yields the prefix for their qualified names and a list to which the caller adds the tables
        that the view reads. The view's other tables are dropped on exit; no files are deleted.
        """
        prefix = self.qualified(f"{view_name.lower()}__")
        active_tables = []
        with CATALOG_LOCK:
            location = sql_literals(
                f"{canonical_path(self.spark, self._folder)}/catalog"
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database} LOCATION {location}"
            )
            yield prefix, active_tables
            for table in self.spark.sql(f"SHOW TABLES IN {self._database}").collect():
                name = self.qualified(table.tableName)
                if name.startswith(prefix) and name not in active_tables:
                    self.spark.sql(f"DROP TABLE {name}")

    @cached_property
    def _database(self) -> str:
        canonical_folder = canonical_path(self.spark, self._folder)
        return (
            f"countersign_{hashlib.sha256(canonical_folder.encode()).hexdigest()[:16]}"
        )


def register_external_table(
    spark: SparkSession,
    name: str,
    path_pattern: str,
    schema: StructType,
    clause: str = "",
    partitioned_by: str | None = None,
) -> str:
    """Register Parquet files as an external table if it does not exist, and return its name."""
    if partitioned_by:
        path_pattern = unescape_glob(path_pattern)
        clause = f"PARTITIONED BY ({partitioned_by}) {clause}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) "
        f"USING parquet {clause} LOCATION {sql_literals(absolute_path(spark, path_pattern))}"
    )
    if partitioned_by:
        spark.catalog.recoverPartitions(name)
    return name


def register_shared_view(
    spark: SparkSession, name: str, sql: str, comment: str = ""
) -> None:
    """Create or replace a view in the current database, visible to every session."""
    with CATALOG_LOCK:
        spark.catalog.dropTempView(name)
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {sql_literals(comment)} AS {sql}"
        )


def get_view_comment(spark: SparkSession, name: str) -> str | None:
    """Return the view's comment, or None if the view does not exist."""
    return (
        spark.catalog.getTable(name).description
        if spark.catalog.tableExists(name)
        else None
    )


def sql_literals(*values: str) -> str:
    """Format strings as escaped, comma-separated SQL literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
