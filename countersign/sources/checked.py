"""Append, upsert and update statement objects that a script can attempt on a table one at a time.

``apply`` executes the statement and enforces the table's constraints, ``result`` returns the full
resulting table without writing it, and ``signature`` identifies the statement independently of
the table's contents.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countersign.operators import changes
from countersign.operators.aggregates import row_digest
from countersign.operators.joins import join_summary
from countersign.sources.stored import StoredTable


@dataclass(frozen=True)
class Append:
    """Insert rows by column name, filling missing columns with null."""

    rows: DataFrame

    def apply(self, table: StoredTable, label: str | None) -> None:
        table.append(self.rows, label)

    def result(self, table: StoredTable) -> DataFrame:
        return changes.append_rows(table.read(), self.rows)

    def signature(self, table: StoredTable) -> str:
        return f"append {_content_fingerprint(self.rows)}"


@dataclass(frozen=True)
class Upsert:
    """Upsert by key the rows that ``rows_for`` derives from the table's current contents."""

    rows_for: Callable[[DataFrame], DataFrame]

    def apply(self, table: StoredTable, label: str | None) -> None:
        table.upsert(
            self.rows_for(table.read()), table.definition().constraints.key, label
        )

    def result(self, table: StoredTable) -> DataFrame:
        existing = table.read()
        key = table.definition().constraints.key
        updates = self.rows_for(existing)
        return changes.append_rows(
            join_summary(existing, updates.select(*key), key, "anti"), updates
        )

    def signature(self, table: StoredTable) -> str:
        """Combine the function's name with a fingerprint of its output for an empty table."""
        name = getattr(self.rows_for, "__qualname__", "")
        return f"upsert {name} {_content_fingerprint(self.rows_for(table.read().limit(0)))}"


@dataclass(frozen=True)
class Update:
    """Update columns on the rows matching ``where``, or on all rows if it is None."""

    assignments: Mapping[str, Column]
    where: Column | None = None

    def apply(self, table: StoredTable, label: str | None) -> None:
        table.update(self.assignments, self.where, label)

    def result(self, table: StoredTable) -> DataFrame:
        return changes.update(table.read(), self.assignments, self.where)

    def signature(self, table: StoredTable) -> str:
        return f"update {dict(self.assignments)} where {self.where}"


Statement = Append | Upsert | Update


def _content_fingerprint(df: DataFrame) -> str:
    return f"{df.columns} {df.agg(F.sum(row_digest(df.columns))).first()[0]}"
