"""Parquet tables with atomic writes.

Every write goes to a new folder, ``<table>/<number>.<kind>.<label>``, and is committed only once it
has passed the table's constraints and has a ``_SUCCESS`` marker. A table consists of its latest
``full`` snapshot plus subsequent changes. Nothing is renamed, overwritten or deleted, so writes are
also atomic on object stores, and a DataFrame read earlier stays valid. Each table must have only
one writer at a time.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, struct, width_bucket
from pyspark.sql.types import DataType, DecimalType, IntegralType

from countersign.operators import changes, constraints
from countersign.operators.joins import prefilter
from countersign.operators.keys import KeySequence
from countersign.schemas import TableSchema
from countersign.sources import writes
from countersign.sources.definitions import TableDefinition
from countersign.sources.folders import list_paths, escape_glob
from countersign.sources.layouts import PARTITION_COLUMN, Clustered, Partitioned
from countersign.sources.views import FolderCatalog
from countersign.sources.writes import (
    APPEND,
    CHANGE_COLUMN,
    FULL,
    PARTS,
    UPSERT,
    TableWrite,
)

_log = logging.getLogger(__name__)

# Maximum number of key ranges scanned by a key lookup.
_KEY_RANGES = 32
# An update uses an upsert if rewriting partitions would write over this many times as many rows.
_REWRITE_COST_FACTOR = 8
_UNCONSTRAINED_SCHEMA = TableSchema("", (), ())


class StoredTable:
    """A Parquet table stored as ``name`` under ``folder``.

    Write methods return whether a write occurred. A write with a ``label`` is idempotent: repeating
    it after an interruption or on a rerun is a no-op. A write that violates the constraints in the
    ``TableDefinition`` raises ``WriteRejectedError`` and leaves the table unchanged. If only some
    columns can violate a constraint, pass them as ``checked`` to limit validation.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, max_upserts: int = 16
    ):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.path = f"{folder}/{name}"
        self.max_upserts = max_upserts
        self._catalog = FolderCatalog(spark, folder)
        self._writes: dict[int, TableWrite] = {}
        self._amendments: dict[str, object] = {}

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._finished())

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return [write.label for write in self._finished()]

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and writes.folder_label(label) in self.labels()

    def definition(self) -> TableDefinition:
        """Return the constraints, layout and sequence that apply to the next write."""
        committed = self._finished()
        return replace(
            committed[-1].definition if committed else TableDefinition(),
            **self._amendments,
        )

    def with_constraints(self, schema: TableSchema) -> StoredTable:
        """Return a handle to this table that applies these constraints from its next write."""
        return self._amended(constraints=schema)

    def with_sequence(self, column: str) -> StoredTable:
        """Return this table with a key sequence for ``column``, scanning only if it has none."""
        if (sequence := self.definition().sequence) and sequence.column == column:
            return self
        max_key = self.read().agg(F.max(column)).first()[0] if self.exists() else None
        return self._amended(sequence=KeySequence(column).after(max_key))

    def read(self) -> DataFrame:
        """Read the current rows. Columns added later are null in older rows."""
        return writes.combine(self._current()).drop(PARTITION_COLUMN)

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows of the append or replacement with this label."""
        matching_writes = [write for write in self._finished() if write.label == label]
        if not matching_writes:
            raise FileNotFoundError(f"{self.path} has no write labelled {label}.")
        return writes.scan(matching_writes).drop(PARTITION_COLUMN)

    def read_partitions_of(self, lookup_df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``lookup_df`` map to, pruning all others."""
        partitions = (
            lookup_df.select(self.definition().layout.part()).distinct().collect()
        )
        partition_filter = col(PARTITION_COLUMN).isin(
            [partition for (partition,) in partitions]
        )
        return (
            writes.combine(self._current())
            .filter(partition_filter)
            .drop(PARTITION_COLUMN)
        )

    def read_with_places(self) -> DataFrame:
        """Read a compacted, clustered table with each row's ``part_no`` and ``row_no``."""
        snapshot, *deltas = self._current()
        if deltas:
            raise ValueError(
                f"Compact {self.path} first: its rows have no single order."
            )
        return writes.scan([snapshot]).withColumns(snapshot.definition.layout.places())

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. The first key column must be numeric.

        Only the ranges of that column present in ``df`` are read, so Parquet skips the files in
        between, even if a batch mixes one old id with many new ones.
        """
        if not self.exists():
            return df
        return df.join(
            self.read().filter(_key_range_filter(df, keys[0])), list(keys), "anti"
        )

    def expose(self) -> str:
        """Register the table as a view in Spark's catalog and return its qualified name.

        Every subsequent write refreshes the view, so dependent views stay current.
        """
        with self._catalog.replacing_files(self.name) as (prefix, active_tables):
            sql, tables = writes.register_writes(self._current(), prefix)
            active_tables += tables
            return self._catalog.define(self.name, sql)

    def create_if_absent(
        self,
        df: DataFrame,
        definition: TableDefinition | None = None,
        keep_overlong: bool = False,
    ) -> bool:
        """Create the table from ``df`` unless it already exists.

        With ``keep_overlong``, initial rows that exceed a length limit are kept with a warning.
        """
        table = self._amended(**vars(definition)) if definition else self
        return not self.exists() and table._write(
            df, FULL, None, keep_overlong=keep_overlong
        )

    def copy_if_absent(self, df: DataFrame, definition: TableDefinition) -> StoredTable:
        """Return the table, creating it from ``df`` without validation if it does not exist.

        The definition's constraints apply to all later writes, unless the table has its own.
        """
        if not self.exists():
            self._amended(**vars(definition))._write(df, FULL, None, checked=())
        return self.with_constraints(
            self.definition().constraints or definition.constraints
        )

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        """Replace the table's contents with ``df``, which may be derived from this table."""
        return self._write(df, FULL, label)

    def redefine(
        self, df: DataFrame, definition: TableDefinition, label: str | None = None
    ) -> bool:
        """Replace both the table's contents and its definition."""
        return self._amended(**vars(definition)).replace(df, label)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        checked: Collection[str] | None = None,
    ) -> bool:
        """Append rows by column name, creating the table if needed. Missing columns are null."""
        if committed := self._finished():
            df = changes.align_to_schema(df, committed[-1].struct)
        return self._write(df, APPEND, label, checked=checked)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> bool:
        """Append the rows whose key is not in the table, creating the table if needed."""
        if self.create_if_absent(df):
            return True
        missing_df = self.missing(df, keys)
        return not missing_df.isEmpty() and self.append(missing_df)

    def append_numbered(
        self,
        df: DataFrame,
        column: str,
        order_by: Sequence[Column | str],
        transient_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Assign the next sequence keys to ``column``, then append and return the keyed rows.

        The last key is stored with the rows, so keys are never reused, even after a delete.
        ``transient_columns`` are returned but not stored.
        """
        table = self.with_sequence(column)
        keyed_df = table.definition().sequence.assign(df, order_by)
        if not keyed_df.isEmpty():
            table.append(keyed_df.drop(*transient_columns))
        return keyed_df

    def update(
        self,
        assignments: Mapping[str, Column],
        where: Column | None = None,
        label: str | None = None,
    ) -> bool:
        """Update columns on all rows, or only on those matching ``where``.

        Only partitions with changed rows are rewritten. If few of their rows change and the table
        has a key, just those rows are upserted. Buckets are rewritten without a shuffle, unless
        rows may move between them. Only the assigned columns are validated.
        """
        current_df = writes.combine(self._current())
        definition = self.definition()
        checked = set(assignments)

        def apply_update(df: DataFrame) -> DataFrame:
            return changes.update(df.drop(PARTITION_COLUMN), assignments, where)

        if where is None or self.has(label):
            return self._rewrite(apply_update(current_df), label, checked)
        is_partitioned = isinstance(definition.layout, Partitioned)
        is_changed = changes.is_changed_by(
            current_df.drop(PARTITION_COLUMN), assignments, where
        )
        counts_df = current_df.groupBy(
            (col(PARTITION_COLUMN) if is_partitioned else lit(None)).alias("part")
        ).agg(count("*").alias("held"), count_if(is_changed).alias("changed"))
        affected_partitions = counts_df.filter("changed > 0").collect()
        if not affected_partitions:
            return label is not None and self.append(
                current_df.drop(PARTITION_COLUMN).limit(0), label
            )

        key = (definition.constraints or _UNCONSTRAINED_SCHEMA).key
        prefer_upsert = (
            sum(
                _REWRITE_COST_FACTOR * row.changed - row.held
                for row in affected_partitions
            )
            < 0
        )
        if (
            prefer_upsert
            and key
            and checked.isdisjoint(key)
            and self._can_upsert_by(key)
        ):
            return self.upsert(
                apply_update(current_df.filter(is_changed)), key, label, checked=checked
            )
        if not is_partitioned:
            return self._rewrite(apply_update(current_df), label, checked)
        partitions = [row.part for row in affected_partitions]
        updated_df = apply_update(
            current_df.filter(col(PARTITION_COLUMN).isin(partitions))
        )
        return self._change(
            updated_df, PARTS, label, checked=checked, parts=partitions, in_place=True
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        removed: DataFrame | None = None,
        checked: Collection[str] | None = None,
    ) -> bool:
        """Upsert the rows of ``df`` by key, and delete the keys in ``removed``.

        A key may have several rows, which are replaced together. Only the delta is written, and it
        is merged on read. After ``max_upserts`` deltas the table is compacted to keep reads cheap.
        """
        if not self.exists():
            return self.replace(df, label)
        if not self._can_upsert_by(keys):
            raise ValueError(
                f"Earlier upserts into {self.path} used other keys than {keys}."
            )
        latest_write = self._current()[-1]

        def tag_changes(source_df: DataFrame, is_delete: bool) -> DataFrame:
            change_tag = struct(
                lit(latest_write.number).alias("number"),
                lit(is_delete).alias("removes"),
            )
            return changes.align_to_schema(source_df, latest_write.struct).withColumn(
                CHANGE_COLUMN, change_tag
            )

        delta_df = tag_changes(df, is_delete=False)
        if removed is not None:
            delta_df = delta_df.union(
                tag_changes(removed.select(*keys), is_delete=True)
            )
        delta_df = delta_df.withMetadata(CHANGE_COLUMN, {"keys": list(keys)})
        return self._change(delta_df, UPSERT, label, checked=checked)

    def add_column(self, name: str, dtype: DataType | str) -> bool:
        """Add a trailing nullable column if absent, without reading or rewriting stored rows."""
        df = self.read()
        if name in df.columns:
            return False
        extended_df = df.limit(0).withColumn(name, lit(None).cast(dtype))
        return self._write(extended_df, APPEND, None, checked=())

    def compact(self) -> bool:
        """Compact the table into one folder if it has several. Buckets merge without a shuffle."""
        return len(self._current()) > 1 and self._rewrite(self.read(), None, checked=())

    def _amended(self, **overrides: object) -> StoredTable:
        table = copy(self)
        table._amendments = self._amendments | overrides
        return table

    def _finished(self) -> list[TableWrite]:
        """List committed writes. Commits are ordered, so listing resumes at the last cached one."""
        known_writes = dict(self._writes)
        latest_number = max(known_writes, default=0)
        markers = list_paths(
            self.spark, f"{self._folders_from(latest_number)}/{writes.SUCCESS_MARKER}"
        )
        listed_writes = [
            TableWrite(self.spark, marker.rpartition("/")[0]) for marker in markers
        ]
        if known_writes and latest_number not in (
            write.number for write in listed_writes
        ):
            # A write or the whole table was removed externally, so invalidate the cache.
            self._writes.clear()
            return self._finished()
        known_writes |= {
            write.number: self._writes.setdefault(write.number, write)
            for write in listed_writes
        }
        return [known_writes[number] for number in sorted(known_writes)]

    def _folders_from(self, min_number: int) -> str:
        return f"{escape_glob(self.path)}/{writes.glob_from_number(min_number)}"

    def _current(self) -> list[TableWrite]:
        committed = self._finished()
        if not committed:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        snapshot_index = max(
            (i for i, write in enumerate(committed) if write.kind == FULL), default=0
        )
        return committed[snapshot_index:]

    def _can_upsert_by(self, keys: Sequence[str]) -> bool:
        upserts = [write for write in self._current() if write.kind == UPSERT]
        return not upserts or upserts[-1].keys == list(keys)

    def _rewrite(
        self, df: DataFrame, label: str | None, checked: Collection[str]
    ) -> bool:
        """Replace the table with rows that were read from it."""
        in_place = isinstance(self.definition().layout, Clustered)
        return self._write(df, FULL, label, checked=checked, in_place=in_place)

    def _change(self, df: DataFrame, kind: str, label: str | None, **options) -> bool:
        was_written = self._write(df, kind, label, **options)
        if (
            sum(write.kind in (UPSERT, PARTS) for write in self._current())
            >= self.max_upserts
        ):
            self.compact()
        return was_written

    def _write(self, df: DataFrame, kind: str, label: str | None, **options) -> bool:
        committed = self._finished()
        folder_label = writes.folder_label(label)
        is_new = all(write.label != label for write in committed)
        if is_new:
            # Uncommitted folders keep their numbers, so a retry never sees a failed write's files.
            latest_number = committed[-1].number if committed else 0
            write_paths = list_paths(self.spark, self._folders_from(latest_number))
            number = (
                TableWrite(self.spark, write_paths[-1]).number + 1 if write_paths else 1
            )
            write = TableWrite(
                self.spark, f"{self.path}/{number:09d}.{kind}.{folder_label}"
            )
            self._fill(write, df, **options)
            write.commit()
            self._writes[number], self._amendments = write, {}
            _log.info("Wrote %s", write.path)
        if self._catalog.has(self.name):
            self.expose()
        return is_new

    def _fill(
        self,
        write: TableWrite,
        df: DataFrame,
        checked: Collection[str] | None = None,
        parts: Sequence[int] = (),
        keep_overlong: bool = False,
        in_place: bool = False,
    ) -> None:
        """Write and validate rows, collecting null, length and key range metrics while writing."""
        definition = self.definition()
        layout = definition.layout
        sequence = definition.sequence
        rules = (definition.constraints or _UNCONSTRAINED_SCHEMA).concerning(checked)
        is_retained = (
            ~col(CHANGE_COLUMN)["removes"] if write.kind == UPSERT else lit(True)
        )
        metric_exprs = constraints.violation_counts(rules, is_retained)
        if sequence:
            metric_exprs.append(sequence.furthest(is_retained).alias("last_key"))
        if write.kind != FULL and rules.key and _is_integral_column(df, rules.key[0]):
            key_bounds = array(F.min(rules.key[0]), F.max(rules.key[0]))
            metric_exprs.append(key_bounds.alias("key_range"))

        df = layout.arrange(df, in_place)
        observation = Observation()
        writer = (df.observe(observation, *metric_exprs) if metric_exprs else df).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        layout.save(df.sparkSession, writer, write.path)
        metrics = observation.get if metric_exprs else {}
        if sequence:
            definition = replace(
                definition, sequence=sequence.after(metrics.pop("last_key"))
            )
        write.describe(df.schema, definition, parts)

        if rules.key:
            key_range = metrics.pop("key_range", None)
            metrics["repeated_keys"] = self._repeated_keys(write, rules.key, key_range)
        violations = constraints.Violations.counted(rules, metrics)
        if violations.null_rows or violations.repeated_keys or not keep_overlong:
            violations.refuse(self.name)
        elif violations:
            _log.warning(
                "%s keeps %d rows against %s",
                self.name,
                violations.long_rows,
                violations.broken,
            )

    def _repeated_keys(
        self, write: TableWrite, key: Sequence[str], key_range: Sequence | None
    ) -> int:
        """Count duplicate keys. Stored keys are shuffled only if they may match a written key.

        Parquet skips row groups outside the written key range. For sequence-generated keys, that
        is every existing row group.
        """
        candidates_df = writes.scan([write])
        if write.kind == UPSERT and write.keys == list(key):
            candidates_df = candidates_df.filter(~col(CHANGE_COLUMN)["removes"])
        elif write.kind != FULL and self.exists():
            merged_df = writes.combine([*self._current(), write])
            leading_key = col(key[0])
            if key_range:
                merged_df = merged_df.filter(
                    leading_key.between(*key_range) | leading_key.isNull()
                )
            candidates_df = prefilter(merged_df, candidates_df, key[0])
        return constraints.find_duplicate_keys(candidates_df, key).count()


def open_run(journal: StoredTable, final_table: StoredTable) -> str:
    """Return the run label under which a job writes several tables as one unit.

    The job first appends its decisions to ``journal``, derives every other write from them, and
    writes ``final_table`` last. An incomplete run is resumed under its original label, so it
    applies its journalled decisions even if the input has since changed.
    """
    if run_label := find_incomplete_run(journal, final_table):
        _log.warning(
            "Finishing %s, which was stopped; new input waits for the next run",
            run_label,
        )
        return run_label
    return f"{journal.name}-{len(journal.labels()) + 1}"


def find_incomplete_run(journal: StoredTable, final_table: StoredTable) -> str | None:
    """Return the label of the latest journalled run if it did not complete, otherwise None."""
    run_labels = journal.labels()
    return (
        run_labels[-1] if run_labels and not final_table.has(run_labels[-1]) else None
    )


def parse_run_number(label: str) -> int:
    """Extract the 1-based run number from a label returned by ``open_run``."""
    return int(label.rpartition("-")[2])


def _is_integral_column(df: DataFrame, column: str) -> bool:
    dtype = df.schema[column].dataType
    return (
        isinstance(dtype, IntegralType)
        or isinstance(dtype, DecimalType)
        and dtype.scale == 0
    )


def _key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate that covers the keys in ``df`` and excludes large gaps between them."""
    bounds = [F.min(key), F.max(key)]
    min_key, max_key = df.agg(*bounds).fillna(0).first()
    bucket = width_bucket(
        key, lit(float(min_key)), lit(float(max_key)), _KEY_RANGES - 1
    )
    key_ranges = df.groupBy(bucket).agg(*bounds).collect()
    predicates = (col(key).between(lower, upper) for _, lower, upper in key_ranges)
    return reduce(operator.or_, predicates, lit(False))
