"""Detect changed keys in the sign-off report's source tables and find the affected reviews."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import NumericType

from countersign.operators.aggregates import row_digest
from countersign.operators.changes import union_all
from countersign.plans.reports.signoff import REPORT_VIEW
from countersign.schemas import WIDE_ID_TYPE
from countersign.sources.folders import escape_glob
from countersign.sources.inputs import Inputs, file_fingerprint
from countersign.sources.scratch import materialize
from countersign.sources.stored import StoredTable

# The join key of each of the report's source tables.
JOIN_KEYS = {
    "reviews": "dsr_id",
    "associations": "dsr_id",
    "platform_links": "dsr_id",
    "child_links": "dsr_id",
    "statuses": "dsr_status_id",
    "submissions": "submission_id",
    "users": "user_id",
    "models": "model_id",
    "implementations": "fact_impl_sys_id",
    "systems": "sys_id",
}
# For each lookup table, the (table, foreign key) pairs that reference it.
REFERENCED_BY = {
    "statuses": [("reviews", "dsr_status_id")],
    "submissions": [("reviews", "source_id")],
    "users": [("reviews", "dsr_reviewer_id")],
    "models": [("reviews", "model_id"), ("child_links", "ims_model_number_child")],
    "implementations": [("platform_links", "fact_sys_id")],
    "systems": [("implementations", "sys_id")],
}

_DIGEST_KEY = ["role", "key"]
_DIGEST_SUM_TYPE = "decimal(38, 0)"
# Pseudo-role for file digests, keyed by the table's index in JOIN_KEYS.
_FILES = "files"


class SourceDigests:
    """Sums of row hashes per ``role`` and ``key``, over the columns that the report reads."""

    def __init__(self, table: StoredTable):
        self.table = table

    def record_all(self, tables: Inputs) -> None:
        """Overwrite the stored digests with those of the current tables."""
        by_key = union_all(_digests(tables, [*JOIN_KEYS, _FILES])).groupBy(_DIGEST_KEY)
        self.table.replace(by_key.agg(F.sum("digest").alias("digest")))

    def changed_keys(self, tables: Inputs) -> DataFrame | None:
        """Return changed keys with their new ``digest`` (null if deleted), or None if none changed.

        Tables with unchanged files are not read. Digests also sum to a table-level checksum, so a
        table with the same rows in different files is scanned but not shuffled. A table passed as
        a DataFrame may be expensive to compute, so it is compared by key in a single pass.
        """
        baseline = self.table.read().selectExpr(*_DIGEST_KEY, "digest AS known")
        baseline = baseline.withColumn("digest", lit(None).cast(_DIGEST_SUM_TYPE))
        is_unchanged = col("digest").eqNullSafe(col("known"))

        def compare_digests(roles: list[str], *group_cols: str) -> DataFrame:
            digest_dfs = [
                *_digests(tables, roles),
                baseline.filter(col("role").isin(roles)),
            ]
            sums = (F.sum(name).alias(name) for name in ("digest", "known"))
            return union_all(digest_dfs).groupBy(*group_cols).agg(*sums)

        file_digests = materialize(compare_digests([_FILES], *_DIGEST_KEY))
        unchanged_indices = {
            row.key for row in file_digests.filter(is_unchanged).collect()
        }
        candidate_roles = [
            role
            for index, role in enumerate(JOIN_KEYS)
            if index not in unchanged_indices
        ]
        roles = [role for role in candidate_roles if not tables.held_in(role)]
        if file_backed_roles := [
            role for role in candidate_roles if tables.held_in(role)
        ]:
            roles += [
                row.role
                for row in compare_digests(file_backed_roles, "role")
                .filter(~is_unchanged)
                .collect()
            ]
        if not roles:
            return None
        changes = materialize(
            compare_digests(roles, *_DIGEST_KEY)
            .union(file_digests)
            .filter(~is_unchanged)
            .drop("known")
        )
        return None if changes.filter(col("role") != _FILES).isEmpty() else changes

    def forget(self, keys: DataFrame) -> None:
        """Invalidate keys with a sentinel digest, so they count as changed until recorded again."""
        sentinel = lit(0).cast(_DIGEST_SUM_TYPE).alias("digest")
        self.table.upsert(
            keys.select("role", col("key").cast(WIDE_ID_TYPE), sentinel), _DIGEST_KEY
        )

    def record(self, changes: DataFrame) -> None:
        """Merge a ``changed_keys`` result into the stored digests."""
        is_deleted = col("digest").isNull()
        self.table.upsert(
            changes.filter(~is_deleted), _DIGEST_KEY, removed=changes.filter(is_deleted)
        )


def find_affected_reviews(changes: DataFrame, tables: Inputs) -> DataFrame:
    """Return the ``dsr_id`` of every review that depends on a changed ``role`` and ``key``.

    Following the current foreign keys is enough: an updated one is a change to its own table too.
    """

    def trace_to_reviews(role: str, keys: DataFrame) -> Iterable[DataFrame]:
        if role not in REFERENCED_BY:
            yield keys.toDF("dsr_id").to(
                tables.reviews.select("dsr_id").schema.toNullable()
            )
        for child, foreign_key in REFERENCED_BY.get(role, ()):
            child_rows = tables[child].join(keys.toDF(foreign_key), foreign_key, "semi")
            yield from trace_to_reviews(child, child_rows.select(JOIN_KEYS[child]))

    roles = {row.role for row in changes.select("role").distinct().collect()} - {_FILES}
    keys_by_role = {
        role: changes.filter(col("role") == role).select("key") for role in roles
    }
    return union_all(
        ids for role in roles for ids in trace_to_reviews(role, keys_by_role[role])
    ).distinct()


def _digests(tables: Inputs, roles: Iterable[str]) -> Iterable[DataFrame]:
    """Yield ``role``, ``key`` and ``digest`` per row of these tables, or per file for ``_FILES``.

    Numeric columns are hashed as strings, so widening an id type does not mark rows as changed.
    """
    sql_tokens = set(re.findall(r"\w+", REPORT_VIEW.sql))
    for role in roles:
        if role == _FILES:
            yield from _compute_file_digests(tables)
            continue
        df = tables[role]
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        keyed_df = df.withColumn("key", col(JOIN_KEYS[role]).cast(WIDE_ID_TYPE))
        yield keyed_df.withColumns(
            {name: col(name).cast("string") for name in numeric_cols}
        ).select(
            lit(role).alias("role"),
            "key",
            row_digest(sorted(sql_tokens.intersection(df.columns))).alias("digest"),
        )


def _compute_file_digests(tables: Inputs) -> Iterable[DataFrame]:
    """Yield file digests without opening the files. Tables passed as DataFrames are skipped."""
    backing_tables = [tables.held_in(role) for role in JOIN_KEYS]
    fingerprint_dfs = [
        _list_input_files(tables[backing_table]).select(
            lit(
                [
                    index
                    for index, name in enumerate(backing_tables)
                    if name == backing_table
                ]
            ).alias("places"),
            file_fingerprint().alias("stamp"),
        )
        for backing_table in dict.fromkeys(filter(None, backing_tables))
    ]
    if fingerprint_dfs:
        exploded_df = union_all(fingerprint_dfs).withColumn("place", explode("places"))
        yield exploded_df.select(
            lit(_FILES).alias("role"),
            col("place").cast(WIDE_ID_TYPE).alias("key"),
            row_digest(["stamp"]).alias("digest"),
        )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return one row per input file of ``df``, ignoring files added to its directory later."""
    paths = [escape_glob(unquote(uri)) for uri in df.inputFiles()]
    return df.sparkSession.read.format("binaryFile").load(paths)
