"""Review and link tables that enforce constraints and are bucketed and sorted by review id."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from countersign.functions.labels import first_matching_label
from countersign.functions.times import time_literal
from countersign.operators import constraints
from countersign.operators.changes import align_to_schema, union_all
from countersign.operators.joins import join_summary, prefilter
from countersign.plans.loading.imports import TIME_COLUMNS, is_null_or_before
from countersign.schemas import WIDE_ID_TYPE
from countersign.session import run_concurrently, create_sibling_session
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import SCHEMAS, Inputs, Source
from countersign.sources.layouts import Clustered
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import StoredTable

# Maps each count column in the overview to its link table.
_LINK_COUNTS = {
    "associations": "associations",
    "platforms": "platform_links",
    "child_links": "child_links",
}


def clustered_review_store(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    parts: int = 16,
    first_load_ends: str = "2024-01-01",
    second_load_starts: str = "2023-12-01",
) -> DataFrame:
    """Populate the review store with two overlapping loads and return a summary per review.

    Rows with a null timestamp go in the first load. Each load runs in its own session and reads
    the constraints and layout from table metadata. The second load rejects the overlapping rows.
    """
    tables = Inputs(spark, source)
    folder = output_folder(spark, output_dir)
    ReviewStore(spark, folder).create(parts)
    load_filters = {
        "first": lambda col: is_null_or_before(col, first_load_ends),
        "second": lambda col: F.col(col) >= time_literal(second_load_starts),
    }
    for label, predicate in load_filters.items():
        session = create_sibling_session(spark)
        inputs = Inputs(session, tables)
        batch = {
            role: inputs[role].filter(predicate(col))
            for role, col in TIME_COLUMNS.items()
        }
        ReviewStore(session, folder).load(label, **batch)
    return ReviewStore(spark, folder).overview()


class ReviewStore:
    """The review table and three link tables in a folder, all bucketed identically by ``dsr_id``.

    A review and its links share a bucket number across tables, so they join without a shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        names = {role: SCHEMAS[role].name for role in TIME_COLUMNS}
        self.tables = {
            role: StoredTable(spark, folder, name) for role, name in names.items()
        }
        self.refused = {
            role: StoredTable(spark, folder, f"refused_{name}")
            for role, name in names.items()
        }

    def create(self, parts: int) -> None:
        """Create empty tables if absent. Aim for about 1 GB per bucket in the largest table."""
        create_steps = []
        for role, table in self.tables.items():
            schema = SCHEMAS[role].widened()
            empty_df = align_to_schema(self.spark.range(0).drop("id"), schema.struct)
            definition = TableDefinition(schema, Clustered("dsr_id", parts))
            create_steps.append(partial(table.create_if_absent, empty_df, definition))
        run_concurrently(self.spark, *create_steps)

    def load(self, label: str, compact: bool = True, **inputs: DataFrame) -> None:
        """Append the input rows that satisfy each table's constraints and quarantine the rest.

        Loads are idempotent per ``label`` and resume after an interruption. By default, each bucket
        is then compacted into one sorted file; frequent small loads can defer this to a later load.
        """

        def load_table(role: str) -> None:
            table = self.tables[role]
            if not table.has(label):
                validated = materialize(_with_violated_constraint(inputs[role], table))
                is_rejected = F.col("constraint").isNotNull()
                rejected = validated.filter(is_rejected).withColumn("load", lit(label))
                self.refused[role].append(rejected, label)
                table.append(validated.filter(~is_rejected).drop("constraint"), label)
            if compact:
                table.compact()

        run_concurrently(self.spark, *(partial(load_table, role) for role in inputs))

    def fetch(self, dsr_ids: Iterable[int]) -> Inputs:
        """Return the given reviews and their links as job inputs, reading only their buckets."""
        id_filter = F.col("dsr_id").isin(
            [lit(Decimal(dsr_id)).cast(WIDE_ID_TYPE) for dsr_id in dsr_ids]
        )
        matched = {
            role: table.read().filter(id_filter) for role, table in self.tables.items()
        }
        return Inputs(self.spark, **matched)

    def overview(self) -> DataFrame:
        """Return link counts, rejected row count and storage location for every review id seen."""
        review_cols = ["dsr_title", "part_no", "row_no"]
        reviews = (
            self.tables["reviews"].read_with_places().select("dsr_id", *review_cols)
        )
        links = {name: self.tables[role].read() for name, role in _LINK_COUNTS.items()}
        rejected = union_all(
            t.read().select("dsr_id") for t in self.refused.values() if t.exists()
        )
        to_count = links | {"refused_rows": rejected}
        counts = (
            df.groupBy("dsr_id").agg(count("*").alias(n)) for n, df in to_count.items()
        )
        grouped = union_all([reviews, *counts]).groupBy("dsr_id")
        columns = [review_cols[0], *to_count, *review_cols[1:]]
        return grouped.agg(*(F.max(name).alias(name) for name in columns)).fillna(
            0, list(to_count)
        )


def _with_violated_constraint(df: DataFrame, table: StoredTable) -> DataFrame:
    """Add each row's first violated ``constraint``. At most one row per new key is accepted."""
    schema = table.definition().constraints
    existing = table.read()
    key_cols = list(schema.key)
    row_violation = first_matching_label(constraints.row_constraints(schema))
    incoming = materialize(
        align_to_schema(df, existing.schema).withColumns(
            {"constraint": row_violation, "claim": monotonically_increasing_id()}
        )
    )
    valid_keys = incoming.filter(F.col("constraint").isNull()).select(
        *key_cols, "claim"
    )
    stored_keys = prefilter(existing, valid_keys, key_cols[0]).select(
        *key_cols, lit(-1)
    )
    id_bounds = F.min("claim").alias("winner"), F.max("claim").alias("last")
    duplicate_keys = (
        valid_keys.union(stored_keys)
        .groupBy(key_cols)
        .agg(*id_bounds)
        .filter(F.col("winner") < F.col("last"))
    )
    key_violation = when(
        F.col("claim") > F.col("winner"), constraints.key_constraint_name(schema)
    )
    joined = join_summary(incoming, duplicate_keys, key_cols)
    return joined.select(
        *existing.columns, coalesce("constraint", key_violation).alias("constraint")
    )
