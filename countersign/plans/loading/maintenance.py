"""Maintenance jobs for stored tables. Tables missing from ``output_dir`` are seeded from input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lit

from countersign.functions.labels import is_true, yes_no
from countersign.functions.reviews import INACTIVE, is_active, is_complete
from countersign.operators import changes
from countersign.operators.joins import join_summary
from countersign.plans.reports.signoff import with_status
from countersign.schemas import ASSOCIATIONS, IMPLEMENTATIONS, SUBMISSIONS, TableSchema
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import Inputs, Source
from countersign.sources.layouts import Layout, Partitioned
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import StoredTable

# The default update: deactivate old associations whose entity is no longer in progress.
RETIRE_CONDITION = (
    "entity_in_progress = 'N' AND association_date < TIMESTAMP_NTZ '2023-01-01'"
)
RETIRE_ASSIGNMENTS = {"is_active": f"'{INACTIVE}'"}

ACKNOWLEDGED_COLUMN = "dsr_acknowledged"

# Associations are deactivated by age, so partition them by association year.
_BY_YEAR = Partitioned("year(association_date)", 100)


def backfill_column(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Flag every stored implementation as predating the sign-off process."""
    table = _get_or_create_table(
        IMPLEMENTATIONS, Inputs(spark, source).implementations, output_dir
    )
    mark_as_preceding_signoff(table)
    return table.read()


def add_column(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Add the acknowledgement column to the stored submissions; it is null for existing rows."""
    table = _get_or_create_table(
        SUBMISSIONS, Inputs(spark, source).submissions, output_dir
    )
    add_acknowledgement(table)
    return table.read()


def acknowledge_submissions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Update each stored submission's acknowledgement flag from its active reviews.

    The flag is Y if all of them are complete, N if any is not, and null if there are none. Only
    submissions whose flag changes are written.
    """
    tables = Inputs(spark, source)
    table = _get_or_create_table(SUBMISSIONS, tables.submissions, output_dir)
    add_acknowledgement(table)
    all_complete = bool_and(is_true(is_complete(col("dsr_status"))))
    flags = (
        with_status(tables.reviews.filter(is_active()), tables)
        .groupBy(col("source_id").alias("submission_id"))
        .agg(yes_no(all_complete).alias("flag"))
    )
    existing = table.read()
    changed = (
        existing.join(flags, "submission_id", "left")
        .filter(~col("flag").eqNullSafe(col(ACKNOWLEDGED_COLUMN)))
        .withColumn(ACKNOWLEDGED_COLUMN, col("flag"))
    )
    table.upsert(
        changed.select(existing.columns), SUBMISSIONS.key, checked=[ACKNOWLEDGED_COLUMN]
    )
    return table.read()


def update_where(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    condition: str = RETIRE_CONDITION,
    assignments: Mapping[str, str] = RETIRE_ASSIGNMENTS,
) -> DataFrame:
    """Update stored associations matching a condition; by default, deactivate old, finished ones.

    The condition and assigned values are SQL expressions over the table's columns. The entire
    update is rejected if it would violate a key, not-null or length constraint. Only the affected
    year partitions are rewritten, or just the changed rows if there are few.
    """
    table = _get_or_create_table(
        ASSOCIATIONS, Inputs(spark, source).associations, output_dir, _BY_YEAR
    )
    update_exprs = {name: expr(value) for name, value in assignments.items()}
    table.update(update_exprs, expr(condition))
    return table.read()


def duplicate_links(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Deactivate duplicate associations, keeping the lowest active id in each group.

    Returns the deactivated rows with the retained id and the size of their duplicate group.
    """
    table = _get_or_create_table(
        ASSOCIATIONS, Inputs(spark, source).associations, output_dir, _BY_YEAR
    )
    active = table.read().filter(is_active())
    natural_key = ["dsr_id", "entity_type", "entity_id", "model_id"]
    duplicate_groups = (
        active.groupBy(natural_key)
        .agg(F.min("id").alias("kept_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    group_rows = join_summary(active, duplicate_groups, natural_key, "inner")
    duplicates = materialize(group_rows.filter(col("id") != col("kept_id")))
    deactivated = changes.update(
        duplicates.select(active.columns), {"is_active": lit(INACTIVE)}
    )
    table.upsert(deactivated, ASSOCIATIONS.key, checked=["is_active"])
    return duplicates.select("id", "dsr_id", "kept_id", "group_size")


def mark_as_preceding_signoff(
    implementations: StoredTable, label: str | None = None
) -> bool:
    """Set ``pre_dsr`` to Y on all rows, overwriting any existing value."""
    return implementations.update({"pre_dsr": lit("Y")}, label=label)


def add_acknowledgement(submissions: StoredTable) -> bool:
    """Add the acknowledgement column if it does not exist."""
    return submissions.add_column(ACKNOWLEDGED_COLUMN, "string")


def _get_or_create_table(
    schema: TableSchema,
    seed_rows: DataFrame,
    output_dir: str | None,
    layout: Layout = Layout(),
) -> StoredTable:
    spark = seed_rows.sparkSession
    table = StoredTable(spark, output_folder(spark, output_dir), schema.name)
    return table.copy_if_absent(seed_rows, TableDefinition(schema, layout))
