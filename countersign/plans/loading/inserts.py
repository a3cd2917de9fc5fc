"""Initial loads and inserts with surrogate keys and audit columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.times import SNAPSHOT_TIME
from countersign.operators import changes, constraints, keys
from countersign.plans.deployment.manifest import explode_batch_rows
from countersign.schemas import (
    BATCH_ROW,
    PLATFORM_LINKS,
    TARGET_USERS,
    USERS,
    TableSchema,
)
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import Inputs, Source
from countersign.sources.layouts import Clustered, Layout
from countersign.sources.scratch import output_folder
from countersign.sources.stored import StoredTable

MODEL_LINK_TABLE = "model_links"
STAGING_TABLE = "staged_users"
# Default bucket count for the review and link tables.
REVIEW_BUCKETS = 8


def assign_sequence_keys(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    loaded_at: str = SNAPSHOT_TIME,
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Load the distinct child-model links into a new table with sequence keys and audit columns.

    Keys are assigned in review, parent and child order, so they do not depend on input order.
    The sequence is stored with the table so that ``StoredTable.append_numbered`` can continue it.
    """
    natural_key = ["dsr_id", "ims_model_number_parent", "ims_model_number_child"]
    links = Inputs(spark, source).child_links.select(natural_key).distinct()
    sequence = keys.KeySequence("link_id", start, step)
    audited_links = changes.with_audit_columns(
        sequence.assign(links, natural_key), loaded_at
    )
    table = StoredTable(spark, output_folder(spark, output_dir), MODEL_LINK_TABLE)
    table.redefine(audited_links, TableDefinition(sequence=sequence))
    return table.read()


def create_platform_links(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    buckets: int = REVIEW_BUCKETS,
) -> DataFrame:
    """Create and populate the typed platform link table if absent, and return its rows."""
    table = StoredTable(spark, output_folder(spark, output_dir), PLATFORM_LINKS.name)
    create_typed_table(
        table, PLATFORM_LINKS, Inputs(spark, source).platform_links, buckets
    )
    return table.read()


def stage_batch_rows(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append release file rows to a staging table for inspection, skipping files already staged.

    The table has the user table's columns. ``user_id`` stays null, and duplicate rows are kept.
    """
    files = Inputs(spark, source).release_files
    rows = explode_batch_rows(files, "target_id", "file_id").drop("row_no")
    table = StoredTable(spark, output_folder(spark, output_dir), STAGING_TABLE)
    table.append_missing(
        changes.align_to_schema(rows, TARGET_USERS.struct), ["file_id"]
    )
    return table.read()


def users_with_delivered_people(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append each distinct name in the release files to the user table, with sequential ids.

    A rerun appends only names that earlier runs did not add, and never changes existing ids.
    """
    tables = Inputs(spark, source)
    table = StoredTable(spark, output_folder(spark, output_dir), USERS.name)
    table.create_if_absent(
        tables.users, TableDefinition(USERS, sequence=keys.KeySequence("user_id"))
    )
    existing = table.read()
    name_cols = ["last_name", "first_name"]
    incoming = constraints.accepted(explode_batch_rows(tables.release_files), BATCH_ROW)
    already_added = existing.join(tables.users, "user_id", "anti")
    new_users = (
        incoming.select(name_cols).distinct().join(already_added, name_cols, "anti")
    )
    table.append_numbered(new_users, "user_id", name_cols)
    return table.read()


def stamped_platform_links(
    spark: SparkSession, source: Source, loaded_at: str = SNAPSHOT_TIME
) -> DataFrame:
    """Deduplicate the review-to-implementation links and add audit columns for insertion."""
    links = (
        Inputs(spark, source).platform_links.select("dsr_id", "fact_sys_id").distinct()
    )
    return changes.with_audit_columns(links, loaded_at)


def create_typed_table(
    table: StoredTable,
    schema: TableSchema,
    rows: DataFrame,
    buckets: int = REVIEW_BUCKETS,
) -> bool:
    """Create a table with 24-digit ids if absent, failing on key or not-null violations.

    Constraints and a key sequence are stored with the table, which is bucketed by ``dsr_id`` if it
    has that column. Input rows that exceed a length limit are loaded unchanged, with a warning.
    """
    wide_schema, (key,) = schema.widened(), schema.key
    layout = Clustered("dsr_id", buckets) if "dsr_id" in schema.columns else Layout()
    definition = TableDefinition(wide_schema, layout, keys.KeySequence(key))
    return table.create_if_absent(
        changes.align_to_schema(rows, wide_schema.struct),
        definition,
        keep_overlong=True,
    )
