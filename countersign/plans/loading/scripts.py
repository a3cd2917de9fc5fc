"""Run DML scripts against a stored table, committing or rejecting each statement atomically."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, length, lit, zeroifnull

from countersign.functions.reviews import INACTIVE, is_active
from countersign.operators import constraints
from countersign.operators.changes import align_to_schema
from countersign.plans.loading.inbox import build_review_upserts
from countersign.schemas import REVIEW_RECORD, REVIEWS, TableSchema
from countersign.session import run_concurrently
from countersign.sources.checked import Append, Statement, Update, Upsert
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import output_folder
from countersign.sources.stored import StoredTable

OVERLONG_TABLE = "overlong_reviews"
LOG_TABLE = "review_statements"


def checked_review_writes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    script_id: str = "maintenance",
) -> DataFrame:
    """Run the maintenance script on the stored reviews and return each statement's outcome.

    Input rows that exceed a length limit are quarantined. Each new batch for the same
    ``output_dir`` needs a new ``script_id``. To run a custom script, call ``run_script``.
    """
    tables = Inputs(spark, source)
    folder = output_folder(spark, output_dir)
    reviews = StoredTable(spark, folder, REVIEWS.name)
    is_too_long = constraints.exceeds_max_length(REVIEWS)
    schema = REVIEWS.widened()
    typed = align_to_schema(tables.reviews, schema.struct)
    run_concurrently(
        spark,
        lambda: reviews.copy_if_absent(
            typed.filter(~is_too_long), TableDefinition(schema)
        ),
        lambda: StoredTable(spark, folder, OVERLONG_TABLE).create_if_absent(
            typed.filter(is_too_long)
        ),
    )
    outcomes = run_script(
        reviews,
        schema,
        build_maintenance_script(tables.inbox),
        StoredTable(spark, folder, LOG_TABLE),
        script_id if output_dir else None,
        active_rows=count_if(is_active()),
        title_length=zeroifnull(F.sum(length("dsr_title"))),
    )
    return outcomes.drop("broken")


def build_maintenance_script(inbox: DataFrame) -> list[Statement]:
    """Build statements that load inbox records, update titles and keys, and deactivate reviews."""
    title = col("dsr_title")
    release = col("release_identifier")
    records = constraints.accepted(inbox.distinct(), REVIEW_RECORD)
    return [
        Append(records.select(REVIEW_RECORD.columns)),
        Upsert(
            lambda df: build_review_upserts(df, inbox)
            .filter("differs")
            .select(df.columns)
        ),
        Update({"dsr_title": concat(title, lit(" "), release)}, release.isNotNull()),
        Update({"dsr_title": release}),
        Update({"dsr_id": col("model_id")}),
        Update({"is_active": lit(INACTIVE)}, col("dsr_closure_date").isNotNull()),
    ]


def run_script(
    table: StoredTable,
    schema: TableSchema,
    statements: Sequence[Statement],
    log: StoredTable,
    script_id: str | None = None,
    **metrics: Column,
) -> DataFrame:
    """Run statements in order, continuing past rejections, and return this script's ``log`` rows.

    Each row records the table-wide violation counts the statement would leave, the violated
    constraints (``broken``), and the table's row count and aggregate ``metrics`` afterwards.

    Without a ``script_id``, every call is a new script. With one, the script is idempotent: a rerun
    resumes where it stopped, and reusing the id with different statements raises ``ValueError``.
    """
    table = table.with_constraints(schema)
    script_name = _build_script_name(script_id, statements, table, log)
    labels = [
        f"{script_name}-{statement_no}"
        for statement_no in range(1, len(statements) + 1)
    ]
    is_table_valid = None
    for statement_no, (statement, label) in enumerate(zip(statements, labels), start=1):
        if log.has(label):
            continue
        if is_table_valid is None:
            is_table_valid = not constraints.count_violations(table.read(), schema)
        violations = constraints.Violations()
        if not table.has(label):
            violations = _try_statement(statement, table, label, is_table_valid)
        is_table_valid = is_table_valid or not violations
        counts = asdict(violations)
        violated_constraints = counts.pop("broken")
        log_entry = table.read().agg(
            lit(script_name).alias("script"),
            lit(statement_no).alias("statement_no"),
            *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
            lit(not violations).alias("accepted"),
            lit("; ".join(violated_constraints)).alias("broken"),
            F.count("*").alias("stored_rows"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        log.append(log_entry, label)
    return log.read().filter(col("script") == script_name).drop("script")


def _try_statement(
    statement: Statement, table: StoredTable, label: str, is_table_valid: bool
) -> constraints.Violations:
    """Apply a statement unless the result would violate constraints, and return any violations.

    In a valid table, only written rows can cause violations, and the write itself counts those.
    """
    rules = table.definition().constraints
    if not is_table_valid and (
        violations := constraints.count_violations(statement.result(table), rules)
    ):
        return violations
    try:
        statement.apply(table, label)
    except constraints.WriteRejectedError as error:
        return error.violations
    return constraints.Violations()


def _build_script_name(
    script_id: str | None,
    statements: Sequence[Statement],
    table: StoredTable,
    log: StoredTable,
) -> str:
    """Return the script's write label prefix: its id and a statement hash, or a UUID if no id."""
    if not statements or not re.fullmatch(r"[\w.-]+", script_id or "new"):
        raise ValueError(
            "A script needs statements, and an id of letters, digits, . _ and -."
        )
    if script_id is None:
        return uuid.uuid4().hex
    signatures = "\n".join(statement.signature(table) for statement in statements)
    name = f"{script_id}~{hashlib.sha256(signatures.encode()).hexdigest()[:16]}"
    other_labels = (
        label for label in table.labels() + log.labels() if not label.startswith(name)
    )
    if any(label.startswith(f"{script_id}~") for label in other_labels):
        raise ValueError(
            f"The script {script_id} has run with other statements; use a new id."
        )
    return name
