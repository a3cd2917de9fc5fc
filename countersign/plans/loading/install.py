"""Install the sign-off review release: create its tables and publish its reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from countersign.operators.changes import with_audit_columns, union_all
from countersign.plans.loading import maintenance
from countersign.plans.loading.inserts import REVIEW_BUCKETS, create_typed_table
from countersign.plans.reports import signoff, tasks
from countersign.session import run_concurrently
from countersign.sources.inputs import SCHEMAS, Inputs, Source
from countersign.sources.publishing import publish_persistent_views
from countersign.sources.scratch import output_folder
from countersign.sources.stored import StoredTable

# Tables in the release, identified by the input used for their initial load.
RELEASE_TABLES = (
    "reviews",
    "associations",
    "platform_links",
    "child_links",
    "statuses",
    "task_types",
    "implementations",
    "submissions",
)


def install_signoff_release(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    loaded_at: str | None = None,
    buckets: int = REVIEW_BUCKETS,
) -> DataFrame:
    """Install the sign-off tables and publish both reports over them.

    Reviews and links share the same bucketing, so they join without a shuffle. A second pass
    verifies that no steps are pending. Returns each table's row count and, for the two tables that
    the release migrates, the number of affected rows.
    """
    release = SignoffRelease(
        Inputs(spark, source), output_folder(spark, output_dir), buckets
    )
    release.install(loaded_at)
    if reapplied_steps := release.install(loaded_at):
        raise RuntimeError(
            f"These steps did not hold after the install: {reapplied_steps}."
        )
    release.publish_reports(for_good=output_dir is not None)
    return release.summary()


class SignoffRelease:
    """The release's install steps. Each is atomic and idempotent, so an install can be resumed."""

    def __init__(self, inputs: Inputs, folder: str, buckets: int = REVIEW_BUCKETS):
        self.inputs = inputs
        self.buckets = buckets
        self.folder = folder
        self.tables = {
            role: StoredTable(inputs.spark, folder, SCHEMAS[role].name)
            for role in RELEASE_TABLES
        }

    def install(self, loaded_at: str | None = None) -> list[str]:
        """Run pending steps and return their names. Status audit timestamps default to now."""
        valid_statuses = self.inputs.statuses.dropna(subset=["dsr_status"])
        sources = self.inputs.replace(
            statuses=with_audit_columns(valid_statuses, loaded_at)
        )
        create = partial(create_typed_table, buckets=self.buckets)
        create_steps = {
            f"create {table.name}": partial(create, table, SCHEMAS[role], sources[role])
            for role, table in self.tables.items()
        }
        # The label prevents a reinstall from backfilling implementations added after the first run.
        migration_steps = {
            "backfill pre_dsr": partial(
                maintenance.mark_as_preceding_signoff,
                self.tables["implementations"],
                "backfill",
            ),
            "add dsr_acknowledged": partial(
                maintenance.add_acknowledgement, self.tables["submissions"]
            ),
        }
        applied_steps = []
        for steps in (create_steps, migration_steps):
            results = run_concurrently(self.inputs.spark, *steps.values())
            applied_steps += [
                step for step, was_applied in zip(steps, results) if was_applied
            ]
        return applied_steps

    def publish_reports(self, for_good: bool = True) -> None:
        """Publish both reports as persistent views over the installed tables and the other inputs.

        If ``for_good`` is true, running a report on the same inputs does not replace the views.
        """
        inputs = self.inputs if for_good else None
        publish_persistent_views(
            self.inputs, self.folder, signoff.REPORT_VIEW, tasks.REPORT, succeeds=inputs
        )

    def summary(self) -> DataFrame:
        """Read back each installed table and return its total and changed row counts."""
        changed_counts = {
            "implementations": count_if(col("pre_dsr") == "Y"),
            "submissions": count_if(col(maintenance.ACKNOWLEDGED_COLUMN).isNull()),
        }
        return union_all(
            table.read().agg(
                lit(table.name).alias("table_name"),
                count("*").alias("row_count"),
                changed_counts.get(role, lit(None).cast("bigint")).alias(
                    "changed_rows"
                ),
            )
            for role, table in self.tables.items()
        )
