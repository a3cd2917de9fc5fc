"""Incremental, per-review refresh of the stored sign-off report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from countersign.operators.changes import union_all
from countersign.operators.joins import prefilter
from countersign.operators.keys import KeySequence
from countersign.plans.loading.inbox import build_review_upserts
from countersign.plans.reports.dependencies import SourceDigests, find_affected_reviews
from countersign.plans.reports.signoff import COLUMNS, VIEW_NAME, build_signoff_report
from countersign.schemas import WIDE_ID_TYPE
from countersign.session import run_concurrently
from countersign.sources.definitions import TableDefinition
from countersign.sources.inputs import Inputs, Source
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import StoredTable

_REVIEW_KEYED_TABLES = ("reviews", "associations", "platform_links", "child_links")


def signoff_report_refresh(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Apply incoming review changes to a stored sign-off report and return a change summary.

    The report is created first if ``output_dir`` has none. Changes to link and lookup tables also
    propagate to their reviews, so the result matches a full rebuild. Returns one row per review
    whose rows changed. The refresh is idempotent: a rerun returns no rows and writes nothing.
    """
    tables = Inputs(spark, source)
    folder = output_folder(spark, output_dir)
    report = StoredReport(spark, folder)

    def rebuild_changed() -> IncrementalRebuild | None:
        return report.rebuild(tables.replace(reviews=_merge_reviews(tables)))

    return report.take_in(report.create_if_absent(tables, meanwhile=rebuild_changed))


@dataclass(frozen=True)
class IncrementalRebuild:
    """The ``changed`` source keys, the affected ``reviews``, and their recomputed ``rows``."""

    changed: DataFrame
    reviews: DataFrame
    rows: DataFrame


class StoredReport:
    """The sign-off report persisted in a folder, together with digests of its source data."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, folder, VIEW_NAME)
        self._digests = SourceDigests(
            StoredTable(spark, folder, f"{VIEW_NAME}_sources")
        )

    def create_if_absent(
        self,
        tables: Inputs,
        meanwhile: Callable[[], IncrementalRebuild | None] = lambda: None,
    ) -> IncrementalRebuild | None:
        """Build the full report if it does not exist, and return the result of ``meanwhile``.

        ``rebuild`` needs only the digests, so ``meanwhile`` can run it concurrently with the build.
        """
        if self.table.exists():
            return meanwhile()
        # Overwrite digests left by an interrupted run first, as they may describe different inputs.
        if has_stale_digests := self._digests.table.exists():
            self._digests.record_all(tables)

        def build_full_report() -> None:
            report_df = build_signoff_report(tables).withColumn(
                "model_id", col("model_id").cast(WIDE_ID_TYPE)
            )
            self.table.create_if_absent(
                report_df, TableDefinition(sequence=KeySequence("view_id"))
            )

        def record_digests_and_rebuild() -> IncrementalRebuild | None:
            if not has_stale_digests:
                self._digests.record_all(tables)
            return meanwhile()

        _, rebuild = run_concurrently(
            tables.spark, build_full_report, record_digests_and_rebuild
        )
        return rebuild

    def refresh(self, tables: Inputs) -> DataFrame:
        """Rebuild the reviews affected by changes since the last refresh and return the diff."""
        return self.take_in(self.rebuild(tables))

    def rebuild(self, tables: Inputs) -> IncrementalRebuild | None:
        """Compute the rows that a refresh would write, or return None if no source has changed."""
        if not self._digests.table.exists():
            review_keys = (
                self.table.read()
                .selectExpr("'reviews' AS role", "dsr_id AS key")
                .distinct()
            )
            self._digests.forget(review_keys)
        changes = self._digests.changed_keys(tables)
        if changes is None:
            return None

        def rebuild_affected() -> IncrementalRebuild:
            review_ids = materialize(find_affected_reviews(changes, tables))
            filtered_dfs = (
                _filter_by_reviews(tables[role], review_ids)
                for role in _REVIEW_KEYED_TABLES
            )
            materialized_dfs = run_concurrently(
                tables.spark, *(partial(materialize, df) for df in filtered_dfs)
            )
            filtered_tables = tables.replace(
                **dict(zip(_REVIEW_KEYED_TABLES, materialized_dfs))
            )
            return IncrementalRebuild(
                changes, review_ids, materialize(build_signoff_report(filtered_tables))
            )

        # Invalidate first, so after an interrupted run these keys count as changed for any value.
        _, rebuild = run_concurrently(
            tables.spark, lambda: self._digests.forget(changes), rebuild_affected
        )
        return rebuild

    def take_in(self, rebuild: IncrementalRebuild | None) -> DataFrame:
        """Upsert the rebuilt rows of changed reviews and return the ``compare_reports`` diff.

        Upserted rows get new ``view_id`` values from the table's sequence. The ids stay unique but
        have gaps, since renumbering would rewrite the whole report.
        """
        stored_df = self.table.read()
        if rebuild is None:
            return compare_reports(stored_df.limit(0), stored_df.limit(0))
        old_df = _filter_by_reviews(stored_df, rebuild.reviews)
        differences = materialize(compare_reports(old_df, rebuild.rows))
        if not differences.isEmpty():
            report = self.table.with_sequence("view_id")
            view_id = col("view_id") + (report.definition().sequence.next_key - 1)
            report.upsert(
                rebuild.rows.join(differences, "dsr_id", "semi").withColumn(
                    "view_id", view_id
                ),
                ["dsr_id"],
                removed=differences.filter(col("rows_after") == 0),
            )
        self._digests.record(rebuild.changed)
        return differences


def compare_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two reports per review as multisets of rows, ignoring ``view_id``."""
    before, after = col("before"), col("after")
    combined_df = old_df.select(*COLUMNS, lit(True).alias("is_old")).union(
        new_df.select(*COLUMNS, lit(False))
    )
    row_counts = combined_df.groupBy(*COLUMNS).agg(
        count_if(col("is_old")).alias("before"), count_if(~col("is_old")).alias("after")
    )
    totals = row_counts.groupBy("dsr_id").agg(
        F.sum(before).alias("rows_before"),
        F.sum(after).alias("rows_after"),
        F.sum(before - least(before, after)).alias("rows_removed"),
        F.sum(after - least(before, after)).alias("rows_added"),
    )
    return totals.filter(col("rows_removed") + col("rows_added") > 0)


def _filter_by_reviews(df: DataFrame, review_ids: DataFrame) -> DataFrame:
    """Filter ``df`` to the given reviews, pruning most other rows before the shuffle."""
    cast_id = col("dsr_id").try_cast(df.schema["dsr_id"].dataType)
    candidates = prefilter(df, review_ids.withColumn("dsr_id", cast_id), "dsr_id")
    return candidates.join(review_ids, "dsr_id", "semi")


def _merge_reviews(tables: Inputs) -> DataFrame:
    # Associations hold 64-bit review ids, so a review whose id overflows cannot have a report row.
    upserts = build_review_upserts(tables.reviews, tables.inbox).filter("differs")
    upserts = upserts.withColumn("dsr_id", col("dsr_id").try_cast("bigint"))
    upserts = materialize(
        upserts.dropna(subset=["dsr_id"]).select(tables.reviews.columns)
    )
    # Prefilter so that only reviews that might match an upsert are shuffled for the anti join.
    non_candidates = prefilter(tables.reviews, upserts, "dsr_id", "anti")
    false_positives = prefilter(tables.reviews, upserts, "dsr_id").join(
        upserts, "dsr_id", "anti"
    )
    return union_all([upserts, non_candidates, false_positives])
