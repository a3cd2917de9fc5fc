"""Release tree ingestion: classify every file and line, and bootstrap new targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, localtimestamp, lower

from countersign.functions.labels import first_matching_label
from countersign.functions.times import clock_text
from countersign.operators.aggregates import first_per_key
from countersign.operators.changes import union_all, update
from countersign.operators.joins import join_summary, prefilter
from countersign.plans.deployment.control import (
    INITIAL_STATE,
    ControlTables,
    resolve_version_requests,
)
from countersign.plans.deployment.manifest import label_files
from countersign.plans.deployment.planning import FileOrder, get_stored_cursors
from countersign.schemas import DEPLOY_STATE, FOLDER_ROW
from countersign.session import run_concurrently
from countersign.sources.records import PermissiveFormat
from countersign.sources.scratch import materialize, output_folder
from countersign.sources.stored import StoredTable
from countersign.sources.trees import FileTree

FILE_AUDIT_TABLE = "release_file_account"
QUARANTINE_TABLE = "quarantined_lines"
SETUP_TABLE = "target_setups"
MISSING_SETUP_TABLE = "targets_without_setup"

# Line categories in priority order. Each line is assigned the first that matches.
LINE_COUNT_COLUMNS = ("bad_lines", "unknown_lines", "pending_lines", "other_lines")


def ingest_release_tree(
    spark: SparkSession,
    root: str,
    targets: DataFrame,
    output_dir: str | None = None,
    requested: str | DataFrame | None = None,
    file_format: str = "json",
    **options: str,
) -> DataFrame:
    """Read every file under ``root``, bootstrap new targets, and return the file audit table.

    No rows are loaded and no cursors advance: ``pending_lines`` counts the lines that
    ``deploy_folders`` would load next. ``targets`` must have the columns of the targets table.
    See ``ReleaseTree`` for details.
    """
    tree = ReleaseTree(
        spark, root, output_folder(spark, output_dir), file_format, **options
    )
    tree.control.enrol(targets)
    tree.take_in(
        tree.files,
        get_stored_cursors(tree.control, resolve_version_requests(targets, requested)),
    )
    return tree.account.read().select(
        "path", "label", *LINE_COUNT_COLUMNS, "targets_set_up"
    )


class ReleaseTree:
    """Directory tree of release files shared by all targets.

    Files are stored as ``<root>/version-X.Y.Z/PREFIX-name`` and contain ``FOLDER_ROW`` records.
    ``files`` lists the whole tree. A file's ``label`` is hidden, nested, or the result of name
    validation: bootstrap, bad_folder, bad_file or ok. Only files labelled ok are deployed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str,
        file_format: str = "json",
        **options: str,
    ):
        self.spark = spark
        self.control = ControlTables(spark, folder)
        self.account = StoredTable(spark, folder, FILE_AUDIT_TABLE)
        self.quarantine = StoredTable(spark, folder, QUARANTINE_TABLE)
        self.setups = StoredTable(spark, folder, SETUP_TABLE)
        self.unprepared = StoredTable(spark, folder, MISSING_SETUP_TABLE)
        self._format = PermissiveFormat(file_format, FOLDER_ROW.struct, options)
        self._tree = FileTree(spark, root)
        exclusion_label = first_matching_label(
            {"hidden": col("hidden"), "nested": col("nested")}
        )
        labelled = label_files(self._tree.files)
        self.files = labelled.withColumns(
            {
                "label": coalesce(exclusion_label, "label"),
                "version_no": lower("version_no"),
            }
        )

    def take_in(
        self, files_to_read: DataFrame, cursors: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Read a subset of ``files`` once, classify their lines, and persist the results.

        Unparsable lines and lines for targets missing from ``cursors`` are quarantined. An
        undeployed target is initialized by the first bootstrap file with a line for it, or reported
        if there is none. The audit table lists all files, with null line counts for unread ones.
        Bootstrapping and quarantining are idempotent, even after an interrupted run.

        Returns the lines and their counts by ``path``, ``target_id`` and category (``fate``).
        """
        lines = materialize(self._tree.read(files_to_read, self._format))
        line_counts = materialize(self._shares(lines, cursors))
        run_concurrently(
            self.spark,
            lambda: self._set_aside(lines, line_counts),
            lambda: self._set_up(line_counts),
        )
        self.account.replace(self._accounted(files_to_read, line_counts))
        return lines, line_counts

    def _shares(self, lines: DataFrame, cursors: DataFrame) -> DataFrame:
        order = FileOrder.TEXT
        is_pending = (
            (col("label") == "ok")
            & (col("version_no") == col("requested"))
            & (order.rank(col("prefix")) > order.cursor_rank(col("start_cursor")))
        )
        conditions = [
            ~col("parsable"),
            col("start_cursor").isNull(),
            is_pending,
            lit(True),
        ]
        start_cursors = cursors.selectExpr(
            "target_id", "version_no AS requested", "start_cursor"
        )
        return (
            lines.groupBy("path", "target_id", "parsable")
            .count()
            .join(self.files, "path")
            .join(start_cursors, "target_id", "left")
            .withColumn(
                "fate", first_matching_label(dict(zip(LINE_COUNT_COLUMNS, conditions)))
            )
            .select(
                "path", "folder", "file_name", "label", "target_id", "fate", "count"
            )
        )

    def _set_aside(self, lines: DataFrame, line_counts: DataFrame) -> None:
        """Quarantine rejected lines, storing each occurrence of a duplicate line exactly once."""
        unknown_targets = (
            line_counts.filter(col("fate") == "unknown_lines")
            .select("target_id")
            .distinct()
        )
        candidates = prefilter(lines.filter("parsable"), unknown_targets, "target_id")
        lines_by_reason = {
            "unparsable": lines.filter(~col("parsable")),
            "unknown_target": join_summary(
                candidates, unknown_targets, ["target_id"], "semi"
            ),
        }
        rejected = union_all(
            rows.select("path", "raw_line", lit(reason).alias("reason"))
            for reason, rows in lines_by_reason.items()
        )
        if not self.quarantine.create_if_absent(rejected):
            new_rows = materialize(rejected.exceptAll(self.quarantine.read()))
            if not new_rows.isEmpty():
                self.quarantine.append(new_rows)

    def _set_up(self, line_counts: DataFrame) -> None:
        """Bootstrap new targets: record the selected setup files, then derive state from them."""
        undeployed = self.control.undeployed()
        candidates = line_counts.filter(col("label") == "bootstrap").select(
            "target_id", "path"
        )
        candidates = candidates.join(undeployed, "target_id", "semi")
        setup_files = first_per_key(candidates, ["target_id"], [lower("path"), "path"])
        self.setups.append_missing(setup_files, ["target_id"])

        initial_values = {name: lit(value) for name, value in INITIAL_STATE.items()}
        initial_values["created_text"] = clock_text(localtimestamp())
        ready_targets = undeployed.join(self.setups.read(), "target_id", "semi")
        if not ready_targets.isEmpty():
            self.control.state.upsert(
                update(ready_targets, initial_values), DEPLOY_STATE.key
            )
        missing_setup = undeployed.select("target_id").join(
            self.setups.read(), "target_id", "anti"
        )
        self.unprepared.replace(missing_setup)

    def _accounted(
        self, ingested_files: DataFrame, line_counts: DataFrame
    ) -> DataFrame:
        pivoted = (
            line_counts.groupBy("path")
            .pivot("fate", list(LINE_COUNT_COLUMNS))
            .sum("count")
        )
        counts_per_file = (
            ingested_files.select("path")
            .join(pivoted, "path", "left")
            .fillna(0, LINE_COUNT_COLUMNS)
        )
        setup_counts = (
            self.setups.read().groupBy("path").agg(count("*").alias("targets_set_up"))
        )
        return (
            self.files.select("path", "label", "size")
            .join(counts_per_file, "path", "left")
            .join(setup_counts, "path", "left")
            .fillna(0, ["targets_set_up"])
        )
