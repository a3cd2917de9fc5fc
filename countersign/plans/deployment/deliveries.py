"""Release file sources for a deployment: the release files table or a directory tree.

``manifest_for`` returns one metadata row per target and file, covering at least the files that the
given cursors require. ``rows_of`` then reads contents only for the files that the run loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lower, xxhash64

from countersign.functions import releases
from countersign.operators.changes import union_all
from countersign.operators.joins import join_summary, might_contain, prefilter
from countersign.plans.deployment.control import START_CURSOR
from countersign.plans.deployment.intake import ReleaseTree
from countersign.plans.deployment.manifest import (
    explode_batch_rows,
    label_files,
    misnamed_files,
    with_outcome,
)
from countersign.plans.deployment.planning import FileOrder
from countersign.plans.deployment.stored_manifest import (
    MANIFEST_COLUMNS,
    StoredManifest,
)
from countersign.schemas import FOLDER_ROW
from countersign.sources.inputs import Inputs
from countersign.sources.scratch import materialize
from countersign.sources.versioned import filter_data_files

_FILE_COLUMNS = ["file_id", "target_id", "folder", "file_name"]


class TableReleaseSource:
    """Release source backed by a table of files with their target, data rows and captured output.

    If a persistent ``folder`` is given, the manifest is stored there by version. Otherwise, each
    run computes outcomes only for the files of the requested versions.
    """

    def __init__(self, tables: Inputs, folder: str | None = None):
        self._files = self._listed = tables.release_files
        self._kept = StoredManifest(tables.spark, folder) if folder else None
        if self._kept:
            self._kept.refresh(tables)

    def manifest_for(self, cursors: DataFrame) -> DataFrame:
        if self._kept:
            return self._kept.of_versions(cursors)
        labelled = label_files(self._files).withColumn(
            "version_no", lower("version_no")
        )
        candidates = labelled.filter(
            (col("label") != "ok") | might_contain(cursors, "version_no")
        )
        self._listed = materialize(with_outcome(candidates).select(MANIFEST_COLUMNS))
        return self._listed

    def misnamed(self) -> DataFrame:
        return self._kept.misnamed() if self._kept else misnamed_files(self._listed)

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Join ``files`` to their data rows, filtering out other files before the shuffle."""
        contents = prefilter(
            self._files.select("file_id", "batch_rows"), files, "file_id"
        )
        return explode_batch_rows(files.join(contents, "file_id"), *files.columns)

    def row_order(self) -> list[Column | str]:
        return ["rank", lower("file_name"), "file_id", "row_no"]


class FolderReleaseSource:
    """Release source backed by a ``ReleaseTree``.

    A file belongs to every target it contains rows for and is never marked as failed.

    Files are pruned by name before reading, leaving those of a requested version that sort after at
    least one cursor, plus the setup files if any target needs them. The tree's audit table still
    lists every file.
    """

    def __init__(self, tree: ReleaseTree):
        self._tree = tree
        self._lines: DataFrame | None = None

    def manifest_for(self, cursors: DataFrame) -> DataFrame:
        files = self._tree.files
        label = col("label")
        order = FileOrder.TEXT
        cursors = materialize(cursors.select("target_id", "version_no", "start_cursor"))
        min_rank = F.min(order.cursor_rank(col("start_cursor"))).alias("lowest")
        min_cursors = cursors.groupBy("version_no").agg(min_rank)
        requested = join_summary(
            files.filter(label == "ok"), min_cursors, ["version_no"], "inner"
        )
        all_started = col("lowest") > START_CURSOR
        is_processed = all_started & (order.rank(col("prefix")) <= col("lowest"))

        selections = [requested.filter(~is_processed), files.filter(col("size") == 0)]
        if not self._tree.control.undeployed().isEmpty():
            selections.append(files.filter(label == "bootstrap"))
        files_to_read = materialize(
            union_all(selections).select(files.columns).distinct()
        )
        self._lines, line_counts = self._tree.take_in(files_to_read, cursors)

        # Keep one unread file as a placeholder so a completed version is not reported as missing.
        placeholders = requested.filter(is_processed).dropDuplicates(["version_no"])
        processed = join_summary(cursors, placeholders, ["version_no"], "inner").select(
            _FILE_COLUMNS[1:]
        )
        ingested = line_counts.filter(label == "ok").select(_FILE_COLUMNS[1:]).dropna()
        outcome = {"failed": lit(False), "message": lit(releases.SUCCESS)}
        return ingested.union(processed).withColumns(
            {"file_id": xxhash64(*_FILE_COLUMNS[1:]), **outcome}
        )

    def misnamed(self) -> DataFrame:
        """Return the misnamed, hidden and nested data files, which are never deployed."""
        null_id = lit(None).cast("bigint")
        invalid = filter_data_files(self._tree.files).filter(
            ~col("label").isin("ok", "bootstrap")
        )
        return invalid.withColumns({"file_id": null_id, "target_id": null_id}).select(
            *_FILE_COLUMNS, "label"
        )

    def rows_of(self, files: DataFrame) -> DataFrame:
        """Join ``files`` to their data rows, reusing the lines read by ``manifest_for``."""
        files_with_path = files.drop("file_id").withColumn(
            "path", concat_ws("/", "folder", "file_name")
        )
        contents = self._lines.select("path", *FOLDER_ROW.columns)
        return files_with_path.join(contents, ["target_id", "path"]).drop("path")

    def row_order(self) -> list[Column | str]:
        return ["rank", "folder", lower("file_name"), "file_id", "row_no"]


ReleaseSource = TableReleaseSource | FolderReleaseSource
