"""Read data files delivered in version folders: ``<root>/version-X.Y.Z/...``."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, split
from pyspark.sql.types import StructType

from countersign.functions.labels import first_matching_label
from countersign.sources.records import FileFormat
from countersign.sources.trees import FileTree

_log = logging.getLogger(__name__)

# Success markers and checksum files that writers create alongside data files.
_METADATA_FILE_PATTERN = r"^(_SUCCESS|\..*\.crc)\z"


class HiddenFilesError(ValueError):
    """Raised when a version folder contains hidden files, which may be incomplete or withheld."""


def version_tree(spark: SparkSession, root: str, version: str = "*") -> FileTree:
    """List the files of one or all versions. Only matching folders are listed, ignoring case."""

    def to_case_insensitive_glob(match: re.Match) -> str:
        return f"[{match[0].lower()}{match[0].upper()}]"

    return FileTree(
        spark, root, re.sub("[A-Za-z]", to_case_insensitive_glob, f"version-{version}")
    )


def read_version_folders(
    spark: SparkSession,
    root: str,
    file_format: str,
    schema: StructType,
    version: str = "*",
    with_hidden: bool = False,
    **options: str,
) -> DataFrame:
    """Read every file of a ``version_tree``, tagging rows with ``folder`` and ``source_file``.

    A malformed row fails the read, unless ``options`` sets another ``mode``. Empty files are
    logged. Hidden files raise ``HiddenFilesError``, unless ``with_hidden`` is set to include them.
    """
    tree = version_tree(spark, root, version)
    skipped_summary_df = (
        overlooked_files(tree.files).groupBy("label").agg(F.count("*"), F.min("path"))
    )
    for label, count, example_path in skipped_summary_df.collect():
        if label == "hidden" and not with_hidden:
            raise HiddenFilesError(
                f"Rename, move or ask for {count} hidden files such as {example_path}."
            )
        _log.warning("%s has %d %s files, such as %s", root, count, label, example_path)
    strict_format = FileFormat(file_format, schema, options)
    df = (
        tree.read(filter_data_files(tree.files), strict_format)
        if with_hidden
        else tree.read_visible(strict_format)
    )
    return with_source_columns(df)


def filter_data_files(files_df: DataFrame) -> DataFrame:
    """Exclude success markers and checksum files from a file listing."""
    return files_df.filter(~col("file_name").rlike(_METADATA_FILE_PATTERN))


def overlooked_files(files_df: DataFrame) -> DataFrame:
    """Return the ``path`` and ``label`` (hidden or empty) of data files that Spark would skip."""
    label = first_matching_label({"hidden": col("hidden"), "empty": col("size") == 0})
    return filter_data_files(files_df).select("path", label.alias("label")).dropna()


def with_source_columns(df: DataFrame) -> DataFrame:
    """Replace ``path`` with its top-level ``folder`` and its file name, ``source_file``."""
    segments = split("path", "/")
    source_columns = {"folder": segments[0], "source_file": element_at(segments, -1)}
    return df.withColumns(source_columns).drop("path")
