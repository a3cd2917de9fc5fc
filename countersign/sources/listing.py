"""Recursively list a folder's files into a DataFrame, including hidden and empty files.

Large trees on a mounted file system are listed breadth-first on the executors: some tasks list each
level's folders, then the paths are repartitioned evenly so that all tasks share the stat calls.
This avoids skew when one folder holds a large share of the files. Python workers cannot access
other Hadoop file systems, so the driver lists those in batches.
"""

from __future__ import annotations

import os
import stat
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countersign.operators.changes import union_all
from countersign.sources.folders import list_paths, escape_glob, get_filesystem_and_path
from countersign.sources.scratch import materialize_batches, materialize

# Below this file count, listing on the driver is faster than starting a Spark job.
_FEW_FILES = 4_096
# Maximum number of paths that a process holds in memory at a time.
_NAMES_AT_ONCE = 100_000
# Hadoop writes checksum sidecar files on mounted file systems and omits them from its listings.
_CHECKSUM_FILE_PATTERN = r"/\.([^/]*\.)?crc\z"
_LISTING_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})


def list_files(spark: SparkSession, root: str, entries: str = "*") -> DataFrame:
    """Return the relative ``path`` and ``size`` of files under the ``entries`` glob in ``root``.

    Symlinks are followed. Broken symlinks and files deleted during the listing are skipped.
    """
    pattern = f"{escape_glob(root)}/{entries}"
    file_system, hadoop_path = get_filesystem_and_path(spark, str(root))
    uri = file_system.makeQualified(hadoop_path).toUri()
    files = _list_hadoop_files(spark, pattern)
    first_batch = list(islice(files, _FEW_FILES))
    if len(first_batch) < _FEW_FILES or uri.getScheme() != "file":
        return _create_listing_df(spark, chain(first_batch, files))
    root_entries = (
        {"path": path.rpartition("/")[2]} for path in list_paths(spark, pattern)
    )
    return union_all(
        _list_files_by_level(uri.getPath(), _create_listing_df(spark, root_entries))
    )


def batched(items: Iterator, size: int) -> Iterator[list]:
    """Yield batches of ``size`` items. The last batch may be smaller."""
    while batch := list(islice(items, size)):
        yield batch


def _list_hadoop_files(spark: SparkSession, pattern: str) -> Iterator[dict]:
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)

    def walk(statuses: Iterable, prefix: str) -> Iterator[dict]:
        for status in statuses:
            entry = status.getPath()
            path = prefix + entry.getName()
            if status.isDirectory():
                yield from walk(file_system.listStatus(entry), f"{path}/")
            else:
                yield {"path": path, "size": status.getLen()}

    return walk(file_system.globStatus(hadoop_path) or [], "")


def _create_listing_df(spark: SparkSession, files: Iterator[dict]) -> DataFrame:
    tables = (
        pa.Table.from_pylist(batch, _LISTING_SCHEMA)
        for batch in batched(files, _NAMES_AT_ONCE)
    )
    listing_df = materialize_batches(spark, map(spark.createDataFrame, tables))
    return listing_df or spark.createDataFrame(_LISTING_SCHEMA.empty_table())


def _list_files_by_level(base_path: str, names: DataFrame) -> Iterator[DataFrame]:
    """Traverse the paths in ``names`` breadth-first, yielding a DataFrame of files per level."""
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        level_df = materialize(
            _stat_paths(base_path, names.repartition(num_partitions, "path"))
        )
        yield level_df.filter(col("size").isNotNull())
        folders_df = level_df.filter(col("size").isNull())
        if folders_df.isEmpty():
            return
        names = _list_children(
            base_path, folders_df.repartition(num_partitions, "path")
        )


def _stat_paths(base_path: str, names: DataFrame) -> DataFrame:
    """Return each ``path`` with its ``size``, which is null for folders."""

    def stat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for path in batch["path"].to_pylist():
                with suppress(FileNotFoundError):
                    status = os.stat(f"{base_path}/{path}")
                    size = None if stat.S_ISDIR(status.st_mode) else status.st_size
                    records.append({"path": path, "size": size})
            yield pa.RecordBatch.from_pylist(records, _LISTING_SCHEMA)

    return names.mapInArrow(stat_batches, "path string, size bigint")


def _list_children(base_path: str, folders_df: DataFrame) -> DataFrame:
    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            with os.scandir(f"{base_path}/{folder}") as entries:
                paths = (f"{folder}/{entry.name}" for entry in entries)
                while path_batch := list(islice(paths, _NAMES_AT_ONCE)):
                    yield pa.record_batch({"path": path_batch})

    return folders_df.mapInArrow(scan_folders, "path string").filter(
        ~col("path").rlike(_CHECKSUM_FILE_PATTERN)
    )
