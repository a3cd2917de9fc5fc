"""List all files under a folder as a DataFrame, and read a selected subset of them.

Spark's readers skip empty files, as well as files and folders whose names begin with a dot or an
underscore. A ``FileTree`` lists and reads them too, on any file system that Spark supports.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    url_decode,
    when,
)

from countersign.operators.joins import might_contain
from countersign.sources.folders import (
    UNLIMITED_FILE_AGE,
    glob_exists,
    escape_glob,
    get_filesystem_and_path,
)
from countersign.sources.listing import list_files, batched
from countersign.sources.records import FileFormat
from countersign.sources.scratch import materialize_batches

# Names that Spark treats as hidden, at any depth of a path.
_HIDDEN = r"(^|/)(\.|_[^/=]*(/|\z))|\._COPYING_(/|\z)"
# Spark infers a file's compression codec from its extension, if it has one.
_EXTENSION = re.compile(r"(?<=[^/])\.[A-Za-z0-9]+\Z|\Z")
# Number of hidden files that the driver mounts per batch.
_MOUNTS_AT_ONCE = 1_000


class FileTree:
    """A recursive file listing of the entries of ``root`` that match a glob pattern.

    ``files`` holds each file's ``path`` relative to the root, ``size``, top-level ``folder`` (null
    in the root itself), ``file_name``, and whether it is ``hidden`` or ``nested`` in a subfolder.
    """

    def __init__(self, spark: SparkSession, root: str, entries: str = "*"):
        self.spark = spark
        self._pattern = f"{escape_glob(root)}/{entries}"
        file_system, root_path = get_filesystem_and_path(spark, str(root))
        self._root = file_system.makeQualified(root_path)

        segments = split("path", "/")
        self.files = list_files(spark, root, entries).withColumns(
            {
                "folder": when(size(segments) > 1, segments[0]),
                "file_name": element_at(segments, -1),
                "hidden": col("path").rlike(_HIDDEN),
                "nested": size(segments) > 2,
            }
        )

    def read(self, files_df: DataFrame, file_format: FileFormat) -> DataFrame:
        """Read a subset of ``files``, adding each row's ``path``. Other files are rarely opened."""
        files_df = files_df.filter(col("size") > 0)
        visible_paths_df = files_df.filter(~col("hidden")).select("path")
        df = self._scan(file_format).filter(might_contain(visible_paths_df, "path"))
        df = df.join(visible_paths_df, "path", "semi").select(df.columns)

        hidden_paths = files_df.filter("hidden").select("path").toLocalIterator()
        path_batches = batched((path for (path,) in hidden_paths), _MOUNTS_AT_ONCE)
        hidden_df = materialize_batches(
            self.spark,
            (self._read_mounted(batch, file_format) for batch in path_batches),
        )
        return file_format.finish(df.unionByName(hidden_df) if hidden_df else df)

    def read_visible(self, file_format: FileFormat) -> DataFrame:
        """Read all non-hidden files, adding each row's ``path``."""
        return file_format.finish(self._scan(file_format))

    def stream(self, file_format: FileFormat) -> DataFrame:
        """Like ``read_visible``, but stream the files as they arrive."""
        reader = file_format.prepare(self.spark.readStream)
        df = reader.options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        ).load(self._pattern)
        return file_format.finish(df.withColumn("path", self._own_path()))

    def _scan(self, file_format: FileFormat) -> DataFrame:
        reader = file_format.prepare(self.spark.read).option(
            "recursiveFileLookup", "true"
        )
        df = reader.load(
            [self._pattern] if glob_exists(self.spark, self._pattern) else []
        )
        return df.withColumn("path", self._own_path())

    def _own_path(self) -> Column:
        root_pattern = f"^[^/]*(//[^/]*)?(/[^/]+){{{self._root.depth()}}}/"
        encoded_path = regexp_replace("_metadata.file_path", root_pattern, "")
        # A '+' in a path is literal, but url_decode would decode it as a space.
        return url_decode(replace(encoded_path, lit("+"), lit("%2B")))

    def _read_mounted(self, paths: list[str], file_format: FileFormat) -> DataFrame:
        """Read hidden files in place on the executors, via numbered Hadoop ViewFS mount points."""
        reader = file_format.prepare(self.spark.read).option(
            "fs.viewfs.impl.disable.cache", "true"
        )
        aliases = [
            f"{index}{_EXTENSION.search(path)[0]}" for index, path in enumerate(paths)
        ]
        for alias, path in zip(aliases, paths):
            target_uri = (
                get_filesystem_and_path(self.spark, f"{self._root.toString()}/{path}")[
                    1
                ]
                .toUri()
                .toString()
            )
            reader = reader.option(
                f"fs.viewfs.mounttable.hidden.link./{alias}", target_uri
            )
        df = reader.load([f"viewfs://hidden/{alias}" for alias in aliases])
        mount_index = substring_index("_metadata.file_name", ".", 1).cast("int")
        path_lookup = pa.table({"_mount": range(len(paths)), "path": paths})
        path_lookup_df = broadcast(self.spark.createDataFrame(path_lookup))
        return (
            df.withColumn("_mount", mount_index)
            .join(path_lookup_df, "_mount")
            .drop("_mount")
        )
