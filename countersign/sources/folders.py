"""Path, glob and small text file utilities for any file system that Spark can read."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "365000d"


def escape_glob(path: str) -> str:
    """Escape glob characters. Spark treats paths as globs on read but as literals on write."""
    return re.sub(r"[\[\]{}*?]", r"\\\g<0>", str(path))


def unescape_glob(pattern: str) -> str:
    """Return the original path from a pattern produced by ``escape_glob``."""
    return re.sub(r"\\([\[\]{}*?])", r"\1", pattern)


def combine_globs(patterns: Sequence[str]) -> str:
    """Combine escaped paths that share a parent folder into one glob pattern."""
    if len(patterns) == 1:
        return patterns[0]
    names = (pattern.rpartition("/")[2].replace(",", r"\,") for pattern in patterns)
    return f"{patterns[0].rpartition('/')[0]}/{{{','.join(names)}}}"


def absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path or glob, so the catalog does not resolve it against its warehouse."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def canonical_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path with symlinks and mount points resolved."""
    file_system, hadoop_path = get_filesystem_and_path(spark, str(path))
    hadoop_path = file_system.makeQualified(hadoop_path)
    missing_parts = []
    if hadoop_path.toUri().getScheme() != "file":
        while not file_system.exists(hadoop_path):
            missing_parts.insert(0, hadoop_path.getName())
            hadoop_path = hadoop_path.getParent()
        hadoop_path = file_system.resolvePath(hadoop_path)
    if hadoop_path.toUri().getScheme() == "file":
        return "file:" + os.path.realpath(
            os.path.join(hadoop_path.toUri().getPath(), *missing_parts)
        )
    return "/".join([hadoop_path.toString().rstrip("/"), *missing_parts])


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, or an empty list if its folder does not exist."""
    if not (statuses := _glob_status(spark, pattern)):
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of three per path.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(joined.split("\0"))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    return len(_glob_status(spark, pattern)) > 0


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    file_system, hadoop_path = get_filesystem_and_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or []
