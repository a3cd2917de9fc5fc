"""Distribute this package to executors so they can import it without installing it."""

from __future__ import annotations

import shutil
import threading
from collections.abc import Callable
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

import countersign

_PACKAGE_DIR = Path(countersign.__file__).parent
_SHIP_LOCK = threading.Lock()


def with_shipped_package(func: Callable) -> Callable:
    """Ship this package with ``addPyFile`` once per SparkContext and return ``func`` unchanged."""
    sc = SparkSession.active().sparkContext
    with _SHIP_LOCK:
        if not any(path.endswith(f"/{_PACKAGE_DIR.name}.zip") for path in sc.listFiles):
            # Spark serves files in this directory to the executors and deletes it on exit.
            archive_base = (
                f"{SparkFiles.getRootDirectory()}/library/{_PACKAGE_DIR.name}"
            )
            sc.addPyFile(
                shutil.make_archive(
                    archive_base, "zip", _PACKAGE_DIR.parent, _PACKAGE_DIR.name
                )
            )
    return func
