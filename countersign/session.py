"""Spark sessions and the settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# By default, AQE does not split a skewed join partition if that would add a shuffle.
# One key may hold a third of a table here, so the extra shuffle is always the cheaper choice.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Startup-only settings that reduce planning time: disable Python call site capture for
# expressions, and share one codegen cache large enough for a whole job.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Spark builds a verbose plan description after each stage, even with the UI and event log off.
_NO_UI_SETTINGS = {"spark.sql.ui.explainMode": "simple"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with skew join optimization enabled by default.

    If ``master`` is omitted, it is taken from spark-submit.
    """
    builder = SparkSession.builder.appName("countersign")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    set_defaults(spark, SKEW_SETTINGS)
    event_log_enabled = (
        spark.conf.get("spark.eventLog.enabled", "false").lower() == "true"
    )
    if spark.sparkContext.uiWebUrl is None and not event_log_enabled:
        set_defaults(spark, _NO_UI_SETTINGS)
    return spark


def create_sibling_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and catalog, but separate temporary views."""
    sibling = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            sibling.conf.set(name, value)
    return sibling


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for name in applied_keys:
            spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all of them, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
