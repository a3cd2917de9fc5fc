"""Scratch tables, stored in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from countersign.session import is_local
from countersign.sources.folders import escape_glob, get_filesystem_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared checkpoint folder."""
    return f"{_shared_root(spark)}/countersign-{spark.sparkContext.applicationId}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path for this application that every executor can access."""
    return f"{application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output folder: ``output_dir`` if set, otherwise a new scratch folder."""
    return output_dir or scratch_folder(spark, "output")


def materialize(
    df: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, in another session if one is given.

    This truncates the lineage, freezes non-deterministic values, and gives the planner accurate
    sizes and column pruning downstream. ``options`` are passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    return _written(df, spark, scratch_folder(spark, "table"), **options)


@contextmanager
def materialized(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table when the ``with`` block exits."""
    folder = scratch_folder(spark, "table")
    try:
        yield _written(df, spark, folder)
    finally:
        file_system, hadoop_path = get_filesystem_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize_batches(
    spark: SparkSession, parts: Iterable[DataFrame]
) -> DataFrame | None:
    """Append each batch to one scratch table and return it, or None if there are no batches."""
    folder = scratch_folder(spark, "table")
    schema = None
    for batch_df in parts:
        batch_df.write.mode("append").parquet(folder)
        schema = batch_df.schema
    return schema and spark.read.schema(schema).parquet(escape_glob(folder))


def _written(
    df: DataFrame, spark: SparkSession, folder: str, **options: str
) -> DataFrame:
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="countersign-"))
    return context.getCheckpointDir()
