"""Physical layouts for stored tables: unpartitioned, partitioned, or bucketed and sorted."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, regexp_extract, zeroifnull
from pyspark.sql.types import StructType

from countersign.operators.changes import union_all
from countersign.session import create_sibling_session
from countersign.sources.folders import absolute_path, combine_globs
from countersign.sources.views import register_external_table

# The column that partitioned tables are partitioned by on disk.
PARTITION_COLUMN = "stored_part"


@dataclass(frozen=True)
class Layout:
    """The default layout, which writes rows without repartitioning them."""

    def arrange(self, df: DataFrame, prepartitioned: bool) -> DataFrame:
        """Distribute rows across write tasks, unless they are ``prepartitioned``."""
        return df

    def save(self, spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
        """Write the output of ``arrange`` to a new folder."""
        writer.parquet(folder)

    def scan(
        self, spark: SparkSession, patterns: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read folders that were written with this layout."""
        return spark.read.schema(schema).parquet(*patterns)

    def register(
        self,
        spark: SparkSession,
        name: str,
        patterns: Sequence[str],
        schema: StructType,
    ) -> list[str]:
        """Register the folders as external tables whose names begin with ``name``."""
        return [register_external_table(spark, name, combine_globs(patterns), schema)]


@dataclass(frozen=True)
class Partitioned(Layout):
    """A layout partitioned by an integer SQL ``expression`` modulo ``parts``.

    Updates rewrite, and lookups read, only the relevant partitions. The partition count is bounded
    regardless of the data, and a large partition is written by multiple tasks.
    """

    expression: str
    parts: int

    def part(self) -> Column:
        """Return each row's partition value, treating null as 0."""
        return pmod(zeroifnull(expr(self.expression)), lit(self.parts)).cast("int")

    def arrange(self, df: DataFrame, prepartitioned: bool) -> DataFrame:
        df = df.withColumn(PARTITION_COLUMN, self.part())
        return df if prepartitioned else df.hint("rebalance", PARTITION_COLUMN)

    def save(self, spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
        writer.partitionBy(PARTITION_COLUMN).parquet(folder)

    def scan(
        self, spark: SparkSession, patterns: Sequence[str], schema: StructType
    ) -> DataFrame:
        return union_all(
            spark.read.schema(schema).parquet(pattern) for pattern in patterns
        )

    def register(
        self,
        spark: SparkSession,
        name: str,
        patterns: Sequence[str],
        schema: StructType,
    ) -> list[str]:
        table_names = [f"{name}_{index}" for index in range(len(patterns))]
        for table_name, pattern in zip(table_names, patterns):
            if not spark.catalog.tableExists(table_name):
                register_external_table(
                    spark, table_name, pattern, schema, partitioned_by=PARTITION_COLUMN
                )
        return table_names


@dataclass(frozen=True)
class Clustered(Layout):
    """A layout bucketed and sorted by ``column``. Each write adds one file per bucket.

    Tables with the same bucket count and key type join and group on the key without a shuffle.
    A key lookup reads one bucket, and only the row groups whose min/max range covers the value.
    """

    column: str
    buckets: int

    def arrange(self, df: DataFrame, prepartitioned: bool) -> DataFrame:
        if prepartitioned:
            # Spark skips this shuffle if the bucketed scan's partitioning is preserved.
            return _force_bucketed_scan(df).repartition(self.buckets, self.column)
        return df.repartitionById(
            self.buckets, pmod(F.hash(self.column), lit(self.buckets))
        )

    def save(self, spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
        writer = writer.bucketBy(self.buckets, self.column).sortBy(self.column)
        # Spark reads the table back after saving it, and must not treat its path as a glob.
        options = {"maxRecordsPerFile": "0", "__globPaths__": "false"}
        with _temporary_table_name(spark) as name:
            writer.saveAsTable(
                name, "parquet", path=absolute_path(spark, folder), **options
            )

    def scan(
        self, spark: SparkSession, patterns: Sequence[str], schema: StructType
    ) -> DataFrame:
        with _temporary_table_name(spark) as name:
            return spark.table(*self.register(spark, name, patterns, schema))

    def register(
        self,
        spark: SparkSession,
        name: str,
        patterns: Sequence[str],
        schema: StructType,
    ) -> list[str]:
        by_column = f"BY (`{self.column}`)"
        clause = f"CLUSTERED {by_column} SORTED {by_column} INTO {self.buckets} BUCKETS"
        return [
            register_external_table(
                spark, name, combine_globs(patterns), schema, clause
            )
        ]

    def places(self) -> dict[str, Column]:
        """Return a scanned row's bucket number and row number within its file, both 1-based."""
        bucket = regexp_extract("_metadata.file_name", r"_([0-9]+)\.", 1).cast("int")
        return {"part_no": bucket + 1, "row_no": col("_metadata.row_index") + 1}


LAYOUTS = {layout.__name__: layout for layout in (Layout, Partitioned, Clustered)}


def _force_bucketed_scan(df: DataFrame) -> DataFrame:
    """Return ``df`` in a session that scans with one task per bucket, even if no join needs it."""
    session = create_sibling_session(df.sparkSession)
    name = f"countersign_rows_{uuid.uuid4().hex}"
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    df.createGlobalTempView(name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{name}"
        )
    finally:
        session.catalog.dropGlobalTempView(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Bucketing requires a catalog table."""
    name = f"countersign_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
