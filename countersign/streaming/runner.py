"""Exactly-once streaming sinks and a runner that processes all available input."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from countersign.session import is_local, temporary_defaults
from countersign.sources.scratch import materialized, output_folder
from countersign.sources.stored import StoredTable

# Input size limit per micro-batch, which bounds the work repeated after a failure.
BATCH_BYTES = 64 << 30

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write, just for one metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TableStream:
    """A stream that writes to a table and checkpoints inside the table's directory.

    Each micro-batch is one labelled write, so replaying it after a restart is idempotent. Rows are
    upserted if ``keys`` is set, and appended otherwise. ``finish`` transforms a micro-batch into
    the rows to store; it runs as an ordinary batch query and may read the table. ``aside`` routes
    rows that ``finish`` omits to side-output tables, each derived from the same materialized batch.
    """

    rows: DataFrame
    table: StoredTable
    keys: Sequence[str] = ()
    finish: Callable[[DataFrame], DataFrame] | None = None
    aside: Mapping[StoredTable, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )

    def start(self) -> StreamingQuery:
        """Start a query that processes all currently available files."""
        return (
            self.rows.writeStream.outputMode("update" if self.keys else "append")
            .foreachBatch(self._write_once)
            .option("checkpointLocation", f"{self.table.path}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    def create_table_if_absent(self) -> None:
        """Create an empty table for downstream readers if no data has arrived yet."""
        if not self.table.exists():
            self._write(self.table.spark.createDataFrame([], self.rows.schema), None)

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.table.has(label):
            # The batch is already committed, but it must be consumed for the state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._write(batch_df, label)

    def _write(self, batch_df: DataFrame, label: str | None) -> None:
        if self.finish:
            with materialized(batch_df, self.table.spark) as materialized_df:
                for table, transform in self.aside.items():
                    table.append(transform(materialized_df), label)
                self._store(self.finish(materialized_df), label)
        else:
            self._store(batch_df, label)

    def _store(self, df: DataFrame, label: str | None) -> None:
        if self.keys:
            self.table.upsert(df, self.keys, label)
        else:
            self.table.append(df, label)


def job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return a streaming job's output directory, which isolates its tables from other jobs."""
    return f"{output_folder(spark, output_dir)}/{job_name}"


def run_available_now(
    main_stream: TableStream, *other_streams: TableStream
) -> DataFrame:
    """Run streams concurrently over all available files and return the main stream's table."""
    spark = main_stream.table.spark
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions cannot be coalesced, and 200 state stores would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    running: list[tuple[TableStream, StreamingQuery]] = []
    try:
        with temporary_defaults(spark, settings):
            for stream in (main_stream, *other_streams):
                running.append((stream, stream.start()))
        for stream, query in running:
            query.awaitTermination()
            stream.create_table_if_absent()
    finally:
        for _, query in running:
            query.stop()
    return main_stream.table.read()
