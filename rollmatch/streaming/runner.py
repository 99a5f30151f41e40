"""Utilities for reading landing directories as streams and managing a job's streaming queries."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollmatch.schemas import TABLE_SCHEMAS
from rollmatch.sources.folders import Folder
from rollmatch.sources.scratch import is_local_mode, scratch_path, scratch_scope

REPLAY_BATCHES = 3

# Late data must always be processed, so there is no watermark to evict state. The state holds one
# small row per result key, so use RocksDB to keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files landing in `path` as a stream, using the declared schema of `table_name`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def replay_as_stream(
    df: DataFrame, table_name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    landing_path = scratch_path(spark, table_name)
    df.repartition(num_batches * spark.sparkContext.defaultParallelism).write.parquet(
        landing_path
    )
    num_files = len(Folder(spark, landing_path).children("part-"))
    return read_parquet_stream(
        spark,
        landing_path,
        table_name,
        files_per_batch=math.ceil(num_files / num_batches),
    )


@dataclass(frozen=True)
class StreamTarget:
    """Base path for a streaming job's tables and checkpoints, and its trigger interval.

    If `every` is set (e.g. "1 minute"), the job keeps running at that interval. Otherwise it processes
    the available data and stops. Restarting with the same `path` resumes from the checkpoints.
    """

    path: str
    every: str | None = None

    def append(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append each row of a stream exactly once to the Parquet table `<path>/<name>`."""
        writer = df.writeStream.format("parquet").option("path", f"{self.path}/{name}")
        return self._start(name, writer)

    def update(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new and updated rows to `write_batch`, which must be idempotent."""
        spark = df.sparkSession

        def process_batch(changes: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                write_batch(changes, batch_id)

        with _use_state_store_defaults(spark):
            return self._start(
                name, df.writeStream.outputMode("update").foreachBatch(process_batch)
            )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_path = f"{self.path}/checkpoints/{name}"
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them when it starts."""
    settings = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and these partitions are never coalesced.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamingJob:
    """A job's running queries and a `read` callable that returns its current result."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result."""
        self.wait()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
