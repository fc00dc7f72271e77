"""Base classes for streaming jobs, providing a job folder, checkpointing and exactly-once batch semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelkin.sources.scratch import scratch_scope

# These jobs accept arbitrarily late data (no watermark), so state is unbounded and must be kept on disk.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for unset configs, so a query can copy them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Spark cannot coalesce state partitions, and the default of 200 is too many for a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder`` and resumes from them on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers ``every`` interval, e.g. ``"1 minute"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = self.sink(
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        with _state_defaults(self.spark):
            return writer.start()

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


class AppendingJob(StreamJob):
    """An append-only job that writes each row exactly once to a Snappy Parquet table using Spark's file sink."""

    schema: str

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").options(
            path=f"{self.folder}/table", compression="snappy"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")


class UpdatingJob(StreamJob):
    """A job that applies each micro-batch to ``sources.published`` tables, whose writes are idempotent on replay."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._handle)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Spark only commits state as rows are consumed, so consume the whole batch even if a replay skips the writes.
        batch.persist().write.format("noop").mode("append").save()
        try:
            with scratch_scope(self.spark):
                self.apply(batch, batch_id)
        finally:
            batch.unpersist()
