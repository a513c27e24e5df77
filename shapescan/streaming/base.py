"""Base class for streaming jobs: an output directory for results and checkpoints, and the run modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shapescan.plans.staging import scratch_scope
from shapescan.sources.stores import VersionedTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_HEAP = "HDFSBackedStateStoreProvider"
_ON_DISK = "RocksDBStateStoreProvider"


class StreamingJob(ABC):
    """A job over a streaming DataFrame. Restarting it on the same directory resumes from its checkpoints."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = output_dir

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Process ``stream`` in the background. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        with _use_rocksdb_state_store(stream.sparkSession):
            return [
                writer.trigger(**(trigger or {"processingTime": "1 minute"}))
                .option("checkpointLocation", f"{self._folder}/checkpoints/{name}")
                .start()
                for name, writer in self._writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _table(
        self, name: str, fold: Callable[[DataFrame], DataFrame] | None = None
    ) -> VersionedTable:
        return VersionedTable(self._spark, f"{self._folder}/{name}", fold)

    def _each_batch(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                batch_handler(batch_df, batch_id)

        return stream.writeStream.foreachBatch(process_batch)

    def _appending(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer for Spark's file sink, which appends each row exactly once."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self._folder}/{name}"
        )

    def _appended(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}")


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of Spark's default on-heap state store for queries started in this context.

    A query copies the session config when it starts, so the original value can be restored on exit.
    """
    original_provider = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, original_provider.replace(_ON_HEAP, _ON_DISK))
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, original_provider)
