"""Base classes for streaming jobs with a working directory, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowtally.plans.reuse import cached
from flowtally.session import unless_set
from flowtally.sources.scratch import scratch_scope
from flowtally.sources.stored import AppendTable, VersionedTable

# State is never evicted, so keep it on disk. Changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, Spark replays the same rows with the same stream ID and batch number."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def load(self) -> str:
        """The load ID used when appending this batch to a table or topic."""
        return f"{self.stream_id}-{self.number:09d}"

    @property
    def marks(self) -> dict:
        """The commit metadata that identifies this batch in a versioned table."""
        return {"stream_id": self.stream_id, "batch": self.number}

    def is_in(self, table: VersionedTable) -> bool:
        """Return whether this batch has already been committed to ``table``."""
        if table.marks.get("stream_id", self.stream_id) != self.stream_id:
            raise RuntimeError(
                f"{table.folder.path} was built from another checkpoint; rows would count twice"
            )
        return table.marks.get("batch", -1) >= self.number


class StreamingJob(ABC):
    """Base class for ``foreachBatch`` jobs. ``folder`` holds the checkpoint and the job's tables."""

    # Whether the query uses Spark's state store.
    has_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._tables: dict[str, VersionedTable] = {}

    @abstractmethod
    def source(self, batch_limit: int | None) -> DataFrame:
        """Return the source stream. Filter and project here, since nothing is pushed down from ``foreachBatch``."""

    @abstractmethod
    def process(self, batch: Batch) -> None:
        """Process a micro-batch. Must be idempotent, including when retried after a partial failure."""

    def versioned(
        self, name: str, schema: str, partition_expr: Column
    ) -> VersionedTable:
        """Return the latest version of a job table. The table is reused to avoid listing versions on every batch."""
        if name not in self._tables:
            self._tables[name] = VersionedTable(
                self.spark, f"{self.folder}/{name}", schema, partition_expr
            )
        return self._tables[name].refreshed()

    def start(
        self, every: timedelta | None = None, batch_limit: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``. By default, process the available input and stop.

        ``batch_limit`` is the maximum number of files or Kafka messages per batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = self.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope(), cached(batch_df) if self.has_state else nullcontext():
                if self.has_state:
                    # Force evaluation so that state is committed even if the output has already been written.
                    batch_df.count()
                self.process(Batch(batch_df, stream_id, batch_id))

        writer = (
            self.source(batch_limit)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        if every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
            )
        with unless_set(self.spark, ROCKSDB_STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/_checkpoint"
            ).start()

    def catch_up(self, batch_limit: int | None = None) -> Self:
        """Process all available input and block until the query terminates."""
        self.start(batch_limit=batch_limit).awaitTermination()
        return self


class StatefulJob(StreamingJob):
    """A job that keeps keyed state in Spark's state store and appends the emitted rows to ``output``.

    Each batch looks up only its own keys, so its cost scales with batch size regardless of how long the job has run.
    """

    has_state = True
    output: AppendTable

    def process(self, batch: Batch) -> None:
        self.output.append(batch.rows, batch.load)
