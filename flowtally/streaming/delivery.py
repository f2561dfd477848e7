"""Incrementally updated delivery tables. Late records update their original window, with no limit on lateness."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.delivery import (
    delivery_aggs_from_partials,
    with_delivery_status,
)
from flowtally.functions.times import HOUR, utc_day, window_start
from flowtally.operators import delivery, records
from flowtally.schemas import CLIENT_COLUMNS, LOG_SCHEMA
from flowtally.sources.stored import VersionedTable
from flowtally.sources.tables import stream_parquet
from flowtally.sources.topics import Topics
from flowtally.streaming.job import Batch, StreamingJob


class LiveDeliveryJob(StreamingJob):
    """Adds each batch's expected and actual message counts to the ``delivery`` table, partitioned by day."""

    KEY = ["monitor", "topic", "window_start"]
    SCHEMA = (
        "monitor string, topic string, window_start timestamp, expected bigint, actual bigint, "
        "missing bigint, status string"
    )

    @abstractmethod
    def sides(self, log_df: DataFrame) -> DataFrame:
        """Aggregate log rows into ``expected`` and ``actual`` counts per ``KEY``."""

    def judged(self, counts_df: DataFrame) -> DataFrame:
        """Add the columns derived from the expected and actual counts."""
        return with_delivery_status(counts_df)

    @property
    def table(self) -> VersionedTable:
        return self.versioned("delivery", self.SCHEMA, utc_day("window_start"))

    def process(self, batch: Batch) -> None:
        table = self.table
        if not batch.is_in(table):
            table.merge(
                self.judged(self.sides(batch.rows)), self._added_up, batch.marks
            )

    def _added_up(self, df: DataFrame) -> DataFrame:
        return self.judged(df.groupBy(*self.KEY).agg(*delivery_aggs_from_partials()))


class CopyDeliveryJob(LiveDeliveryJob):
    """Computes delivery per monitor, topic and ``window`` from a topic containing only regenerated copies."""

    def __init__(self, topics: Topics, topic: str, folder: str, window: timedelta):
        super().__init__(topics.spark, folder)
        self.copies = topics
        self.topic = topic
        self.window = window
        self.has_state = topics.HAS_REPLAYS

    def source(self, batch_limit: int | None) -> DataFrame:
        return records.decode_unchecked(
            self.copies.stream(self.topic, batch_limit, skip_replays=True)
        )

    def sides(self, log_df: DataFrame) -> DataFrame:
        return delivery.reconcile(log_df, self.window).withColumnRenamed(
            "cluster_id", "monitor"
        )


class LogDeliveryJob(LiveDeliveryJob):
    """Computes delivery directly from the log. ``definitions_df`` holds the monitors' distinct selections or routes."""

    def __init__(self, log_path: str, definitions_df: DataFrame, folder: str):
        super().__init__(definitions_df.sparkSession, folder)
        self.log_path = log_path
        self.definitions = definitions_df

    def source(self, batch_limit: int | None) -> DataFrame:
        return stream_parquet(
            self.spark, self.log_path, LOG_SCHEMA, batch_limit
        ).select(*CLIENT_COLUMNS, "ts", "msg_count")


class HourlyDelivery(LogDeliveryJob):
    """Computes delivery per monitor, mapped topic and UTC hour. ``definitions_df`` must contain routes."""

    def sides(self, log_df: DataFrame) -> DataFrame:
        return delivery.aggregate_by_topic(
            log_df, self.definitions, window_start=window_start("ts", HOUR)
        )


class RollingDelivery(LogDeliveryJob):
    """Computes each monitor's delivery rate over sliding windows, so boundaries can't mask or falsely report loss."""

    KEY = ["monitor", "window_start"]
    SCHEMA = "monitor string, window_start timestamp, expected bigint, actual bigint, delivery_rate double"
    LENGTH, STEP = HOUR, timedelta(minutes=15)

    def sides(self, log_df: DataFrame) -> DataFrame:
        return delivery.aggregate_sliding_windows(
            log_df, self.definitions, self.LENGTH, self.STEP
        )

    def judged(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn("delivery_rate", F.try_divide("actual", "expected"))
