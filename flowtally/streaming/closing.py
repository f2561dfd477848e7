"""Metering and loss alert jobs that publish each time window exactly once, after it closes.

Publishing once requires a guarantee that the window is complete, which only the caller can provide. By default,
timestamps in the data never close a window, so results are independent of ordering, batching and restarts.
"""

from abc import abstractmethod
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.delivery import delivery_aggs_by_role, total
from flowtally.functions.times import (
    GRACE_PERIOD,
    HOUR,
    timestamp_literal,
    is_late,
    shift_timestamp,
    utc_day,
    window_start,
)
from flowtally.operators import metering
from flowtally.operators.definitions import choices
from flowtally.operators.delivery import find_loss_alerts
from flowtally.plans.lookup import LookupTable
from flowtally.schemas import (
    CLIENT_COLUMNS,
    INSTANCE_COLUMNS,
    LOG_SCHEMA,
    TRAFFIC_SCHEMA,
)
from flowtally.sources.stored import AppendTable, VersionedTable
from flowtally.sources.tables import stream_parquet
from flowtally.streaming.job import Batch, StreamingJob

# The state table has one partition per day of open windows, plus two special partitions: the most recently
# closed counts, and the start times of all windows closed so far.
CLOSED, PUBLISHED = "closed", "published"


class BrokenPromise(RuntimeError):
    """Raised when an on-time row is received after its window has been published."""


class WindowedCountJob(StreamingJob):
    """Counts messages per ``KEY`` and window, and appends a window's result to ``output`` when it closes.

    Rows that arrive ``grace`` or more after their window ends are written to ``late``; all others are counted.
    Windows stay open until :meth:`close_until` or :meth:`close_all` is called. Long-running jobs can set ``disorder``
    instead: an out-of-orderness bound on how far a batch's arrival times may lag behind those of earlier batches.

    An on-time row for a published window fails the job. To recover, run with ``strict=False``, which writes such
    rows to ``late`` with the reason ``out_of_order``.
    """

    INPUT: str
    OUTPUT: str
    ARRIVAL: str
    KEY: list[str]
    LENGTH: timedelta

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder: str,
        grace: timedelta = GRACE_PERIOD,
        disorder: timedelta | None = None,
        strict: bool = True,
    ):
        super().__init__(spark, folder)
        self.path = path
        self.grace = grace
        self.disorder = disorder
        self.strict = strict
        self.output = AppendTable(spark, f"{folder}/output", self.OUTPUT)
        self.late = AppendTable(spark, f"{folder}/late", f"{self.INPUT}, reason string")

    @abstractmethod
    def messages(self) -> Column:
        """Return an expression for the number of messages an input row represents."""

    @abstractmethod
    def results(self, closed_df: DataFrame) -> DataFrame:
        """Build the output for closed windows from their ``messages`` counts per ``KEY`` and ``window_start``."""

    def source(self, batch_limit: int | None) -> DataFrame:
        return stream_parquet(self.spark, self.path, self.INPUT, batch_limit)

    def process(self, batch: Batch) -> None:
        state = self._windows()
        if not batch.is_in(state):
            classified_df = self._with_reasons(batch.rows, state)
            self.late.append(classified_df.filter(F.isnotnull("reason")), batch.load)
            on_time_df = classified_df.filter(F.isnull("reason")).withColumn(
                "messages", self.messages()
            )
            on_time_df = on_time_df.withColumn(
                "state", utc_day("window_start").cast("string")
            )
            state.merge(self._added_up(on_time_df), self._added_up, batch.marks)
        if self.disorder is not None:
            max_arrival_micros = batch.rows.agg(
                F.unix_micros(F.max(self.ARRIVAL))
            ).first()[0]
            self._close(
                shift_timestamp(
                    F.timestamp_micros(F.lit(max_arrival_micros).cast("long")),
                    -self.disorder,
                )
            )

    def close_until(self, watermark: datetime) -> Self:
        """Close windows whose grace period ends by ``watermark``. All earlier arrivals must already be processed."""
        return self._close(timestamp_literal(watermark))

    def close_all(self) -> Self:
        """Close all open windows. Call this after :meth:`catch_up`, once the input has ended."""
        return self._close(None)

    def _with_reasons(self, df: DataFrame, state: VersionedTable) -> DataFrame:
        reason = F.when(is_late("ts", self.ARRIVAL, self.LENGTH, self.grace), "late")
        df = df.withColumns(
            {"window_start": window_start("ts", self.LENGTH), "reason": reason}
        )
        if PUBLISHED not in state.parts:
            return df
        on_time_windows_df = (
            df.filter(F.isnull("reason")).select("window_start").distinct()
        )
        conflicts_df = on_time_windows_df.join(
            state.read([PUBLISHED]), "window_start", "left_semi"
        )
        if conflicts_df.isEmpty():
            return df
        if self.strict:
            raise BrokenPromise(
                f"rows that are in time have appeared for {conflicts_df.count()} published windows"
            )
        reason_lookup = LookupTable(
            conflicts_df.withColumn("verdict", F.lit("out_of_order")), ["window_start"]
        )
        return reason_lookup.join(df, "left").withColumn(
            "reason", F.coalesce("reason", "verdict")
        )

    def _added_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy("state", "window_start", *self.KEY).agg(
            total("messages").alias("messages")
        )

    def _close(self, watermark: Column | None) -> Self:
        state = self._windows()
        is_expired = (
            F.lit(True)
            if watermark is None
            else F.col("window_start")
            <= shift_timestamp(watermark, -self.LENGTH - self.grace)
        )
        expired_df = state.read(state.parts.keys() - {CLOSED, PUBLISHED}).filter(
            is_expired
        )
        if days := [
            row.state for row in expired_df.select("state").distinct().collect()
        ]:
            starts_df = expired_df.select(
                "window_start", F.lit(PUBLISHED).alias("state")
            ).distinct()
            updated_df = state.read(days).withColumn(
                "state", F.when(is_expired, CLOSED).otherwise(F.col("state"))
            )
            state.replace(
                days,
                updated_df.union(state.read([PUBLISHED])).unionByName(
                    starts_df, allowMissingColumns=True
                ),
            )
            self._windows()
        return self

    def _windows(self) -> VersionedTable:
        """Publish pending closed windows, including any left by a failed run, and return the state table."""
        key_schema = ", ".join(f"{name} string" for name in self.KEY)
        schema = f"state string, window_start timestamp, {key_schema}, messages bigint"
        state = self.versioned("windows", schema, F.col("state"))
        if state.parts.get(CLOSED) == state.version:
            self.output.append(
                self.results(state.read([CLOSED])), f"closing-{state.version:09d}"
            )
        return state


class MeteringJob(WindowedCountJob):
    """Aggregates live traffic into one monitoring record per client instance and 15-second window."""

    INPUT, OUTPUT = TRAFFIC_SCHEMA, metering.METERED_SCHEMA
    ARRIVAL, KEY, LENGTH = "seen_at", INSTANCE_COLUMNS, metering.METER_INTERVAL

    def messages(self) -> Column:
        return F.lit(1)

    def results(self, closed_df: DataFrame) -> DataFrame:
        return metering.to_monitoring_records(
            closed_df.withColumnRenamed("messages", "msg_count")
        )


class LossAlerts(WindowedCountJob):
    """Emits one alert per monitor and hourly window that closes with more than 1% of its messages missing."""

    INPUT = LOG_SCHEMA
    OUTPUT = "monitor string, window_start timestamp, expected bigint, actual bigint, missing bigint, severity string"
    ARRIVAL, KEY, LENGTH = "arrived_at", CLIENT_COLUMNS, HOUR

    def __init__(self, log_path: str, selections: DataFrame, folder: str, **options):
        super().__init__(selections.sparkSession, log_path, folder, **options)
        self.chosen = LookupTable(choices(selections), CLIENT_COLUMNS)

    def messages(self) -> Column:
        return F.col("msg_count")

    def results(self, closed_df: DataFrame) -> DataFrame:
        matched_df = self.chosen.join(closed_df)
        return find_loss_alerts(
            matched_df.groupBy("monitor", "window_start").agg(
                *delivery_aggs_by_role("messages")
            )
        )
