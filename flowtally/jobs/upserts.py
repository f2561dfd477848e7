"""Tables maintained by incremental upserts from the log or from launches.

The log is split by arrival time, so a late record falls into a later increment, and rows that were loaded twice fall
into the same one. Each table tracks the arrival periods it has processed and skips rows within them. Increments can
therefore be replayed, overlap or arrive out of order. The filter is pushed down, so skipped rows are never read.
"""

from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally import schemas
from flowtally.functions.delivery import (
    delivery_aggs_from_partials,
    total,
    with_delivery_status,
)
from flowtally.functions.times import EPOCH, to_micros, record_sort_key, utc_day
from flowtally.operators import delivery, specs
from flowtally.plans.reuse import materialize_counted
from flowtally.plans.skew import splittable_join
from flowtally.schemas import CLIENT_COLUMNS
from flowtally.sources.stored import VersionedTable

# Metadata key for a table's processed periods, each stored as its start and end in epoch microseconds.
ARRIVAL_PERIODS_KEY = "arrival_periods"
# A half-open arrival time interval: [start, end).
Period = tuple[datetime, datetime]


def arrival_periods(log: DataFrame, num_periods: int) -> list[Period]:
    """Split the arrival time range of ``log`` into ``num_periods`` periods of equal length."""
    first, last = log.agg(
        F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))
    ).first()
    if first is None:
        return []
    boundaries = (
        first + (last + 1 - first) * i // num_periods for i in range(num_periods + 1)
    )
    return list(
        pairwise(EPOCH + timedelta(microseconds=boundary) for boundary in boundaries)
    )


class ClientCatalog:
    """One row per client, with its first and last timestamps, record and message totals, and latest instance ID."""

    SCHEMA = (
        "cluster_id string, client_type string, topic string, first_ts timestamp, last_ts timestamp, "
        "records bigint, messages bigint, last_client_id string, last_order decimal(38,0)"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read().drop("last_order")

    def merge(self, log: DataFrame, period: Period | None = None) -> None:
        """Upsert unprocessed rows from ``log``, which must be complete for ``period`` (default: its arrival range)."""
        increment, metadata = _get_incremental_records(
            self.table, log, period, "client_id"
        )
        if metadata == self.table.marks:
            return
        instances = increment.groupBy(
            *CLIENT_COLUMNS, F.col("client_id").alias("last_client_id")
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("records"),
            total("msg_count").alias("messages"),
            F.max(record_sort_key()).alias("last_order"),
        )
        clients = (
            self.table.read()
            .unionByName(instances)
            .groupBy(*CLIENT_COLUMNS)
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("records").alias("records"),
                F.sum("messages").alias("messages"),
                F.max_by("last_client_id", "last_order").alias("last_client_id"),
                F.max("last_order").alias("last_order"),
            )
        )
        self.table.replace(self.table.parts, clients, metadata)


class DailyDelivery:
    """Delivery metrics per monitor, mapped topic and UTC day. An increment rewrites only the days it affects."""

    SCHEMA = "monitor string, topic string, day date, expected bigint, actual bigint, missing bigint, status string"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.SCHEMA, part=F.col("day"))

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(
        self, log: DataFrame, routes: DataFrame, period: Period | None = None
    ) -> None:
        """Upsert unprocessed rows from ``log``, which must be complete for ``period`` (default: its arrival range)."""
        increment, metadata = _get_incremental_records(self.table, log, period)
        if metadata == self.table.marks:
            return
        self.table.merge(
            with_delivery_status(
                delivery.aggregate_by_topic(increment, routes, day=utc_day("ts"))
            ),
            lambda df: with_delivery_status(
                df.groupBy("monitor", "topic", "day").agg(
                    *delivery_aggs_from_partials()
                )
            ),
            metadata,
        )


def _get_incremental_records(
    table: VersionedTable, log: DataFrame, period: Period | None, *extra_cols: str
) -> tuple[DataFrame, dict]:
    """Return the deduplicated records that ``table`` has not processed yet, and the metadata to commit with them."""

    def is_outside_period(start: int, end: int) -> Column:
        start_time = F.timestamp_micros(F.lit(start))
        end_time = F.timestamp_micros(F.lit(end))
        return (F.col("arrived_at") < start_time) | (F.col("arrived_at") >= end_time)

    processed_periods = table.marks.get(ARRIVAL_PERIODS_KEY, [])
    pending = log.filter(
        reduce(
            and_,
            (is_outside_period(*bounds) for bounds in processed_periods),
            F.lit(True),
        )
    )
    period = period or next(iter(arrival_periods(log, 1)), None)
    if period is None:
        return pending, table.marks
    new_period = [to_micros(boundary - EPOCH) for boundary in period]
    records = pending.filter(~is_outside_period(*new_period)).select(
        "record_id", "ts", *CLIENT_COLUMNS, "msg_count", *extra_cols
    )
    return records.distinct(), {
        ARRIVAL_PERIODS_KEY: _merge_periods([*processed_periods, new_period])
    }


def _merge_periods(periods: list[list[int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(periods):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class MonitorRegistry:
    """Version history of each monitor's definition (SCD Type 2).

    Unchanged relaunches don't create a version but are still stored, in a separate partition, because an
    out-of-order launch can turn one of them into a change.
    """

    SCHEMA = f"{schemas.SPECS_SCHEMA}, version int, valid_to timestamp"

    def __init__(self, spark: SparkSession, path: str):
        partition_expr = F.when(F.col("version").isNull(), "relaunches").otherwise(
            "history"
        )
        self.table = VersionedTable(spark, path, self.SCHEMA, partition_expr)

    def read(self) -> DataFrame:
        return self.table.read(["history"]).select(
            "monitor",
            "version",
            "spec_id",
            *specs.LISTS,
            F.col("submitted_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )

    def merge(self, launches: DataFrame) -> None:
        """Merge new launches, which may arrive in any order, and recompute versions only for the affected monitors."""
        stored = self.table.read()
        new_launches = launches.join(stored, "spec_id", "left_anti").select(
            *schemas.column_names(schemas.SPECS_SCHEMA)
        )
        affected_monitors = new_launches.select("monitor").distinct()
        existing = splittable_join(
            stored, affected_monitors, ["monitor"], "left_semi"
        ).select(*new_launches.columns)
        affected, count = materialize_counted(new_launches.union(existing))
        if count:
            unaffected = splittable_join(
                stored, affected.select("monitor").distinct(), ["monitor"], "left_anti"
            )
            self.table.replace(
                self.table.parts, unaffected.unionByName(specs.with_versions(affected))
            )
