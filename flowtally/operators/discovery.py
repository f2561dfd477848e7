"""Discover the clients, client instances and clusters that report to the monitoring log."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.clients import client_key
from flowtally.functions.delivery import total
from flowtally.functions.times import (
    record_id_from_sort_key,
    record_sort_key,
    shift_timestamp,
    utc_day,
    window_number,
)
from flowtally.model import CONSUMER, PRODUCER
from flowtally.plans.reuse import materialize
from flowtally.plans.skew import splittable_join
from flowtally.schemas import CLIENT_COLUMNS, INSTANCE_COLUMNS

# Broadcasting this many time slots takes a few megabytes.
MAX_BROADCAST_SLOTS = 100_000


@dataclass(frozen=True)
class SearchLimits:
    """Timeouts for a client search: ``idle`` since the last new client, and ``total`` overall."""

    idle: timedelta = timedelta(seconds=30)
    total: timedelta = timedelta(seconds=120)


def discover_clients(records: DataFrame) -> DataFrame:
    """Return all distinct clients, unfiltered, with the key that users select them by."""
    return (
        records.select(*CLIENT_COLUMNS)
        .distinct()
        .withColumn("client_key", client_key())
    )


def compute_client_totals(log: DataFrame, **periods: Column) -> DataFrame:
    """Count ``records`` and ``messages`` per client and any given ``periods``.

    Reports join monitor definitions to these totals instead of the raw log, so even a high-volume client
    contributes only one row per period.
    """
    period_columns = (period.alias(name) for name, period in periods.items())
    return log.groupBy(*CLIENT_COLUMNS, *period_columns).agg(
        F.count("*").alias("records"), total("msg_count").alias("messages")
    )


def discover_within(log: DataFrame, *searches: SearchLimits) -> DataFrame:
    """Return the clients that each search finds before timing out, taking records in ``(ts, record_id)`` order.

    A search stops at the first record whose event time is strictly past either limit, and includes that record's
    client. The log is never sorted: the cutoff is the minimum sort key among records past a limit. Only the
    timestamp is read for records beyond the range of every search. ``idle_s`` and ``limit_s`` identify the search.
    """
    max_duration = max(limits.total for limits in searches)
    start = F.timestamp_micros(F.lit(_get_min_ts_micros(log)))
    scan_end_micros = _get_min_ts_micros(
        log.filter(F.col("ts") > shift_timestamp(start, max_duration))
    )
    in_range = (
        log
        if scan_end_micros is None
        else log.filter(F.col("ts") <= F.timestamp_micros(F.lit(scan_end_micros)))
    )
    records = in_range.select(*CLIENT_COLUMNS, "ts", record_sort_key().alias("order"))
    first_seen = records.groupBy(*CLIENT_COLUMNS).agg(
        F.min("ts").alias("first_ts"), F.min("order").alias("first_order")
    )
    first_seen, flagged, cutoff_aggs = (
        materialize(first_seen),
        records.select("ts", "order"),
        [],
    )
    for index, limits in enumerate(searches):
        is_past_limit = F.col("is_idle") | (
            F.col("ts") > shift_timestamp(start, limits.total)
        )
        cutoff = F.when(is_past_limit, F.col("order")).alias(f"stop_{index}")
        flagged = _mark_idle_records(
            flagged, first_seen, limits.idle, max_duration
        ).select(*flagged.columns, cutoff)
        cutoff_aggs.append(F.min(f"stop_{index}"))

    def select_discovered_clients(
        limits: SearchLimits, cutoff: Decimal | None
    ) -> DataFrame:
        return (
            first_seen
            if cutoff is None
            else first_seen.filter(F.col("first_order") <= cutoff)
        ).select(
            F.lit(limits.idle.total_seconds()).alias("idle_s"),
            F.lit(limits.total.total_seconds()).alias("limit_s"),
            *CLIENT_COLUMNS,
            "first_ts",
            record_id_from_sort_key("first_order", "first_ts").alias("first_record_id"),
        )

    return reduce(
        DataFrame.union,
        map(select_discovered_clients, searches, flagged.agg(*cutoff_aggs).first()),
    )


def _get_min_ts_micros(log: DataFrame) -> int | None:
    return log.agg(F.unix_micros(F.min("ts"))).first()[0]


def _mark_idle_records(
    records: DataFrame,
    first_seen: DataFrame,
    idle_timeout: timedelta,
    max_duration: timedelta,
) -> DataFrame:
    """Add ``is_idle``: whether more than ``idle_timeout`` passed between the last new client and the record.

    Time is bucketed into slots of ``idle_timeout``, so only the record's slot and the previous one need checking.
    All but one of the distinct first-seen timestamps fall within ``max_duration``, which bounds the number of slots.
    """
    slot_length = max(idle_timeout, timedelta(microseconds=1))
    first_seen_slot = window_number("first_ts", slot_length)
    slots = (
        first_seen.withColumn(
            "slot", F.explode(F.array(first_seen_slot, first_seen_slot + 1))
        )
        .groupBy("slot")
        .agg(
            F.min(F.when(F.col("slot") == first_seen_slot, F.col("first_order"))).alias(
                "first_debut"
            ),
            F.max(F.when(F.col("slot") > first_seen_slot, F.col("first_ts"))).alias(
                "debut_before"
            ),
        )
    )
    if max_duration / slot_length <= MAX_BROADCAST_SLOTS:
        slots = F.broadcast(slots)
    is_within_timeout = (F.col("order") >= F.col("first_debut")) | (
        F.col("ts") <= shift_timestamp("debut_before", idle_timeout)
    )
    joined = splittable_join(
        records.withColumn("slot", window_number("ts", slot_length)),
        slots,
        ["slot"],
        "left",
    )
    return joined.withColumn("is_idle", ~F.coalesce(is_within_timeout, F.lit(False)))


def discover_instances(log: DataFrame) -> DataFrame:
    """Return each client's reporting instances and consumer groups, with their activity and share of its messages."""
    sessions = log.groupBy(*INSTANCE_COLUMNS, "session_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        total("msg_count").alias("messages"),
    )
    instances = materialize(
        sessions.groupBy(*INSTANCE_COLUMNS).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.count("session_id").alias("sessions"),
            F.sum("messages").alias("messages"),
        )
    )
    client_totals = instances.groupBy(*CLIENT_COLUMNS).agg(
        F.sum("messages").alias("client_messages")
    )
    share = F.try_divide("messages", "client_messages")
    return splittable_join(instances, client_totals, CLIENT_COLUMNS).select(
        *instances.columns, share.alias("client_share")
    )


def build_cluster_directory(log: DataFrame) -> DataFrame:
    """List each real or virtual cluster with its latest name and counts of topics with no producer or no consumer."""
    name = F.nullif("cluster_name", F.lit("")).alias("name")
    topic_activity = log.groupBy("cluster_id", "topic", name).agg(
        F.bool_or(F.col("client_type") == PRODUCER).alias("is_produced"),
        F.bool_or(F.col("client_type") == CONSUMER).alias("is_consumed"),
        F.max(record_sort_key()).alias("last_order"),
        F.max("ts").alias("last_ts"),
    )
    # The grouping sets yield one row per topic (null name) and one row per name (null topic).
    entries = topic_activity.groupingSets(
        [("cluster_id", "topic"), ("cluster_id", "name")], "cluster_id", "topic", "name"
    ).agg(
        *(
            F.max(column).alias(column)
            for column in ("is_produced", "is_consumed", "last_order", "last_ts")
        )
    )
    is_topic = F.col("topic").isNotNull()
    is_produced = F.col("is_produced")
    is_consumed = F.col("is_consumed")
    return entries.groupBy("cluster_id").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), F.col("last_order"))).alias(
            "cluster_name"
        ),
        F.count("name").alias("names_used"),
        F.count("topic").alias("topics"),
        F.count_if(is_topic & is_produced & ~is_consumed).alias("unconsumed_topics"),
        F.count_if(is_topic & is_consumed & ~is_produced).alias("unproduced_topics"),
        F.max("last_ts").alias("last_ts"),
    )


def client_churn(log: DataFrame) -> DataFrame:
    """Count active, new, returning and churned clients per cluster and UTC day."""
    active_days = log.select(*CLIENT_COLUMNS, utc_day("ts").alias("day")).distinct()
    client_window = Window.partitionBy(*CLIENT_COLUMNS).orderBy("day")
    with_adjacent_days = active_days.withColumns(
        {
            "earlier": F.lag("day").over(client_window),
            "later": F.lead("day").over(client_window),
        }
    )

    next_day = F.date_add("day", 1)
    activity_status = (
        F.when(F.col("earlier").isNull(), "new")
        .when(F.col("earlier") < F.date_sub("day", 1), "returned")
        .otherwise("stayed")
    )
    churn_status = F.when(~F.col("later").eqNullSafe(next_day), "gone")
    changes = with_adjacent_days.select(
        "cluster_id",
        F.stack(F.lit(2), "day", activity_status, next_day, churn_status).alias(
            "day", "change"
        ),
    )

    change = F.col("change")
    last_day = log.agg(utc_day(F.max("ts"))).scalar()
    return (
        changes.filter(change.isNotNull() & (F.col("day") <= last_day))
        .groupBy("cluster_id", "day")
        .agg(
            F.count_if(change != "gone").alias("active_clients"),
            *(
                F.count_if(change == status).alias(f"{status}_clients")
                for status in ("new", "returned", "gone")
            ),
        )
    )
