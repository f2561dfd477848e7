"""Expected vs. actual message counts by hour, day, topic and monitor.

Every report first aggregates the log to one row per client and period. Window functions run only over these totals,
so each window partition holds one row per hour or day of a monitor, regardless of its record count. Duplicate
records are counted each time, and late records are assigned to periods by event time.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.clients import is_sink
from flowtally.functions.delivery import (
    missing,
    delivery_aggs_from_partials,
    delivery_aggs_by_role,
    delivery_aggs_by_type,
    total,
    with_delivery_status,
)
from flowtally.functions.times import (
    HOUR,
    to_micros,
    shift_timestamp,
    utc_day,
    window_start,
)
from flowtally.model import CONSUMER, PRODUCER
from flowtally.operators.definitions import choices
from flowtally.operators.discovery import compute_client_totals
from flowtally.plans.lookup import LookupTable
from flowtally.plans.ordered import OrderedGroups, aggregate_following
from flowtally.plans.reuse import materialize, materialize_counted
from flowtally.plans.skew import splittable_join, task_rows
from flowtally.schemas import CLIENT_COLUMNS
from flowtally.session import unless_set

# Per-step totals take many times their shuffle size in memory, so limit how far AQE coalesces partitions.
SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
# Target size of a sliding-window aggregation task, as a multiple of the usual rows per task.
WINDOW_TASK_LOADS = 10


def reconcile(
    records: DataFrame, window: timedelta = HOUR, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compare produced and consumed message counts per cluster, topic and window, adding any ``extra_aggs``.

    For regenerated copies, each cluster represents a monitor.
    """
    counts = (
        records.filter(F.col("client_type").isin(PRODUCER, CONSUMER))
        .groupBy(
            "cluster_id", "topic", window_start("ts", window).alias("window_start")
        )
        .agg(*delivery_aggs_by_type(), *extra_aggs)
    )
    return with_delivery_status(counts)


def aggregate_by_monitor(
    log: DataFrame, monitor_clients: DataFrame, **periods: Column
) -> DataFrame:
    """Sum ``expected`` and ``actual`` per monitor and ``periods``. ``monitor_clients`` holds distinct choices, or routes."""
    matches = LookupTable(monitor_clients, CLIENT_COLUMNS).join(
        compute_client_totals(log, **periods)
    )
    return matches.groupBy("monitor", *periods).agg(*delivery_aggs_by_role("messages"))


def aggregate_by_topic(
    log: DataFrame, routes: DataFrame, **periods: Column
) -> DataFrame:
    """Sum ``expected`` and ``actual`` per monitor, mapped topic and ``periods``."""
    matches = LookupTable(routes, CLIENT_COLUMNS).join(
        compute_client_totals(log, **periods)
    )
    return matches.groupBy(
        "monitor", F.col("mapped_topic").alias("topic"), *periods
    ).agg(*delivery_aggs_by_role("messages"))


def hourly(log: DataFrame, selections: DataFrame) -> DataFrame:
    """Sum ``expected`` and ``actual`` per monitor and UTC hour, omitting hours with no matching records."""
    return aggregate_by_monitor(
        log, choices(selections), window_start=window_start("ts", HOUR)
    )


def aggregate_sliding_windows(
    log: DataFrame, monitor_clients: DataFrame, length: timedelta, step: timedelta
) -> DataFrame:
    """Sum ``expected`` and ``actual`` per monitor over sliding windows of ``length`` that start every ``step``.

    Records are pre-aggregated by step, and the totals are exploded into windows only after the last shuffle.
    Spark can't estimate that fan-out, so the totals are counted and the shuffle is sized for the exploded rows.
    """
    if length % step:
        raise ValueError(
            f"a window of {length} is not a whole number of steps of {step}"
        )
    window_starts = F.array(
        *(shift_timestamp("step_start", -i * step) for i in range(length // step))
    )
    spark = log.sparkSession
    with unless_set(spark, SMALL_PARTITION_CONF):
        step_totals, row_count = materialize_counted(
            aggregate_by_monitor(
                log, monitor_clients, step_start=window_start("ts", step)
            )
        )
    task_loads = math.ceil(row_count * (length // step) / task_rows(spark))
    num_partitions = max(
        math.ceil(task_loads / WINDOW_TASK_LOADS),
        min(task_loads, spark.sparkContext.defaultParallelism),
        1,
    )
    windows = step_totals.repartition(num_partitions, "monitor").withColumn(
        "window_start", F.explode(window_starts)
    )
    return windows.groupBy("monitor", "window_start").agg(
        *delivery_aggs_from_partials()
    )


def rollup(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Roll up delivery counts to four ``grain`` levels: ``day``, ``topic``, ``monitor`` and ``all``."""
    levels = ["monitor", "topic", "day"]
    grain = F.get(
        F.array(*map(F.lit, ["day", "topic", "monitor", "all"])),
        F.bit_count(F.grouping_id()),
    )
    counts = (
        aggregate_by_topic(log, routes, day=utc_day("ts"))
        .rollup(*levels)
        .agg(grain.alias("grain"), *delivery_aggs_from_partials())
    )
    return with_delivery_status(counts.select("grain", *levels, "expected", "actual"))


def build_graph_series(hourly_counts: DataFrame) -> DataFrame:
    """Fill gaps in :func:`hourly` counts and add the cumulative ``backlog`` and rolling 24-hour delivery rate."""
    monitor_window = Window.partitionBy("monitor").orderBy("window_start")
    start_micros = F.unix_micros("window_start")
    count_columns = ("expected", "actual")
    running_totals = {
        f"{column}_so_far": F.sum(column).over(monitor_window)
        for column in count_columns
    }
    fill_until = F.coalesce(
        F.lead(start_micros).over(monitor_window) - to_micros(HOUR), start_micros
    )
    filled = hourly_counts.withColumns(
        {**running_totals, "until": fill_until}
    ).withColumn(
        "hour", F.explode(F.sequence(start_micros, "until", F.lit(to_micros(HOUR))))
    )

    def sum_last_24h(column: str) -> Column:
        total_24h_ago = F.lag(f"{column}_so_far", 24, 0).over(
            Window.partitionBy("monitor").orderBy("hour")
        )
        return F.col(f"{column}_so_far") - total_24h_ago

    return filled.select(
        "monitor",
        F.timestamp_micros("hour").alias("window_start"),
        *(
            F.when(F.col("hour") == start_micros, F.col(column))
            .otherwise(0)
            .alias(column)
            for column in count_columns
        ),
        (F.col("expected_so_far") - F.col("actual_so_far")).alias("backlog"),
        F.try_divide(sum_last_24h("actual"), sum_last_24h("expected")).alias(
            "rate_24h"
        ),
    )


def find_incidents(hourly_counts: DataFrame) -> DataFrame:
    """Find runs of under-delivery in :func:`hourly` counts. Hours with no records neither end nor extend a run."""
    monitor_window = Window.partitionBy("monitor")
    is_under_delivered = missing() > 0
    flagged = hourly_counts.withColumns(
        {
            "good_hours_before": F.count_if(~is_under_delivered).over(
                monitor_window.orderBy("window_start")
            ),
            "is_latest": F.lead("window_start")
            .over(monitor_window.orderBy("window_start"))
            .isNull(),
        }
    )
    runs = flagged.filter(is_under_delivered).groupBy("monitor", "good_hours_before")
    return runs.agg(
        F.min("window_start").alias("started_at"),
        shift_timestamp(F.max("window_start"), HOUR).alias("ended_at"),
        F.count("*").alias("under_hours"),
        F.sum(missing()).alias("missing"),
        F.bool_or("is_latest").alias("is_open"),
    ).drop("good_hours_before")


def build_scorecard(hourly_counts: DataFrame, selections: DataFrame) -> DataFrame:
    """Rank all monitors by ``shortfall``, which sums only under-delivered hours so a surplus never masks a loss."""
    all_monitors = hourly_counts.unionByName(
        selections.select("monitor"), allowMissingColumns=True
    )
    scorecards = all_monitors.groupBy("monitor").agg(
        F.count_if(missing() == 0).alias("complete_hours"),
        F.count_if(missing() > 0).alias("under_hours"),
        F.count_if(missing() < 0).alias("over_hours"),
        total(missing(), missing() > 0).alias("shortfall"),
        F.try_divide(F.sum("actual"), F.sum("expected")).alias("delivery_rate"),
    )
    scorecards = materialize(scorecards)
    shortfall_counts = (
        scorecards.groupBy("shortfall").count().withColumn("league", F.lit("all"))
    )
    ranks = OrderedGroups(shortfall_counts, ["league"], ["shortfall"]).scan(
        worse=aggregate_following(F.sum, F.col("count"))
    )
    rank = F.coalesce("worse", F.lit(0)) + 1
    return splittable_join(scorecards, ranks, ["shortfall"]).select(
        *scorecards.columns, rank.alias("worst_rank")
    )


def find_loss_alerts(
    hourly_counts: DataFrame, tolerance_percent: float = 1
) -> DataFrame:
    """Return hours whose loss exceeds the tolerance, with severity ``outage`` if nothing arrived, else ``loss``."""
    severity = F.when(F.col("actual") == 0, "outage").otherwise("loss")
    missing_decimal, expected_decimal = (
        column.cast("decimal(19,0)") for column in (missing(), F.col("expected"))
    )
    alerts = hourly_counts.filter(
        100 * missing_decimal > tolerance_percent * expected_decimal
    )
    return alerts.withColumns({"missing": missing(), "severity": severity})


def aggregate_by_consumer_group(log: DataFrame) -> DataFrame:
    """Compute daily delivery per consumer group. Each group is expected to read every message produced to its topic."""
    topic_keys = ["cluster_id", "topic"]
    group_id = F.col("group_id")
    consumer_group = F.when(
        F.col("client_type") == CONSUMER, F.coalesce(group_id, F.lit(""))
    )
    daily_counts = materialize(
        log.filter(F.col("client_type").isin(PRODUCER, CONSUMER))
        .groupBy(
            *topic_keys, consumer_group.alias("group_id"), utc_day("ts").alias("day")
        )
        .agg(*delivery_aggs_by_type())
    )
    consumed = daily_counts.filter(group_id.isNotNull())
    produced = daily_counts.filter(group_id.isNull()).drop("group_id")
    expected_by_group = produced.join(
        consumed.select(*topic_keys, group_id).distinct(), topic_keys
    )
    return with_delivery_status(
        consumed.unionByName(expected_by_group)
        .groupBy(*topic_keys, group_id, "day")
        .agg(*delivery_aggs_from_partials())
    )


def compute_sink_balance(log: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute each sink's share of its monitor's daily messages. A sink with under half an even share is starved."""
    sinks = choices(selections).filter(is_sink())
    multi_sink_monitors = (
        sinks.groupBy("monitor")
        .agg(F.count("*").alias("sinks"))
        .filter(F.col("sinks") >= 2)
    )
    sinks = splittable_join(sinks, multi_sink_monitors, ["monitor"]).select(
        "monitor", *CLIENT_COLUMNS, "sinks"
    )
    delivered = materialize(
        compute_client_totals(log, day=utc_day("ts")).join(
            sinks.drop("sinks"), CLIENT_COLUMNS
        )
    )
    daily_totals = delivered.groupBy("monitor", "day").agg(
        F.sum("messages").alias("day_total")
    )
    sink_days = splittable_join(sinks, daily_totals, ["monitor"]).join(
        delivered, ["monitor", "day", *CLIENT_COLUMNS], "left"
    )
    return sink_days.fillna({"messages": 0}).select(
        "monitor",
        "day",
        *CLIENT_COLUMNS,
        "messages",
        F.try_divide("messages", "day_total").alias("share"),
        (
            F.col("messages").cast("decimal(19,0)") * 2 * F.col("sinks")
            < F.col("day_total")
        ).alias("is_starved"),
    )
