"""Audits for duplicate, late, skipped and corrupt data, which can cause or mask count mismatches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.clients import is_source, role_sign
from flowtally.functions.delivery import delivery_status, total
from flowtally.functions.times import GRACE_PERIOD, HOUR, is_late, utc_day, window_start
from flowtally.model import CONSUMER, PRODUCER
from flowtally.operators.definitions import choices, get_client_roles
from flowtally.plans.lookup import LookupTable
from flowtally.plans.ordered import OrderedGroups, before
from flowtally.plans.reuse import materialize
from flowtally.plans.skew import splittable_join
from flowtally.schemas import CLIENT_COLUMNS, REPORT_COLUMNS


def compute_duplicate_impact(log: DataFrame, selections: DataFrame) -> DataFrame:
    """Return missing counts before and after deduplication for each monitor and day with duplicate reports."""
    role_lookup = LookupTable(get_client_roles(selections), CLIENT_COLUMNS)
    reports = (
        role_lookup.join(log, "left_semi")
        .groupBy(*REPORT_COLUMNS)
        .agg(F.count("*").alias("rows"))
    )
    daily_totals = reports.groupBy(*CLIENT_COLUMNS, utc_day("ts").alias("day")).agg(
        F.sum(F.col("rows") - 1).alias("surplus_rows"),
        total(F.col("rows") * F.col("msg_count")).alias("raw"),
        total("msg_count").alias("clean"),
    )
    impact = (
        role_lookup.join(daily_totals)
        .groupBy("monitor", "day")
        .agg(
            F.sum("surplus_rows").alias("surplus_rows"),
            F.sum(role_sign() * F.col("raw")).alias("raw_missing"),
            F.sum(role_sign() * F.col("clean")).alias("clean_missing"),
        )
    )
    verdict_changed = F.signum("raw_missing") != F.signum("clean_missing")
    return impact.filter(F.col("surplus_rows") > 0).withColumn(
        "verdict_changed", verdict_changed
    )


def find_restatements(
    log: DataFrame, selections: DataFrame, grace_period: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Return the initial and final status of monitor hours that got records ``grace_period`` or more after ending."""
    late = is_late("ts", "arrived_at", HOUR, grace_period)
    hourly_totals = log.groupBy(
        *CLIENT_COLUMNS, window_start("ts", HOUR).alias("window_start")
    ).agg(
        F.count_if(late).alias("late_rows"),
        total("msg_count", ~late).alias("on_time"),
        total("msg_count").alias("messages"),
    )
    sign = F.when(is_source(), 1).otherwise(-1)
    restated = (
        LookupTable(choices(selections), CLIENT_COLUMNS)
        .join(hourly_totals)
        .groupBy("monitor", "window_start")
        .agg(
            F.sum("late_rows").alias("late_matches"),
            F.sum(sign * F.col("on_time")).alias("first_missing"),
            F.sum(sign * F.col("messages")).alias("final_missing"),
        )
    )
    statuses = {
        "first_status": delivery_status(F.col("first_missing")),
        "final_status": delivery_status(F.col("final_missing")),
    }
    return restated.filter(F.col("late_matches") > 0).withColumns(statuses)


def find_offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Return the offset range, duplicate row count and offset gaps for each topic partition."""
    partition_keys = ["topic", "partition_no"]
    offset = F.col("log_offset")
    offsets = OrderedGroups(
        envelopes.select(*partition_keys, offset), partition_keys, ["log_offset"]
    )
    with_previous = offsets.scan(previous=before(F.max, offset))
    is_duplicate = offset.eqNullSafe(F.col("previous"))
    gap = F.greatest(offset - F.col("previous") - 1, F.lit(0))
    largest_gap = F.min(
        F.when(gap > 0, F.struct(-gap, (F.col("previous") + 1).alias("start")))
    )
    return with_previous.groupBy(*partition_keys).agg(
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count_if(~is_duplicate).alias("positions"),
        F.count_if(is_duplicate).alias("repeated_rows"),
        F.count_if(gap > 0).alias("gaps"),
        F.sum(gap).alias("missing_offsets"),
        F.max(gap).alias("largest_gap"),
        largest_gap["start"].alias("largest_gap_start"),
    )


def find_consumption_gaps(traffic: DataFrame) -> DataFrame:
    """Count each topic's produced messages as delivered, skipped or pending for each consumer group.

    A message is skipped if the group read past it in the same partition. ``unmetered`` messages were consumed but
    have no producer record, and ``reread`` messages were consumed at more than one timestamp.
    """
    topic_keys = ["cluster_id", "topic"]
    group_id = F.col("group_id")
    progress = materialize(_partition_progress(traffic))
    producer_totals = (
        progress.filter(group_id.isNull())
        .groupBy(*topic_keys)
        .agg(F.sum("messages").alias("produced"))
    )
    group_totals = (
        progress.filter(group_id.isNotNull())
        .groupBy(*topic_keys, group_id)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("messages", "delivered", "passed", "reread")
            )
        )
    )
    return (
        splittable_join(group_totals, producer_totals, topic_keys, "left")
        .fillna(0)
        .select(
            *topic_keys,
            group_id,
            "produced",
            "delivered",
            (F.col("passed") - F.col("delivered")).alias("skipped"),
            (F.col("produced") - F.col("passed")).alias("pending"),
            (F.col("messages") - F.col("delivered")).alias("unmetered"),
            "reread",
        )
    )


def _partition_progress(traffic: DataFrame) -> DataFrame:
    """Count messages per partition and consumer group, with producers under a null ``group_id``.

    ``passed`` is the number of produced messages up to the group's highest consumed offset. It is computed from
    one running count per partition, which avoids joining messages to groups that didn't consume them.
    """
    partition_keys = ["cluster_id", "topic", "partition_no"]
    offset = F.col("log_offset")
    group_id = F.when(
        F.col("client_type") == CONSUMER, F.coalesce("group_id", F.lit(""))
    ).alias("group_id")
    is_produced = F.col("group_id").isNull()
    events = (
        traffic.filter(F.col("client_type").isin(PRODUCER, CONSUMER))
        .groupBy(*partition_keys, offset, group_id)
        .agg((F.min("seen_at") < F.max("seen_at")).alias("is_reread"))
        .withColumn("turn", F.when(is_produced, 0).otherwise(1))
    )
    running_totals = OrderedGroups(
        materialize(events), partition_keys, ["log_offset", "turn"]
    ).scan(
        produced_so_far=before(F.sum, is_produced.cast("long")),
        last_produced=before(F.max, F.when(is_produced, offset)),
    )
    return running_totals.groupBy(*partition_keys, "group_id").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("last_produced") == offset).alias("delivered"),
        F.max("produced_so_far").alias("passed"),
        F.count_if("is_reread").alias("reread"),
    )
