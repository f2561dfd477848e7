"""Reports that depend on record-level timestamps and ordering, not only on hourly aggregates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.clients import is_sink, is_source, role_sign
from flowtally.functions.delivery import missing, delivery_aggs_by_role, total
from flowtally.functions.times import HOUR, shift_timestamp, utc_day, window_start
from flowtally.operators.definitions import choices, get_client_roles
from flowtally.operators.specs import client_entries, with_period
from flowtally.plans.lookup import LookupTable
from flowtally.plans.ordered import OrderedGroups, aggregate_following, before
from flowtally.plans.reuse import materialize
from flowtally.plans.skew import splittable_join
from flowtally.schemas import CLIENT_COLUMNS

ACTIVITY_SESSION_GAP = timedelta(minutes=30)


def peak_backlog(log: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each monitor's peak backlog, when it was first reached, and when, if ever, the sinks caught up.

    The backlog is the running total of expected minus actual messages. Records with the same timestamp are
    summed first.
    """
    signs = LookupTable(
        get_client_roles(selections).select(
            "monitor", *CLIENT_COLUMNS, role_sign().alias("sign")
        ),
        CLIENT_COLUMNS,
    )
    matches = signs.join(log.select(*CLIENT_COLUMNS, "ts", "msg_count"))
    deltas = matches.groupBy("monitor", "ts").agg(
        total(F.col("sign") * F.col("msg_count")).alias("change")
    )
    timeline = OrderedGroups(materialize(deltas), ["monitor"], ["ts"])
    running_totals = timeline.scan(earlier=before(F.sum, F.col("change")))
    running_totals = running_totals.withColumn(
        "backlog", F.coalesce("earlier", F.lit(0)) + F.col("change")
    )

    clear_ts = F.when(F.col("backlog") <= 0, F.col("ts"))
    segments = running_totals.withColumns(
        {
            "peak_backlog": F.col("backlog"),
            "peak_ts": F.col("ts"),
            "clear_ts": clear_ts,
            "caught_up_ts": clear_ts,
        }
    )
    summary = _merge_backlog_segments(
        _merge_backlog_segments(segments, timeline.slice_keys), ["monitor"]
    )
    return summary.select(
        "monitor",
        "peak_backlog",
        "peak_ts",
        "caught_up_ts",
        F.col("change").alias("final_backlog"),
    )


def _merge_backlog_segments(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive backlog segments into one per key. A segment may cover a single timestamp.

    ``clear_ts`` is a segment's first timestamp without backlog, and ``caught_up_ts`` is the first such timestamp
    at or after its peak.
    """
    peak_window = Window.partitionBy(*keys).orderBy(F.desc("peak_backlog"), "peak_ts")
    peak_ts = F.first("peak_ts").over(
        peak_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def null_if_before_peak(ts_column: str) -> Column:
        return F.when(F.col(ts_column) >= F.col("peak_ts"), F.col(ts_column))

    return (
        segments.withColumn("peak_ts", peak_ts)
        .groupBy(*keys)
        .agg(
            F.max("peak_backlog").alias("peak_backlog"),
            F.min("peak_ts").alias("peak_ts"),
            F.min("clear_ts").alias("clear_ts"),
            F.min(
                F.coalesce(
                    null_if_before_peak("clear_ts"), null_if_before_peak("caught_up_ts")
                )
            ).alias("caught_up_ts"),
            F.sum("change").alias("change"),
        )
    )


def sender_restarts(log: DataFrame) -> DataFrame:
    """Count session changes per sender and UTC day, and report the longest gap preceding a change."""
    sender_keys = [*CLIENT_COLUMNS, "client_id"]
    identified = log.filter((F.col("client_id") != "") & (F.col("session_id") != ""))
    timeline = OrderedGroups(
        identified.select(*sender_keys, "ts", "record_id", "session_id"),
        sender_keys,
        ["ts", "record_id"],
    )
    # No deduplication is needed: a duplicate row sorts next to the original and has the same session.
    with_previous = timeline.scan(
        previous=before(F.max, F.struct("ts", "record_id", "session_id"))
    )
    pause_ms = F.call_function(
        "div", F.unix_micros("ts") - F.unix_micros("previous.ts"), F.lit(1000)
    )
    return (
        with_previous.filter(F.col("session_id") != F.col("previous.session_id"))
        .groupBy(*sender_keys, utc_day("ts").alias("day"))
        .agg(F.count("*").alias("restarts"), F.max(pause_ms).alias("longest_pause_ms"))
    )


def silent_sinks(
    log: DataFrame, selections: DataFrame, max_lag: timedelta = HOUR
) -> DataFrame:
    """Find sinks that were never active or whose last message is more than ``max_lag`` before their sources' last.

    ``messages_since`` counts the source messages after the sink's last message, or all of them if it has none.
    """
    active_records = log.filter(F.col("msg_count") > 0)
    client_choices = choices(selections)
    activity = active_records.groupBy(*CLIENT_COLUMNS).agg(
        F.max("ts").alias("last_ts"), F.sum("msg_count").alias("messages")
    )
    members = materialize(
        splittable_join(client_choices, activity, CLIENT_COLUMNS, "left")
    )
    sources = members.filter(is_source() & F.col("last_ts").isNotNull())
    source_totals = sources.groupBy("monitor").agg(
        F.max("last_ts").alias("last_source_ts"),
        F.sum("messages").alias("messages_since"),
    )
    sinks = members.filter(is_sink()).select(
        "monitor", *CLIENT_COLUMNS, F.col("last_ts").alias("last_sink_ts")
    )
    sinks = splittable_join(sinks, source_totals, ["monitor"])

    never_active = sinks.filter(F.col("last_sink_ts").isNull())
    stalled = sinks.filter(
        shift_timestamp("last_sink_ts", max_lag) < F.col("last_source_ts")
    ).drop("messages_since")
    stalled = stalled.withColumn(
        "since", shift_timestamp("last_sink_ts", timedelta(microseconds=1))
    )
    stalled_counts = _with_messages_since(
        stalled, ["monitor"], sources.select("monitor", *CLIENT_COLUMNS), active_records
    )
    columns = [
        "monitor",
        *CLIENT_COLUMNS,
        "last_source_ts",
        "last_sink_ts",
        "messages_since",
    ]
    return stalled_counts.select(*columns).union(never_active.select(*columns))


def compute_delivery_by_launch(log: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute delivery over each launch's effective period, from its submission until the monitor's next launch.

    A client's message count for a period is its count since the start minus its count since the end. This avoids
    joining records to launches, regardless of how many launches list the client.
    """
    bounds = F.stack(
        F.lit(2), "submitted_at", F.lit(1), "replaced_at", F.lit(-1)
    ).alias("since", "sign")
    periods = with_period(specs.select("spec_id", "monitor", "submitted_at")).select(
        "spec_id", bounds
    )
    spec_clients = (
        client_entries(specs)
        .filter("is_valid")
        .select("spec_id", "client_role", *CLIENT_COLUMNS)
        .distinct()
    )
    cutoffs = materialize(
        spec_clients.join(periods.filter(F.col("since").isNotNull()), "spec_id")
    )
    counts = _with_messages_since(
        cutoffs, CLIENT_COLUMNS, cutoffs.select(*CLIENT_COLUMNS).distinct(), log
    )
    signed_counts = counts.withColumn(
        "messages", F.col("sign") * F.col("messages_since")
    )
    role_totals = signed_counts.groupBy("spec_id").agg(
        *delivery_aggs_by_role("messages")
    )
    return (
        specs.select("spec_id", "monitor")
        .join(role_totals, "spec_id", "left")
        .fillna(0)
        .withColumn("missing", missing())
    )


def _with_messages_since(
    cutoffs: DataFrame, keys: list[str], members: DataFrame, log: DataFrame
) -> DataFrame:
    """Add ``messages_since``: the messages at or after ``since`` from the clients ``members`` lists for the key.

    Exact timestamps matter only in hours that contain a cutoff for the key. All other hours are pre-aggregated
    before the shuffle. Cutoffs and sums then form one timeline per key, over which a reverse running sum is taken.
    """
    hour = window_start("ts", HOUR)
    cutoff_hour = window_start("since", HOUR)
    cutoff_ranges = cutoffs.groupBy(*keys).agg(
        F.collect_set(cutoff_hour).alias("probed_hours"),
        F.min(cutoff_hour).alias("probed_from"),
        shift_timestamp(F.max(cutoff_hour), HOUR).alias("probed_until"),
    )
    records = LookupTable(
        splittable_join(members, cutoff_ranges, keys), CLIENT_COLUMNS
    ).join(log.select(*CLIENT_COLUMNS, "ts", "msg_count"))
    bucket_ts = F.when(F.array_contains("probed_hours", hour), F.col("ts")).otherwise(
        F.least(hour, "probed_until")
    )
    sums = (
        records.filter(F.col("ts") >= F.col("probed_from"))
        .groupBy(*keys, bucket_ts.alias("since"))
        .agg(total("msg_count").alias("amount"))
    )

    # Cutoffs sort first on timestamp ties, so records at exactly the cutoff are included.
    timeline = cutoffs.withColumn("turn", F.lit(0)).unionByName(
        sums.withColumn("turn", F.lit(1)), allowMissingColumns=True
    )
    running_totals = OrderedGroups(materialize(timeline), keys, ["since", "turn"]).scan(
        later=aggregate_following(F.sum, F.col("amount"))
    )
    return running_totals.filter(F.col("turn") == 0).select(
        *cutoffs.columns, F.coalesce("later", F.lit(0)).alias("messages_since")
    )


def build_partial_sessions(
    log: DataFrame, gap: timedelta = ACTIVITY_SESSION_GAP
) -> DataFrame:
    """Aggregate client activity per tumbling window of ``gap``. Rows in one window always share a session."""
    partial_sessions = log.groupBy(
        *CLIENT_COLUMNS, window_start("ts", gap).alias("window")
    ).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("records"),
        total("msg_count").alias("messages"),
    )
    return partial_sessions.drop("window")


def merge_activity_sessions(
    partial_sessions: DataFrame, gap: timedelta = ACTIVITY_SESSION_GAP
) -> DataFrame:
    """Merge a client's partial or previously merged sessions that overlap or are at most ``gap`` apart."""
    client_window = Window.partitionBy(*CLIENT_COLUMNS).orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "follows_silence", F.col("first_ts") > shift_timestamp(previous_end, gap)
    )
    numbered = flagged.withColumn(
        "spell", F.count_if("follows_silence").over(client_window)
    )
    sessions = numbered.groupBy(*CLIENT_COLUMNS, "spell").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("records").alias("records"),
        F.sum("messages").alias("messages"),
    )
    return sessions.drop("spell")
