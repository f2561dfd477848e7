"""Regeneration: copying a monitor's source and sink records into a virtual cluster named after the monitor.

In that cluster, sources are producers, sinks are consumers and topics use their mapped names, so any comparison of
produced and consumed messages shows end-to-end delivery. All functions pass extra columns through unchanged.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.clients import (
    matches_any_client,
    is_sink,
    client_type_for_role,
)
from flowtally.model import SINK, SOURCE, Monitor
from flowtally.operators.definitions import ROUTE_SCHEMA, choices
from flowtally.plans.lookup import LookupTable
from flowtally.plans.reuse import array_literal
from flowtally.schemas import CLIENT_COLUMNS, column_names

# Columns that identify a row in the archived log.
LOG_KEY_COLUMNS = ("record_id",)


def regenerate(
    records: DataFrame, monitor: Monitor, key_columns: Sequence[str] = LOG_KEY_COLUMNS
) -> DataFrame:
    """Regenerate batch or streaming ``records`` for one monitor, in a single filtered scan without a shuffle."""
    return relabel_matches(match_records(records, monitor), key_columns).select(
        *records.columns
    )


def regenerate_all(
    records: DataFrame,
    routes: LookupTable,
    key_columns: Sequence[str] = LOG_KEY_COLUMNS,
) -> DataFrame:
    """Regenerate ``records`` for every monitor in ``routes`` in a single scan. Copies aren't matched recursively."""
    return relabel_matches(routes.join(records), key_columns).select(*records.columns)


def regenerate_each(records: DataFrame, monitors: Collection[Monitor]) -> DataFrame:
    """Regenerate ``records`` for a small set of monitors in a single scan, with their client filter pushed down."""
    routes = {
        (monitor.name, role, *client, monitor.topic_map.get(client.topic, client.topic))
        for monitor in monitors
        for role, clients in ((SOURCE, monitor.sources), (SINK, monitor.sinks))
        for client in clients
    }
    route_array = array_literal(
        [dict(zip(column_names(ROUTE_SCHEMA), route)) for route in routes],
        f"array<struct<{ROUTE_SCHEMA}>>",
    )
    return regenerate_all(
        records.filter(is_monitored_by(*monitors)),
        build_route_lookup(records.sparkSession.tvf.inline(route_array)),
    )


def build_route_lookup(routes: DataFrame, path: str | None = None) -> LookupTable:
    """Build the route lookup for :func:`regenerate_all`, stored at ``path`` if given. A stream builds it only once."""
    return LookupTable(routes, CLIENT_COLUMNS, path)


def is_monitored_by(*monitors: Monitor) -> Column:
    return matches_any_client(
        client for monitor in monitors for client in (*monitor.sources, *monitor.sinks)
    )


def match_records(records: DataFrame, monitor: Monitor) -> DataFrame:
    """Return one row per matching record and role, adding ``monitor``, ``client_role`` and ``mapped_topic``.

    Clients match exactly, before topic mapping. A client listed twice yields one row; a client in both roles yields two.
    """
    roles = F.array(
        F.when(matches_any_client(monitor.sources), SOURCE),
        F.when(matches_any_client(monitor.sinks), SINK),
    )
    topic_map = F.create_map(
        *(F.lit(topic) for entry in monitor.topic_map.items() for topic in entry)
    )
    mapped_topic = F.coalesce(
        F.try_element_at(topic_map.cast("map<string,string>"), F.col("topic")), "topic"
    )
    return (
        records.filter(is_monitored_by(monitor))
        .withColumn("client_role", F.explode(roles))
        .filter(F.col("client_role").isNotNull())
        .withColumns({"monitor": F.lit(monitor.name), "mapped_topic": mapped_topic})
    )


def relabel_matches(
    matches: DataFrame, key_columns: Sequence[str] = LOG_KEY_COLUMNS
) -> DataFrame:
    """Relabel matches for the virtual cluster. A monitor's sinks share one consumer group so their counts are summed."""
    monitor = F.col("monitor")
    labels = {
        "cluster_id": monitor,
        "cluster_name": monitor,
        "client_type": client_type_for_role(),
        "topic": F.col("mapped_topic"),
        "client_id": F.when(is_sink(), monitor).otherwise(F.col("client_id")),
        "group_id": F.when(is_sink(), monitor).otherwise(F.col("group_id")),
        "session_id": derive_copy_session(key_columns),
    }
    return matches.withColumns(labels).drop("monitor", "client_role", "mapped_topic")


def derive_copy_session(key_columns: Sequence[str] = LOG_KEY_COLUMNS) -> Column:
    """Derive a session ID for each copy so that readers don't treat it as a duplicate of the original.

    The ID concatenates the monitor, role and original record key, so it is unique, stable across task retries
    and traceable to the original record.
    """
    return F.concat_ws(":", "monitor", "client_role", *key_columns)


def find_unwritten_copies(log: DataFrame, monitor: Monitor) -> DataFrame:
    """Return the monitor's copies that aren't in ``log`` yet. A row that appears twice requires two copies."""
    expected = regenerate(log, monitor)
    written = log.filter(F.col("cluster_id") == monitor.name)
    return expected if written.isEmpty() else expected.exceptAll(written)


def match_audit(log: DataFrame, selections: DataFrame) -> DataFrame:
    """Return every record-to-monitor match with the original client and, for sinks, the message count."""
    matches = LookupTable(choices(selections), CLIENT_COLUMNS).join(
        log.select(*CLIENT_COLUMNS, "record_id", "msg_count")
    )
    return matches.select("monitor", "client_role", "record_id", *audit_columns())


def audit_columns() -> list[Column]:
    """Return the original client, which relabeling overwrites, and the sink count for debugging count mismatches."""
    client = F.concat_ws(":", *CLIENT_COLUMNS)
    return [
        client.alias("original_client"),
        F.when(is_sink(), F.col("msg_count")).alias("sink_count"),
    ]
