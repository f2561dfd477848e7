"""Aggregate individual produced and consumed messages into monitoring records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.times import window_start
from flowtally.model import CONSUMER, PRODUCER, Client, Monitor
from flowtally.schemas import INSTANCE_COLUMNS, column_names

METER_INTERVAL = timedelta(seconds=15)
# Cluster ID used when metering a job's own traffic.
OWN_CLUSTER = ""
METERED_SCHEMA = (
    "ts timestamp, cluster_id string, cluster_name string, client_type string, topic string, "
    "client_id string, group_id string, session_id string, msg_count bigint"
)


def meter(traffic: DataFrame, interval: timedelta = METER_INTERVAL) -> DataFrame:
    """Return one monitoring record per client instance and event-time ``interval``. Each input row is one message."""
    grouped = traffic.groupBy(
        window_start("ts", interval).alias("window_start"), *INSTANCE_COLUMNS
    )
    return to_monitoring_records(grouped.agg(F.count("*").alias("msg_count")))


def to_monitoring_records(counts: DataFrame) -> DataFrame:
    """Convert counts to monitoring records timestamped at window start. Traffic has no cluster name or session ID."""
    null_string = F.lit(None).cast("string")
    records = counts.withColumns(
        {
            "ts": F.col("window_start"),
            "cluster_name": null_string,
            "session_id": null_string,
        }
    )
    return records.select(*column_names(METERED_SCHEMA))


def meter_job(consumed: DataFrame, produced: DataFrame, job_name: str) -> DataFrame:
    """Build monitoring records for the envelopes that a job consumed and produced."""
    return meter(
        _to_traffic(consumed, CONSUMER, job_name).union(
            _to_traffic(produced, PRODUCER, job_name)
        )
    )


def build_split_monitor(
    name: str, input_topic: str, output_topics: Sequence[str]
) -> Monitor:
    """Build a monitor that reconciles a metered job's combined ``output_topics`` against its ``input_topic``."""
    sinks = [Client(OWN_CLUSTER, PRODUCER, topic) for topic in output_topics]
    return Monitor(
        name,
        [Client(OWN_CLUSTER, CONSUMER, input_topic)],
        sinks,
        dict.fromkeys(output_topics, input_topic),
    )


def _to_traffic(envelopes: DataFrame, client_type: str, job_name: str) -> DataFrame:
    """Convert envelopes to traffic rows, with the job as their consumer or producer."""
    return envelopes.select(
        F.lit(OWN_CLUSTER).alias("cluster_id"),
        F.lit(client_type).alias("client_type"),
        "topic",
        "ts",
        F.lit(job_name).alias("client_id"),
        F.lit(job_name if client_type == CONSUMER else "").alias("group_id"),
    )
