"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.delivery import delivery_aggs_by_type, total
from flowtally.operators import definitions
from flowtally.queries.presets import (
    ORDERS,
    READINGS_TOPIC,
    READINGS_BRANCH_TOPICS,
    WATCH_MONITOR,
)
from flowtally.schemas import INSTANCE_COLUMNS, RECORD_FIELDS
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import new_scratch_path
from flowtally.streaming.archive import Archive
from flowtally.streaming.closing import LossAlerts, MeteringJob
from flowtally.streaming.delivery import HourlyDelivery, RollingDelivery
from flowtally.streaming.discovery import Discovery
from flowtally.streaming.launches import LiveLaunchJob
from flowtally.streaming.regeneration import (
    MonitorRegenerationJob,
    SharedRegenerationJob,
)
from flowtally.streaming.replicas import ReplicaMatchJob
from flowtally.streaming.reports import ClientActivityJob, ReportDeduplicationJob
from flowtally.streaming.split import MonitoredSplit, Split


def stream_discover_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw monitoring topic and emit each discovered client exactly once."""
    job = Discovery(
        Inputs(spark, data_dir).monitoring, new_scratch_path(spark, "discovery")
    )
    return job.catch_up().catalog.read()


def stream_discover_until_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming discovery, stopping after 30 seconds without a new client or after 120 seconds in total."""
    return Discovery(
        Inputs(spark, data_dir).monitoring, new_scratch_path(spark, "discovery")
    ).search()


def stream_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw monitoring topic into a log of typed records, and return it without ``arrived_at``."""
    job = Archive(
        Inputs(spark, data_dir).monitoring, new_scratch_path(spark, "archive")
    )
    return job.catch_up().log.read().drop("arrived_at")


def stream_regenerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one monitor's record copies to the output monitoring topic. ``note`` is a pass-through payload field."""
    job = MonitorRegenerationJob(
        Inputs(spark, data_dir).monitoring,
        WATCH_MONITOR,
        new_scratch_path(spark, "regeneration"),
    )
    note = F.from_json(F.col("payload").cast("string"), "note string")["note"]
    return (
        job.catch_up()
        .written()
        .select("msg_key", "ts", *RECORD_FIELDS, note.alias("note"))
    )


def stream_multi_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured monitors in a single stream, and aggregate the copies written for each."""
    inputs = Inputs(spark, data_dir)
    routes = definitions.routes(inputs.selections, inputs.mappings)
    copies = (
        SharedRegenerationJob(
            inputs.monitoring, routes, new_scratch_path(spark, "regeneration")
        )
        .catch_up()
        .written()
    )
    return copies.groupBy(
        F.col("cluster_id").alias("monitor"), "client_type", "topic"
    ).agg(F.count("*").alias("copies"), total("msg_count").alias("messages"))


def stream_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured monitors and return an audit trail of matches that traces each copy to its raw record."""
    inputs = Inputs(spark, data_dir)
    routes = definitions.routes(inputs.selections, inputs.mappings)
    job = SharedRegenerationJob(
        inputs.monitoring, routes, new_scratch_path(spark, "regeneration"), audited=True
    )
    return job.catch_up().audit.read()


def stream_live_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply launches as they are submitted, and aggregate the copies written per launch and mapped topic."""
    inputs = Inputs(spark, data_dir)
    job = LiveLaunchJob(
        spark,
        inputs.path("monitor_specs"),
        inputs.log_path,
        new_scratch_path(spark, "launches"),
    )
    by_launch_topic = (
        job.catch_up()
        .copies.read()
        .groupBy("spec_id", F.col("cluster_id").alias("monitor"), "topic")
    )
    return by_launch_topic.agg(
        F.count("*").alias("copies"),
        F.count_if("is_replayed").alias("replayed"),
        *delivery_aggs_by_type()
    )


def stream_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor readings and randomly route each to exactly one of two output topics."""
    job = Split(
        Inputs(spark, data_dir).origin,
        READINGS_TOPIC,
        *READINGS_BRANCH_TOPICS,
        new_scratch_path(spark, "split")
    )
    return job.catch_up().written().withColumnRenamed("topic", "out_topic")


def stream_split_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sensor readings with metering enabled, and reconcile input and output counts per window."""
    monitored_split = MonitoredSplit(
        Inputs(spark, data_dir).origin,
        READINGS_TOPIC,
        *READINGS_BRANCH_TOPICS,
        new_scratch_path(spark, "split")
    )
    for job in monitored_split.jobs:
        job.catch_up()
    return monitored_split.report()


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep hourly delivery per monitor and topic current as records arrive."""
    inputs = Inputs(spark, data_dir)
    routes = definitions.routes(inputs.selections, inputs.mappings)
    return (
        HourlyDelivery(inputs.log_path, routes, new_scratch_path(spark, "hourly"))
        .catch_up()
        .table.read()
    )


def stream_rolling_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each monitor's delivery rate over a one-hour window that slides every 15 minutes."""
    inputs = Inputs(spark, data_dir)
    job = RollingDelivery(
        inputs.log_path,
        definitions.choices(inputs.selections),
        new_scratch_path(spark, "rolling"),
    )
    return job.catch_up().table.read()


def stream_loss_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each hourly window that closes with more than 1% of a monitor's messages missing."""
    inputs = Inputs(spark, data_dir)
    job = LossAlerts(
        inputs.log_path, inputs.selections, new_scratch_path(spark, "alerts")
    )
    return job.catch_up().close_all().output.read()


def stream_meter_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter streaming traffic, finalizing each 15-second window once and quarantining late messages."""
    job = MeteringJob(
        spark,
        Inputs(spark, data_dir).path("client_traffic"),
        new_scratch_path(spark, "metering"),
    )
    return (
        job.catch_up()
        .close_all()
        .output.read()
        .select(F.col("ts").alias("window_start"), *INSTANCE_COLUMNS, "msg_count")
    )


def stream_drop_resent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports so that each is emitted exactly once, despite sender retries and loader replays."""
    job = ReportDeduplicationJob(
        spark, Inputs(spark, data_dir).log_path, new_scratch_path(spark, "resends")
    )
    return job.catch_up().clean_log.read()


def stream_client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's activity, so that gaps between active periods reveal outages."""
    job = ClientActivityJob(
        spark, Inputs(spark, data_dir).log_path, new_scratch_path(spark, "activity")
    )
    return job.catch_up().table.read()


def stream_replica_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the orders stream against its replica, marking each message as replicated or missing."""
    inputs = Inputs(spark, data_dir)
    return (
        ReplicaMatchJob(
            inputs.origin,
            inputs.mirror,
            ORDERS,
            new_scratch_path(spark, "replica-match"),
        )
        .catch_up()
        .read()
    )
