"""Queries that discover clients and clusters and track their activity and churn."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.clients import client_key
from flowtally.operators import discovery, sketches, timelines
from flowtally.schemas import CLIENT_COLUMNS
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import new_scratch_path
from flowtally.sources.tables import write_table

SHORT_SEARCH_LIMITS = discovery.SearchLimits(
    idle=timedelta(seconds=30), total=timedelta(minutes=2)
)
LONG_SEARCH_LIMITS = discovery.SearchLimits(
    idle=timedelta(minutes=30), total=timedelta(hours=2)
)


def discover_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct clients in the log, each with the key used to select it."""
    return discovery.discover_clients(Inputs(spark, data_dir).log)


def format_client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each log record with its client key."""
    return Inputs(spark, data_dir).log.select(
        "record_id", *CLIENT_COLUMNS, client_key().alias("client_key")
    )


def discover_clients_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients that a short and a long search would find before their idle or total timeout."""
    clients = discovery.discover_within(
        Inputs(spark, data_dir).log, SHORT_SEARCH_LIMITS, LONG_SEARCH_LIMITS
    )
    return clients.withColumns(
        {column: F.col(column).cast("int") for column in ("idle_s", "limit_s")}
    )


def discover_client_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each client's sender instances and consumer groups, with their activity."""
    return discovery.discover_instances(Inputs(spark, data_dir).log)


def cluster_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List real and virtual clusters with their current names and counts of topics lacking a producer or consumer."""
    return discovery.build_cluster_directory(Inputs(spark, data_dir).log)


def client_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and churned clients per cluster and day, to show when monitors may need updating."""
    return discovery.client_churn(Inputs(spark, data_dir).log)


def sender_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session changes per sender and day, to detect restart loops that lose or duplicate messages."""
    return timelines.sender_restarts(Inputs(spark, data_dir).log)


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients and sessions per cluster from stored sketches, by day and overall (null ``day``)."""
    daily_sketches = write_table(
        sketches.build_daily_sender_sketches(Inputs(spark, data_dir).log),
        new_scratch_path(spark, "sketches"),
    )
    all_days = F.lit(None).cast("date").alias("day")
    return sketches.estimate_active_senders(daily_sketches, F.col("day")).union(
        sketches.estimate_active_senders(daily_sketches, all_days)
    )
