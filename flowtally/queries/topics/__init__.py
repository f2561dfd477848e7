"""Queries that read, decode, encode, route and meter topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.jobs import ingest
from flowtally.model import MONITORING_TOPIC
from flowtally.operators import metering, records, routing
from flowtally.queries.presets import READINGS_TOPIC, READINGS_BRANCH_TOPICS
from flowtally.schemas import INSTANCE_COLUMNS, POSITION_COLUMNS, RECORD_FIELDS
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import new_scratch_path
from flowtally.sources.tables import write_table
from flowtally.sources.topics import FileTopics

LARGE_PAYLOAD_BYTES = 1000


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monitoring topic's envelopes, with keys and payloads as raw bytes."""
    return Inputs(spark, data_dir).monitoring.read(MONITORING_TOPIC)


def text_topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor readings and decode their payloads as text, replacing invalid UTF-8 sequences."""
    return routing.with_body(Inputs(spark, data_dir).origin.read(READINGS_TOPIC)).drop(
        "payload"
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw monitoring topic into a stored table of typed records, quarantining invalid payloads."""
    return ingest.decode_topic(
        Inputs(spark, data_dir).monitoring, new_scratch_path(spark, "decoded")
    ).records


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each monitoring payload that can't be decoded, with its position, raw bytes and failure reason."""
    return ingest.quarantine_topic(
        Inputs(spark, data_dir).monitoring, new_scratch_path(spark, "quarantine")
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived log as keyed payloads, and return each payload with its decoded fields."""
    output = FileTopics(spark, new_scratch_path(spark, "encoded"))
    ingest.publish_log(Inputs(spark, data_dir).log, output, load="archive")
    decoded = records.decode_unchecked(output.read(MONITORING_TOPIC))
    return decoded.select(
        F.col("log_offset").alias("record_id"),
        "ts",
        "msg_key",
        "payload",
        *RECORD_FIELDS
    )


def branch_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each text message to its first matching branch: ``alerts``, ``bulky``, ``unkeyed`` or else ``rest``."""
    conditions = [
        ("alerts", F.col("body").contains("level=ERROR")),
        ("bulky", F.length("payload") > LARGE_PAYLOAD_BYTES),
        ("unkeyed", F.col("msg_key").isNull()),
    ]
    messages = Inputs(spark, data_dir).read("topic_messages")
    routed = ingest.write_branches(
        messages, conditions, "rest", new_scratch_path(spark, "branches")
    )
    return routing.with_body(routed).select(
        F.col("topic").alias("route"),
        F.col("from_topic").alias("topic"),
        *POSITION_COLUMNS,
        "msg_key",
        "body"
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the randomly assigned branch for each sensor reading."""
    routed = routing.split_at_random(
        Inputs(spark, data_dir).origin.read(READINGS_TOPIC), *READINGS_BRANCH_TOPICS
    )
    return routed.select(*POSITION_COLUMNS, "ts", "route")


def routed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sensor readings in batch and write each branch, as UTF-8, to its own topic."""
    messages = Inputs(spark, data_dir).origin.read(READINGS_TOPIC)
    output = FileTopics(spark, new_scratch_path(spark, "routed"))
    output.append(
        routing.split_into_topics(messages, *READINGS_BRANCH_TOPICS), load="split"
    )
    return output.read(*READINGS_BRANCH_TOPICS)


def meter_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sent and received message counts per client instance and 15-second window as monitoring records."""
    metered = metering.meter(Inputs(spark, data_dir).read("client_traffic"))
    stored = write_table(metered, new_scratch_path(spark, "metered"))
    return stored.select(
        F.col("ts").alias("window_start"), *INSTANCE_COLUMNS, "msg_count"
    )
