"""Jobs that decode, encode and route messages between topics and stored tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.json_payloads import JSON
from flowtally.functions.payloads import PayloadFormat
from flowtally.model import MONITORING_TOPIC
from flowtally.operators import records, routing
from flowtally.plans.skew import repartition_small_input
from flowtally.schemas import RECORD_FIELDS
from flowtally.sources.tables import write_table
from flowtally.sources.topics import Topics


@dataclass(frozen=True)
class DecodedTopic:
    """The output tables of :func:`decode_topic`, read back from storage."""

    records: DataFrame
    quarantine: DataFrame


def decode_topic(
    topics: Topics,
    output: str,
    topic: str = MONITORING_TOPIC,
    strict: bool = False,
    payload_format: PayloadFormat = JSON,
) -> DecodedTopic:
    """Decode a topic into ``output/outcome=records``, and its unfit payloads into ``output/outcome=quarantine``.

    Both come from one write, so each payload is parsed once and neither table appears without the other. With
    ``strict``, the first unfit payload fails the job instead.
    """
    decoded = records.decode(
        repartition_small_input(topics.read(topic, skip_replays=True)), payload_format
    )
    if strict:
        decoded = records.fail_on_invalid_payloads(decoded)
    outcome = F.when(F.col("reason").isNull(), "records").otherwise("quarantine")
    classified = (
        records.drop_valid_payload_bytes(decoded)
        .drop("extras")
        .withColumn("outcome", outcome)
    )
    written = write_table(classified, output, "outcome")
    return DecodedTopic(
        records=written.filter(F.col("outcome") == "records").select(
            *records.ENVELOPE_COLUMNS, *RECORD_FIELDS
        ),
        quarantine=records.get_quarantine_records(
            written.filter(F.col("outcome") == "quarantine")
        ),
    )


def quarantine_topic(
    topics: Topics,
    output: str,
    topic: str = MONITORING_TOPIC,
    payload_format: PayloadFormat = JSON,
) -> DataFrame:
    """Write only a topic's invalid payloads to ``output``, one row per partition and offset."""
    decoded = records.decode(
        repartition_small_input(topics.read(topic)), payload_format
    )
    return write_table(records.get_quarantine_records(decoded), output)


def publish_log(
    log: DataFrame,
    topics: Topics,
    load: str,
    topic: str = MONITORING_TOPIC,
    payload_format: PayloadFormat = JSON,
) -> None:
    """Replay archived records to a topic as keyed payloads. Idempotent: an already published ``load`` is skipped."""
    enveloped = records.with_envelope_columns(repartition_small_input(log))
    topics.append(records.encode(enveloped, topic, payload_format), load)


def write_branches(
    envelopes: DataFrame,
    conditions: Sequence[tuple[str, Column]],
    default_topic: str,
    output: str,
) -> DataFrame:
    """Route each message to the topic of its first matching condition, and write it under ``output/topic=<name>``.

    Conditions can reference the envelope columns and ``body``. ``from_topic`` holds the source topic.
    """
    routed = routing.branch(routing.with_body(envelopes), conditions, default_topic)
    return write_table(routing.to_routed_envelopes(routed), output, "topic")
