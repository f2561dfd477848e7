"""Convert between message envelopes and typed monitoring records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.json_payloads import JSON
from flowtally.functions.payloads import PayloadFormat
from flowtally.model import MONITORING_TOPIC
from flowtally.plans.reuse import with_column_no_pushdown
from flowtally.schemas import (
    CLIENT_COLUMNS,
    LOG_SCHEMA,
    POSITION_COLUMNS,
    RECORD_FIELDS,
    column_names,
)

ENVELOPE_COLUMNS = [*POSITION_COLUMNS, "ts", "msg_key"]
QUARANTINE_SCHEMA = (
    "partition_no int, log_offset bigint, ts timestamp, msg_key binary, payload binary, "
    "reason string, times_read bigint"
)
# A record ID packs the offset (up to ~17 trillion) into the low bits and the partition (up to ~1 million) into the rest.
OFFSET_BITS = 44
PARTITION_BITS = 64 - OFFSET_BITS


def decode(envelopes: DataFrame, payload_format: PayloadFormat = JSON) -> DataFrame:
    """Parse each envelope's payload into record fields and a rejection ``reason``, which is null for valid payloads.

    ``topic`` becomes the topic that the record describes. A missing cluster, client type or topic defaults to ''
    so that the record still belongs to a client. ``extras`` holds the remaining payload fields, still encoded.
    """
    record = F.col("record")
    fields = [
        (
            F.coalesce(record[name], F.lit(""))
            if name in CLIENT_COLUMNS
            else record[name]
        ).alias(name)
        for name in RECORD_FIELDS
    ]
    return payload_format.parse(envelopes).select(
        *ENVELOPE_COLUMNS, "payload", *fields, "extras", "reason"
    )


def decode_unchecked(
    envelopes: DataFrame, payload_format: PayloadFormat = JSON
) -> DataFrame:
    """Parse payloads written by :func:`encode` without validation, at half the cost of :func:`decode`."""
    parsed = with_column_no_pushdown(
        envelopes, "record", payload_format.parse_unchecked()
    )
    return parsed.select(*ENVELOPE_COLUMNS, "payload", "record.*")


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the valid records in ``decoded``."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def drop_valid_payload_bytes(decoded: DataFrame) -> DataFrame:
    """Null out valid records' payloads to halve the data size. Invalid records have only their bytes, so keep those."""
    return decoded.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def fail_on_invalid_payloads(decoded: DataFrame) -> DataFrame:
    """Pass ``decoded`` through, failing the job with the partition, offset and reason if a payload is invalid."""
    message = F.format_string(
        "payload at partition %d, offset %d is unfit: %s", *POSITION_COLUMNS, "reason"
    )
    return decoded.filter(F.assert_true(F.col("reason").isNull(), message).isNull())


def get_quarantine_records(decoded: DataFrame) -> DataFrame:
    """Return deduplicated invalid records with their position, raw payload, rejection reason and read count."""
    rejected = decoded.filter(F.col("reason").isNotNull())
    return rejected.groupBy(*ENVELOPE_COLUMNS, "payload", "reason").agg(
        F.count("*").alias("times_read")
    )


def encode(
    records: DataFrame,
    topic: str = MONITORING_TOPIC,
    payload_format: PayloadFormat = JSON,
) -> DataFrame:
    """Serialize records into envelopes for ``topic``, preserving any ``extras`` from :func:`decode`."""
    payload = payload_format.serialize(
        F.col("extras") if "extras" in records.columns else F.lit(None)
    )
    return records.select(
        F.lit(topic).alias("topic"), *ENVELOPE_COLUMNS, payload.alias("payload")
    )


def to_log_rows(records: DataFrame, arrived_at: Column) -> DataFrame:
    """Convert decoded records to the log schema.

    The record ID is derived from the partition and offset, so it is stable across rereads and unique per position.
    An out-of-range position fails the job. Keys that aren't valid UTF-8 are hex-encoded, since replacing the invalid
    bytes could make distinct keys collide.
    """
    partition = F.col("partition_no").cast("long")
    offset = F.col("log_offset")
    is_in_range = partition.between(0, 2**PARTITION_BITS - 1) & offset.between(
        0, 2**OFFSET_BITS - 1
    )
    range_error = F.raise_error(
        F.format_string(
            "partition %d, offset %d doesn't fit into a record id", *POSITION_COLUMNS
        )
    )
    record_id = F.when(
        is_in_range, F.shiftleft(partition, OFFSET_BITS).bitwiseOR(offset)
    ).otherwise(range_error)
    key = F.col("msg_key")
    record_key = F.coalesce(
        F.try_validate_utf8(key.cast("string")), F.concat(F.lit("0x"), F.hex(key))
    )
    rows = records.withColumns(
        {"record_id": record_id, "record_key": record_key, "arrived_at": arrived_at}
    )
    return rows.select(*column_names(LOG_SCHEMA))


def with_envelope_columns(log: DataFrame) -> DataFrame:
    """Add the columns :func:`encode` needs to archived log rows, using the record ID as the offset in partition 0."""
    return log.withColumns(
        {
            "partition_no": F.lit(0),
            "log_offset": F.col("record_id"),
            "msg_key": F.col("record_key").cast("binary"),
        }
    )
