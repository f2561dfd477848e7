"""Read and write Kafka- or Parquet-backed topics as envelopes (topic, partition, offset, timestamp, key, payload)."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.schemas import ENVELOPE_SCHEMA
from flowtally.sources.folders import Folder
from flowtally.sources.stored import AppendTable
from flowtally.sources.tables import read_parquet, stream_parquet

KAFKA_SCHEME = "kafka://"
# Maps envelope columns to their names in Spark's Kafka connector.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition_no": "partition",
    "log_offset": "offset",
    "ts": "timestamp",
    "msg_key": "key",
    "payload": "value",
}
# Header holding a message's deduplication key, which is stable across retries of a load.
SEND_ID_HEADER = "send_id"


@dataclass(frozen=True)
class FileTopics:
    """Topics backed by a Parquet file or folder. Appends are exactly-once and preserve partitions and offsets."""

    spark: SparkSession
    path: str
    # Batch limit for latency-sensitive jobs.
    BRIEF_BATCH = 16
    HAS_REPLAYS = False

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> Self:
        """Open the topics at ``path``, creating the folder if needed so streams can start before the first append."""
        Folder(spark, path).make()
        return cls(spark, path)

    def read(self, *topics: str, skip_replays: bool = False) -> DataFrame:
        """Read all messages from ``topics``. ``skip_replays`` has no effect because files contain no replays."""
        return read_parquet(self.spark, self.path, ENVELOPE_SCHEMA).filter(
            F.col("topic").isin(*topics)
        )

    def stream(
        self, topic: str, batch_limit: int | None = None, skip_replays: bool = False
    ) -> DataFrame:
        """Stream ``topic`` from its earliest message, with at most ``batch_limit`` files per micro-batch."""
        envelopes_df = stream_parquet(
            self.spark, self.path, ENVELOPE_SCHEMA, batch_limit, loads_cut_by="topic"
        )
        return envelopes_df.filter(F.col("topic") == topic)

    def append(self, envelopes_df: DataFrame, load: str) -> None:
        """Append each envelope to its topic, unless ``load`` has already been written."""
        self._table.append(envelopes_df, load)

    @cached_property
    def _table(self) -> AppendTable:
        return AppendTable(
            self.spark, self.path, ENVELOPE_SCHEMA, partition_by=["topic"]
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics accessed through the ``spark-sql-kafka`` connector. Appends are at-least-once.

    ``properties`` holds additional Kafka client configuration, such as security settings.
    """

    spark: SparkSession
    servers: str
    properties: Mapping[str, str] = field(
        default_factory=dict, compare=False, repr=False
    )
    BRIEF_BATCH = 1_000_000
    HAS_REPLAYS = True

    def read(self, *topics: str, skip_replays: bool = False) -> DataFrame:
        """Read all messages from ``topics``, applying :func:`deduplicate_replays` if ``skip_replays`` is set."""
        messages_df = (
            self.spark.read.format("kafka").options(**self.read_options(*topics)).load()
        )
        return from_kafka(
            deduplicate_replays(messages_df) if skip_replays else messages_df
        )

    def stream(
        self, topic: str, batch_limit: int | None = None, skip_replays: bool = False
    ) -> DataFrame:
        """Stream ``topic`` from the earliest offsets, with at most ``batch_limit`` messages per micro-batch."""
        messages_df = self.connector_stream(topic, batch_limit)
        return from_kafka(
            deduplicate_replays(messages_df) if skip_replays else messages_df
        )

    def connector_stream(self, topic: str, batch_limit: int | None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(topic)
        )
        if batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return reader.load()

    def append(self, envelopes_df: DataFrame, load: str) -> None:
        """Send each envelope to its topic with a send ID, so readers can deduplicate retries of ``load``."""
        to_kafka(envelopes_df, load).write.format("kafka").options(
            **self._client_options()
        ).save()

    def read_options(self, *topics: str) -> dict[str, str]:
        source_options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return self._client_options() | source_options

    def _client_options(self) -> dict[str, str]:
        properties = {**self.properties, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in properties.items()}


Topics = FileTopics | KafkaTopics


def open_topics(spark: SparkSession, location: str) -> Topics:
    """Open ``kafka://host:port[,host:port][?property=value&...]`` as Kafka topics, or any other location as Parquet."""
    location = str(location)
    if location.startswith(KAFKA_SCHEME):
        servers, _, query_string = location.removeprefix(KAFKA_SCHEME).partition("?")
        return KafkaTopics(spark, servers, dict(parse_qsl(query_string)))
    return FileTopics(spark, location)


def from_kafka(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        *(F.col(kafka_name).alias(name) for name, kafka_name in KAFKA_COLUMNS.items())
    )


def to_kafka(envelopes_df: DataFrame, load: str) -> DataFrame:
    """Convert envelopes to Kafka sink rows, leaving Kafka to assign partitions and offsets.

    The send ID is a hash of ``load`` and the full envelope, including its original partition and offset. Equal messages
    from different partitions, offsets or loads get different IDs; only identical envelopes in one load share an ID.
    """
    sink_cols = (
        F.col(name).alias(KAFKA_COLUMNS[name])
        for name in ("topic", "ts", "msg_key", "payload")
    )
    hash_cols = (
        F.unix_micros(name).alias(name) if name == "ts" else name
        for name in KAFKA_COLUMNS
    )
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(F.lit(load).alias("load"), *hash_cols)), 256)
    )
    header = F.struct(
        F.lit(SEND_ID_HEADER).alias("key"), F.substring(digest, 1, 16).alias("value")
    )
    return envelopes_df.select(*sink_cols, F.array(header).alias("headers"))


def deduplicate_replays(messages_df: DataFrame) -> DataFrame:
    """Deduplicate Kafka source rows on the send ID added by :func:`to_kafka`.

    Messages from other producers have no send ID and pass through without a shuffle or state. Streaming queries
    keep send IDs in state indefinitely, because a job may replay its last batch after any amount of downtime.
    """
    send_id = F.get(
        F.filter("headers", lambda header: header["key"] == SEND_ID_HEADER), 0
    )["value"]
    keyed_df = messages_df.withColumn(SEND_ID_HEADER, send_id)
    deduplicated_df = keyed_df.filter(F.isnotnull(SEND_ID_HEADER)).dropDuplicates(
        [SEND_ID_HEADER]
    )
    return deduplicated_df.unionByName(keyed_df.filter(F.isnull(SEND_ID_HEADER))).drop(
        SEND_ID_HEADER
    )
