"""Streaming job that reconciles a topic with its replica to verify delivery of each message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.model import REPLICA_SUFFIX
from flowtally.operators.replicas import (
    match_replica_messages,
    union_fingerprinted_envelopes,
)
from flowtally.schemas import POSITION_COLUMNS
from flowtally.sources.stored import AppendTable
from flowtally.sources.topics import Topics
from flowtally.streaming.job import StatefulJob

VERDICTS_SCHEMA = "partition_no int, log_offset bigint, ts timestamp, matches bigint, replica_offset bigint"


class ReplicaMatchJob(StatefulJob):
    """Matches messages between a topic and its replica, regardless of arrival order or delay.

    State holds the offsets, but not the payload, of every message seen on either side. Each batch appends
    results to ``verdicts`` only for the messages it updates, and :meth:`read` returns the latest results.
    """

    def __init__(
        self,
        origin: Topics,
        mirror: Topics,
        topic: str,
        folder: str,
        suffix: str = REPLICA_SUFFIX,
    ):
        super().__init__(origin.spark, folder)
        self.origin = origin
        self.mirror = mirror
        self.topic = topic
        self.suffix = suffix
        self.verdicts = self.output = AppendTable(
            self.spark, f"{folder}/verdicts", VERDICTS_SCHEMA
        )

    def source(self, batch_limit: int | None) -> DataFrame:
        origin_stream = self.origin.stream(self.topic, batch_limit)
        replica_stream = self.mirror.stream(self.topic + self.suffix, batch_limit)
        return match_replica_messages(
            union_fingerprinted_envelopes(origin_stream, replica_stream)
        )

    def read(self) -> DataFrame:
        """Return each origin position's status, ``delivered`` or ``missing``. Match counts never decrease."""
        latest = (
            self.verdicts.read()
            .groupBy(*POSITION_COLUMNS, "ts")
            .agg(
                F.max("matches").alias("matches"),
                F.min("replica_offset").alias("replica_offset"),
            )
        )
        return latest.withColumn(
            "status", F.when(F.col("matches") > 0, "delivered").otherwise("missing")
        )
