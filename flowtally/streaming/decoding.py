"""Base class for jobs that decode the raw monitoring topic and quarantine invalid payloads."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.json_payloads import JSON
from flowtally.functions.payloads import PayloadFormat
from flowtally.model import MONITORING_TOPIC
from flowtally.operators import records
from flowtally.plans.reuse import cached
from flowtally.plans.skew import repartition_small_input
from flowtally.schemas import RECORD_FIELDS
from flowtally.sources.stored import AppendTable
from flowtally.sources.topics import Topics
from flowtally.streaming.job import Batch, StreamingJob


class DecodingJob(StreamingJob):
    """Decodes each batch once, appends invalid payloads to ``quarantine`` and processes the valid records.

    The batch is cached across both writes, with valid records filtered by :meth:`is_wanted` and pruned to ``COLUMNS``.
    """

    COLUMNS = [*records.ENVELOPE_COLUMNS, *RECORD_FIELDS]
    # Avoid double-counting records that an upstream job resent after a failure.
    SKIPS_REPLAYS = True

    def __init__(
        self,
        topics: Topics,
        folder: str,
        topic: str = MONITORING_TOPIC,
        payload_format: PayloadFormat = JSON,
    ):
        super().__init__(topics.spark, folder)
        self.topics = topics
        self.topic = topic
        self.payload_format = payload_format
        self.has_state = self.SKIPS_REPLAYS and topics.HAS_REPLAYS
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", records.QUARANTINE_SCHEMA
        )

    @abstractmethod
    def process_records(self, valid_df: DataFrame, load: str) -> None:
        """Process a batch's valid records. All writes must be appends that use ``load`` as the load name."""

    def is_wanted(self) -> Column:
        """Return a cheap predicate that selects which records to keep before the batch is cached."""
        return F.lit(True)

    def source(self, batch_limit: int | None) -> DataFrame:
        return self.topics.stream(
            self.topic, batch_limit, skip_replays=self.SKIPS_REPLAYS
        )

    def process(self, batch: Batch) -> None:
        decoded_df = records.decode(
            repartition_small_input(batch.rows), self.payload_format
        )
        is_invalid = F.isnotnull("reason")
        quarantine_col = F.when(
            is_invalid, F.struct(*records.ENVELOPE_COLUMNS, "payload", "reason")
        ).alias("unfit")
        with cached(
            decoded_df.filter(is_invalid | self.is_wanted()).select(
                *self.COLUMNS, quarantine_col
            )
        ) as cached_df:
            self.quarantine.append(
                records.get_quarantine_records(cached_df.select("unfit.*")), batch.load
            )
            self.process_records(
                cached_df.filter(F.isnull("unfit")).drop("unfit"), batch.load
            )
