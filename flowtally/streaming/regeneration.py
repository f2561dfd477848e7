"""Regeneration jobs that stream the monitoring topic and write each monitor's copies back to it."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame

from flowtally.model import InvalidMonitor, Monitor
from flowtally.operators import records
from flowtally.operators.regeneration import (
    audit_columns,
    derive_copy_session,
    is_monitored_by,
    match_records,
    relabel_matches,
    build_route_lookup,
)
from flowtally.operators.topology import find_feedback_loops
from flowtally.schemas import POSITION_COLUMNS
from flowtally.sources.stored import AppendTable
from flowtally.sources.topics import FileTopics, Topics
from flowtally.streaming.decoding import DecodingJob

AUDIT_SCHEMA = (
    "monitor string, client_role string, partition_no int, log_offset bigint, ts timestamp, "
    "original_client string, sink_count bigint, copy_session string"
)


class RegenerationJob(DecodingJob):
    """Appends encoded copies of the monitoring topic's records to ``output``.

    Copies are written to the monitoring topic with their original key and any unknown payload fields preserved.
    ``output`` may be the same as ``topics``, in which case copies are written alongside the originals. It defaults
    to the job's ``copies`` directory. If ``audited`` is set, the ``audit`` table gets one row per copy, linking
    its session to the partition and offset of the raw record.
    """

    COLUMNS = [*DecodingJob.COLUMNS, "extras"]

    def __init__(
        self,
        topics: Topics,
        folder: str,
        output: Topics | None = None,
        audited: bool = False,
        **options,
    ):
        super().__init__(topics, folder, **options)
        self.output = output or FileTopics(self.spark, f"{folder}/copies")
        self.audit = (
            AppendTable(self.spark, f"{folder}/audit", AUDIT_SCHEMA)
            if audited
            else None
        )

    @abstractmethod
    def matches_of(self, valid_records: DataFrame) -> DataFrame:
        """Return one row per required copy of each record, with ``monitor``, ``client_role`` and ``mapped_topic``."""

    def process_records(self, valid_records: DataFrame, load_id: str) -> None:
        matches = self.matches_of(valid_records)
        self.output.append(
            records.encode(
                relabel_matches(matches, POSITION_COLUMNS),
                self.topic,
                self.payload_format,
            ),
            load_id,
        )
        if self.audit:
            copy_session = derive_copy_session(POSITION_COLUMNS).alias("copy_session")
            self.audit.append(
                matches.select("*", *audit_columns(), copy_session), load_id
            )

    def written(self) -> DataFrame:
        """Read and decode the output topic. Validation is skipped because it is assumed to contain only copies."""
        return records.decode_unchecked(
            self.output.read(self.topic), self.payload_format
        )


class MonitorRegenerationJob(RegenerationJob):
    """Regenerates records for a single monitor."""

    def __init__(self, topics: Topics, monitor: Monitor, folder: str, **options):
        super().__init__(topics, folder, **options)
        self.monitor = monitor

    def is_wanted(self) -> Column:
        return is_monitored_by(self.monitor)

    def matches_of(self, valid_records: DataFrame) -> DataFrame:
        return match_records(valid_records, self.monitor)


class SharedRegenerationJob(RegenerationJob):
    """Regenerates records for all monitors in ``routes`` from a shared stream. Each monitor sees every record.

    Routes are read only once. To add or update monitors at runtime, see :mod:`flowtally.streaming.launches`.
    """

    def __init__(self, topics: Topics, routes: DataFrame, folder: str, **options):
        super().__init__(topics, folder, **options)
        self.routes = build_route_lookup(routes)
        if self.output == topics:
            _require_no_feedback_loops(self.routes.table)

    def matches_of(self, valid_records: DataFrame) -> DataFrame:
        return self.routes.join(valid_records)


def _require_no_feedback_loops(routes: DataFrame) -> None:
    feedback_loop = find_feedback_loops(routes).first()
    if feedback_loop is not None:
        raise InvalidMonitor(
            f"copies of monitor {feedback_loop.monitor!r} would come back to it and circle forever"
        )
