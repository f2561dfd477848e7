"""Discover clients in the monitoring topic and record each one in a catalog exactly once."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame

from flowtally.operators.discovery import SearchLimits, discover_clients
from flowtally.schemas import CLIENT_COLUMNS
from flowtally.sources.folders import TempFolder
from flowtally.sources.stored import AppendTable
from flowtally.sources.tables import LOAD_COLUMN, create_empty_df, write_table
from flowtally.sources.topics import Topics
from flowtally.streaming.decoding import DecodingJob

CATALOG_SCHEMA = (
    "cluster_id string, client_type string, topic string, client_key string"
)
POLL_INTERVAL = timedelta(milliseconds=250)


class Discovery(DecodingJob):
    """Appends each client to ``catalog`` when it is first seen.

    The catalog serves as the job's state. Each batch is reduced to its distinct clients before the shuffle. This
    avoids the skew of a streaming ``dropDuplicates``, which would send all of a high-volume client's rows to one task.

    Catalog loads are listed once per start. When a batch would read more than ``MAX_FOLDERS`` folders, they are
    compacted into one working copy, which keeps the number of files opened per batch from growing over time.
    """

    COLUMNS = CLIENT_COLUMNS
    SKIPS_REPLAYS = False
    MAX_FOLDERS = 32

    def __init__(self, topics: Topics, folder: str, **options):
        super().__init__(topics, folder, **options)
        self.catalog = AppendTable(self.spark, f"{folder}/catalog", CATALOG_SCHEMA)
        self._last_find = time.monotonic()
        self._batches_done = 0
        self._known_in: list[str] | None = None
        self._working_copy: TempFolder | None = None

    def source(self, batch_limit: int | None) -> DataFrame:
        # Invalidate the cached listing: another run may have appended to the catalog since this one stopped.
        self._known_in = None
        return super().source(batch_limit)

    def known_clients(self) -> DataFrame:
        """Read the catalog using the cached listing, compacting it if it exceeds ``MAX_FOLDERS`` folders."""
        catalog_folder = self.catalog.folder
        if self._known_in is None:
            self._known_in = [
                f"{catalog_folder.path}/{name}"
                for name in catalog_folder.names(f"{LOAD_COLUMN}=*")
            ]
        if not self._known_in:
            return create_empty_df(self.spark, CATALOG_SCHEMA)
        clients_df = self.spark.read.schema(CATALOG_SCHEMA).parquet(*self._known_in)
        if len(self._known_in) > self.MAX_FOLDERS:
            previous_copy = self._working_copy
            compacted_copy = TempFolder(catalog_folder.parent / "known", "clients")
            clients_df = write_table(clients_df.hint("rebalance"), compacted_copy.path)
            self._known_in, self._working_copy = [compacted_copy.path], compacted_copy
            if previous_copy:
                previous_copy.discard()
        return clients_df

    def process_records(self, valid_df: DataFrame, load: str) -> None:
        new_clients_df = discover_clients(valid_df).join(
            self.known_clients(), CLIENT_COLUMNS, "left_anti"
        )
        if self.catalog.append(new_clients_df, load):
            self._known_in.append(f"{self.catalog.folder.path}/{LOAD_COLUMN}={load}")
            self._last_find = time.monotonic()
        self._batches_done += 1

    def search(
        self, limits: SearchLimits = SearchLimits(), batch_limit: int | None = None
    ) -> DataFrame:
        """Consume the topic until a wall-clock timeout in ``limits`` expires, and return the discovered clients.

        Any backlog is read in batches of ``batch_limit``, whose default depends on the topic backend. The total
        timeout cancels the in-flight batch, so the result covers only earlier batches and the next search
        reprocesses it. The idle timeout waits for the in-flight batch, since it may contain a new client. A topic
        with no new messages also counts as idle.
        """
        self._last_find = start_time = time.monotonic()
        query = self.start(POLL_INTERVAL, batch_limit or self.topics.BRIEF_BATCH)
        try:
            last_batch_count = self._batches_done
            while not query.awaitTermination(POLL_INTERVAL.total_seconds()):
                is_between_batches = (
                    self._batches_done > last_batch_count
                    or not query.status["isDataAvailable"]
                )
                is_idle = (
                    is_between_batches
                    and time.monotonic() - self._last_find > limits.idle.total_seconds()
                )
                if (
                    is_idle
                    or time.monotonic() - start_time > limits.total.total_seconds()
                ):
                    break
                last_batch_count = self._batches_done
        finally:
            query.stop()
        return self.catalog.read()
