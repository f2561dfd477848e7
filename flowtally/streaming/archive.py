"""Archive the raw monitoring topic to the log table read by the delivery jobs and queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators import records
from flowtally.schemas import LOG_SCHEMA
from flowtally.sources.stored import AppendTable
from flowtally.sources.topics import Topics
from flowtally.streaming.decoding import DecodingJob


class Archive(DecodingJob):
    """Appends every valid record to ``log``, using the processing time as its arrival time.

    ``log_path`` is the table's location and defaults to the job's ``log`` subfolder. Other jobs can stream from
    the table while it is being written.
    """

    def __init__(
        self, topics: Topics, folder: str, log_path: str | None = None, **options
    ):
        super().__init__(topics, folder, **options)
        self.log = AppendTable(self.spark, log_path or f"{folder}/log", LOG_SCHEMA)

    def process_records(self, valid_df: DataFrame, load: str) -> None:
        self.log.append(
            records.to_log_rows(valid_df, arrived_at=F.current_timestamp()), load
        )
