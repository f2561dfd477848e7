"""Streaming jobs that deduplicate reports and sessionize client activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.times import shift_timestamp, utc_day
from flowtally.operators import timelines
from flowtally.plans.reuse import cached
from flowtally.schemas import CLIENT_COLUMNS, LOG_SCHEMA, REPORT_COLUMNS, column_names
from flowtally.sources.stored import AppendTable, VersionedTable
from flowtally.sources.tables import stream_parquet
from flowtally.streaming.job import Batch, StatefulJob, StreamingJob

ACTIVITY_SESSIONS_SCHEMA = (
    "cluster_id string, client_type string, topic string, first_ts timestamp, last_ts timestamp, "
    "records bigint, messages bigint"
)
CLIENT_BUCKETS = 16


class ReportDeduplicationJob(StatefulJob):
    """Appends each report to ``clean_log`` exactly once, no matter how late its duplicates arrive.

    There is no watermark because duplicates can be arbitrarily late. The job uses an aggregation, which unlike
    ``dropDuplicates`` combines heavily duplicated reports before the shuffle. A report is emitted only in the batch
    where it first appears, with the lowest record ID among its rows in that batch.
    """

    def __init__(self, spark: SparkSession, log_path: str, folder: str):
        super().__init__(spark, folder)
        self.log_path = log_path
        self.clean_log = self.output = AppendTable(
            spark, f"{folder}/clean_log", LOG_SCHEMA
        )

    def source(self, batch_limit: int | None) -> DataFrame:
        log = stream_parquet(self.spark, self.log_path, LOG_SCHEMA, batch_limit)
        # In a streaming query, current_timestamp() is the batch timestamp, which is checkpointed for replays.
        reports = (
            log.withColumn("batch_time", F.current_timestamp())
            .groupBy(*REPORT_COLUMNS)
            .agg(
                F.min("record_id").alias("record_id"),
                F.min_by("arrived_at", "record_id").alias("arrived_at"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        return reports.filter("is_new")


class ClientActivityJob(StreamingJob):
    """Maintains client activity sessions in the ``spells`` table. A late record can extend a session or merge two.

    Sessions are partitioned by client hash bucket and current end date. Each batch reads its clients' partitions
    from its earliest record onward, allowing for ``gap``, and rewrites only those in which a session changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        folder: str,
        gap: timedelta = timelines.ACTIVITY_SESSION_GAP,
    ):
        super().__init__(spark, folder)
        self.log_path, self.gap = log_path, gap

    @property
    def table(self) -> VersionedTable:
        return self.versioned(
            "spells",
            ACTIVITY_SESSIONS_SCHEMA,
            F.concat_ws("_", _client_bucket(), utc_day("last_ts")),
        )

    def source(self, batch_limit: int | None) -> DataFrame:
        return stream_parquet(
            self.spark, self.log_path, LOG_SCHEMA, batch_limit
        ).select(*CLIENT_COLUMNS, "ts", "msg_count")

    def process(self, batch: Batch) -> None:
        table = self.table
        if batch.is_in(table):
            return

        def sum_deltas(sessions: DataFrame) -> DataFrame:
            totals = sessions.groupBy(*CLIENT_COLUMNS, "first_ts", "last_ts").sum(
                "records", "messages"
            )
            return (
                totals.toDF(*column_names(ACTIVITY_SESSIONS_SCHEMA))
                .filter(F.col("records") != 0)
                .repartition(table.part)
            )

        with cached(
            timelines.build_partial_sessions(batch.rows, self.gap)
        ) as partial_sessions:
            cutoffs = partial_sessions.groupBy(*CLIENT_COLUMNS).agg(
                shift_timestamp(F.min("first_ts"), -self.gap).alias("since")
            )
            stored_sessions = table.read(_list_partitions_since(table, cutoffs)).join(
                cutoffs, CLIENT_COLUMNS
            )
            candidate_sessions = stored_sessions.filter(
                F.col("last_ts") >= F.col("since")
            ).drop("since")
            # Retract existing sessions by negating their counts, so unchanged sessions cancel out.
            retractions = candidate_sessions.withColumns(
                {name: -F.col(name) for name in ("records", "messages")}
            )
            merged_sessions = timelines.merge_activity_sessions(
                partial_sessions.unionByName(candidate_sessions), self.gap
            )
            table.merge(
                sum_deltas(merged_sessions.unionByName(retractions)),
                sum_deltas,
                batch.marks,
            )


def _client_bucket() -> Column:
    return F.pmod(F.xxhash64(*CLIENT_COLUMNS), CLIENT_BUCKETS).cast("string")


def _list_partitions_since(table: VersionedTable, cutoffs: DataFrame) -> list[str]:
    if not table.parts:
        return []
    min_day_by_bucket = dict(
        cutoffs.groupBy(_client_bucket())
        .agg(utc_day(F.min("since")).cast("string"))
        .collect()
    )
    partition_values = {partition: partition.split("_") for partition in table.parts}
    return [
        partition
        for partition, (bucket, day) in partition_values.items()
        if bucket in min_day_by_bucket and day >= min_day_by_bucket[bucket]
    ]
