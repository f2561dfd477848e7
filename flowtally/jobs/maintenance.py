"""Maintenance jobs that rewrite stored data: backfilling a corrected monitor's copies and rolling up old log rows."""

import hashlib
from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.delivery import total
from flowtally.functions.times import HOUR, timestamp_literal, utc_day, window_start
from flowtally.model import Monitor
from flowtally.operators.regeneration import regenerate_each
from flowtally.schemas import CLIENT_COLUMNS, LOG_SCHEMA
from flowtally.sources.folders import Folder
from flowtally.sources.stored import VersionedTable
from flowtally.sources.tables import write_table

RAW, HOURLY = "raw", "hourly"
TIERED_LOG_SCHEMA = f"{LOG_SCHEMA}, records bigint, tier string"


class TotalsMismatchError(RuntimeError):
    """Raised when a rewritten log's record or message totals differ from its input's."""


class CopyStore:
    """Stores monitors' copies partitioned by monitor and UTC day, so each partition can be rebuilt independently."""

    def __init__(self, spark: SparkSession, path: str):
        # Monitor names are free text, so partition directories use their hash.
        self.table = VersionedTable(
            spark,
            path,
            LOG_SCHEMA,
            part=F.concat_ws("_", F.md5("cluster_id"), utc_day("ts")),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def rebuild(
        self, log: DataFrame, monitors: Sequence[Monitor], since: date | None = None
    ) -> None:
        """Atomically replace the stored copies of ``monitors``, optionally only from day ``since`` onward.

        Partitions for days on which a corrected monitor no longer matches any records are cleared too.
        """
        if since is not None:
            log = log.filter(
                F.col("ts")
                >= timestamp_literal(datetime.combine(since, time.min, timezone.utc))
            )
        hashes = {
            hashlib.md5(monitor.name.encode(), usedforsecurity=False).hexdigest()
            for monitor in monitors
        }

        def should_rebuild(partition_name: str) -> bool:
            monitor_hash, _, day = partition_name.partition("_")
            return monitor_hash in hashes and (
                since is None or day >= since.isoformat()
            )

        self.table.replace(
            filter(should_rebuild, self.table.parts), regenerate_each(log, monitors)
        )


def roll_up_log(log: DataFrame, cutoff: datetime, output: str) -> DataFrame:
    """Write ``log`` to the new directory ``output``, aggregating rows before ``cutoff`` into hourly client totals.

    ``tier`` marks a row as hourly or raw, and ``records`` counts the log rows it represents. The output can be rolled
    up again, including with a later cutoff. It is published only after its totals are validated against the input's.
    """
    spark, tiered = log.sparkSession, _with_tiers(log)
    is_recent = (F.col("tier") == RAW) & (F.col("ts") >= timestamp_literal(cutoff))
    hourly_totals = (
        tiered.filter(~is_recent)
        .groupBy(*CLIENT_COLUMNS, window_start("ts", HOUR).alias("ts"))
        .agg(
            F.lit(HOURLY).alias("tier"),
            F.sum("records").alias("records"),
            total("msg_count").alias("msg_count"),
        )
    )
    rolled_up = tiered.filter(is_recent).unionByName(
        hourly_totals, allowMissingColumns=True
    )

    target = Folder(spark, output)
    with target.parent.publishing(target.name) as staging_dir:
        validate_totals(tiered, write_table(rolled_up, staging_dir.path, "tier"))
    return spark.read.schema(rolled_up.schema).parquet(target.path)


def _with_tiers(log: DataFrame) -> DataFrame:
    """Default ``tier`` to raw and ``records`` to 1 for rows that have never been rolled up."""
    defaults = {"records": F.lit(1).cast("long"), "tier": F.lit(RAW)}
    return log.withColumns(
        {
            name: F.coalesce(name, value) if name in log.columns else value
            for name, value in defaults.items()
        }
    )


def validate_totals(before: DataFrame, after: DataFrame) -> None:
    """Raise :class:`TotalsMismatchError` if any client's hourly record or message totals differ between the logs."""

    def select_signed_counts(log: DataFrame, sign: int) -> DataFrame:
        counts = ((sign * F.col(name)).alias(name) for name in ("records", "msg_count"))
        return log.select(
            *CLIENT_COLUMNS, window_start("ts", HOUR).alias("hour"), *counts
        )

    deltas = (
        select_signed_counts(after, 1)
        .union(select_signed_counts(before, -1))
        .groupBy(*CLIENT_COLUMNS, "hour")
        .agg(total("records").alias("records"), total("msg_count").alias("messages"))
    )
    mismatch = deltas.filter((F.col("records") != 0) | (F.col("messages") != 0)).first()
    if mismatch is not None:
        raise TotalsMismatchError(
            f"the rewritten log differs from its input by {mismatch.asDict()}"
        )
