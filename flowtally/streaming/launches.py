"""Streaming job that launches newly submitted monitors without interrupting running ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators import specs
from flowtally.operators.regeneration import relabel_matches, build_route_lookup
from flowtally.plans.lookup import LookupTable
from flowtally.plans.reuse import materialize
from flowtally.plans.skew import splittable_join
from flowtally.schemas import LOG_SCHEMA, SPECS_SCHEMA, column_names
from flowtally.sources.stored import AppendTable
from flowtally.sources.tables import read_parquet, stream_parquet
from flowtally.streaming.job import Batch, StreamingJob


class LiveLaunchJob(StreamingJob):
    """Streams launch specs together with the log and appends each monitor's records to ``copies``.

    A record is copied using the launch that was active at its arrival time, or the monitor's first launch if the
    record predates it. New monitors are therefore backfilled from the earliest record by rereading the log files
    listed in ``consumed``, in a single pass for all new monitors in a batch. Invalid launches are written to
    ``refused`` and do not replace the active launch.

    ``batch_limit`` does not apply to launches. If a relaunch is nevertheless seen after records with a later arrival
    time, their copies stay under the previous launch and the relaunch applies from the next record.
    """

    def __init__(
        self, spark: SparkSession, specs_path: str, log_path: str, folder: str
    ):
        super().__init__(spark, folder)
        self.specs_path = specs_path
        self.log_path = log_path
        self.accepted = AppendTable(
            spark, f"{folder}/accepted", f"{SPECS_SCHEMA}, batch bigint"
        )
        self.refused = AppendTable(
            spark, f"{folder}/refused", f"{SPECS_SCHEMA}, reason string"
        )
        self.consumed = AppendTable(spark, f"{folder}/consumed", "file string")
        self.copies = AppendTable(
            spark,
            f"{folder}/copies",
            f"{LOG_SCHEMA}, spec_id bigint, is_replayed boolean",
        )

    def source(self, batch_limit: int | None) -> DataFrame:
        records = _with_file_path(
            stream_parquet(self.spark, self.log_path, LOG_SCHEMA, batch_limit)
        )
        return stream_parquet(self.spark, self.specs_path, SPECS_SCHEMA).unionByName(
            records, allowMissingColumns=True
        )

    def process(self, batch: Batch) -> None:
        submitted_specs = specs.with_faults(batch.rows.filter(F.isnotnull("spec_id")))
        records = batch.rows.filter(F.isnotnull("record_id")).select(
            *column_names(LOG_SCHEMA), "file"
        )
        valid_specs = submitted_specs.filter("is_valid").withColumn(
            "batch", F.lit(batch.number).cast("long")
        )
        self.accepted.append(valid_specs, batch.load)
        self.refused.append(submitted_specs.filter(~F.col("is_valid")), batch.load)
        self.consumed.append(records.select("file").distinct(), batch.load)

        launches = self.accepted.read()
        new_monitor_flags = launches.groupBy("monitor").agg(
            (F.min("batch") == batch.number).alias("is_new")
        )
        launches = materialize(
            splittable_join(
                specs.with_validity(launches), new_monitor_flags, ["monitor"]
            )
        )
        has_expired = F.col("valid_to") <= records.agg(F.min("arrived_at")).scalar()
        active_launches = launches.filter(
            ~F.col("is_new") & ~has_expired.eqNullSafe(True)
        )
        new_launches = launches.filter("is_new")
        if not active_launches.isEmpty():
            self.copies.append(_build_copies(records, active_launches), batch.load)
        if not new_launches.isEmpty():
            log = _with_file_path(read_parquet(self.spark, self.log_path, LOG_SCHEMA))
            backfill_records = LookupTable(self.consumed.read(), ["file"]).join(
                log, "left_semi"
            )
            self.copies.append(
                _build_copies(backfill_records, new_launches), f"{batch.load}-catch-up"
            )


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("_metadata.file_path").alias("file"))


def _build_copies(records: DataFrame, launches: DataFrame) -> DataFrame:
    validity_periods = launches.select(
        "spec_id", "submitted_at", "valid_from", "valid_to"
    )
    matches = build_route_lookup(
        specs.launch_routes(launches).join(validity_periods, "spec_id")
    ).join(records)
    arrived_at = F.col("arrived_at")
    is_outside_period = (arrived_at < F.col("valid_from")) | (
        arrived_at >= F.col("valid_to")
    )
    active_matches = matches.filter(~is_outside_period.eqNullSafe(True))
    return relabel_matches(active_matches).withColumn(
        "is_replayed", arrived_at < F.col("submitted_at")
    )
