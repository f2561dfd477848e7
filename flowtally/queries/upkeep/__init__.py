"""Table maintenance queries: incremental upserts, monitor backfills and log retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.delivery import delivery_aggs_by_type, total
from flowtally.functions.times import utc_day
from flowtally.jobs.maintenance import CopyStore, roll_up_log
from flowtally.jobs.purge import StoredLog
from flowtally.jobs.upserts import (
    ClientCatalog,
    DailyDelivery,
    MonitorRegistry,
    arrival_periods,
)
from flowtally.operators import definitions
from flowtally.plans.reuse import materialize
from flowtally.queries import presets
from flowtally.schemas import CLIENT_COLUMNS
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import new_scratch_path

NUM_INCREMENTS = 3


def client_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the client catalog table by incrementally upserting the log in arrival order."""
    log = Inputs(spark, data_dir).log
    catalog = ClientCatalog(spark, new_scratch_path(spark, "catalog"))
    for period in arrival_periods(log, NUM_INCREMENTS):
        catalog.merge(log, period)
    return catalog.read()


def delivery_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily delivery table with incremental upserts, updating past days for late-arriving records."""
    inputs = Inputs(spark, data_dir)
    log = inputs.log
    routes = materialize(definitions.routes(inputs.selections, inputs.mappings))
    table = DailyDelivery(spark, new_scratch_path(spark, "daily-delivery"))
    for period in arrival_periods(log, NUM_INCREMENTS):
        table.merge(log, routes, period)
    return table.read()


def monitor_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monitor definition history table from two batches of launches, split at the median ``spec_id``."""
    launches = Inputs(spark, data_dir).specs
    median_spec_id = launches.agg(F.percentile_approx("spec_id", 0.5)).first()[0] or 0
    registry = MonitorRegistry(spark, new_scratch_path(spark, "registry"))
    registry.merge(launches.filter(F.col("spec_id") <= median_spec_id))
    registry.merge(launches.filter(F.col("spec_id") > median_spec_id))
    return registry.read()


def monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two monitors' copies, then backfill one monitor from the effective date of its correction."""
    log = Inputs(spark, data_dir).log
    store = CopyStore(spark, new_scratch_path(spark, "copies"))
    store.rebuild(log, [presets.REPLICATION_MONITOR, presets.UNCORRECTED_SPLIT_MONITOR])
    store.rebuild(log, [presets.SPLIT_MONITOR], since=presets.SPLIT_CORRECTION_DATE)
    by_monitor_day = store.read().groupBy(
        F.col("cluster_id").alias("monitor"), utc_day("ts").alias("day")
    )
    return by_monitor_day.agg(F.count("*").alias("copies"), *delivery_aggs_by_type())


def log_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample old log records to hourly totals per client, preserving all hourly metrics."""
    rolled_up_log = roll_up_log(
        Inputs(spark, data_dir).log,
        presets.RETENTION_CUTOFF,
        new_scratch_path(spark, "log"),
    )
    return rolled_up_log.select(
        "tier", "record_id", "ts", *CLIENT_COLUMNS, "records", "msg_count"
    )


def purge_retired_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the copies of monitors that are no longer defined, and return totals per store and client."""
    inputs = Inputs(spark, data_dir)
    stored_log = StoredLog(spark, new_scratch_path(spark, "log"))
    stored_log.start_with(inputs.log)
    stored_log.purge(inputs.monitor_names)
    by_store_client = stored_log.table.read().groupBy("store", *CLIENT_COLUMNS)
    return by_store_client.agg(
        F.count("*").alias("records"), total("msg_count").alias("messages")
    )
