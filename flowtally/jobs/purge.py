"""Archive retired monitors' copies, so their virtual clusters no longer appear in the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.times import utc_day
from flowtally.model import CONSUMER, PRODUCER
from flowtally.plans.lookup import LookupTable
from flowtally.schemas import LOG_SCHEMA
from flowtally.sources.stored import VersionedTable

LIVE, ARCHIVE = "log", "archive"


def find_virtual_clusters(log: DataFrame) -> DataFrame:
    """Return the ``cluster_id`` of each cluster that contains only copies, based on the labels set by regeneration.

    A copy uses its monitor's name as the cluster name; a sink copy also uses it as the client and group IDs. Null
    labels are ignored, but at least one sink copy must have all three to distinguish a monitor from a real cluster.
    """
    cluster = F.col("cluster_id")
    is_consumer = F.col("client_type") == CONSUMER
    sink_labels_match = ~is_consumer | (
        (F.col("client_id") == cluster) & (F.col("group_id") == cluster)
    )
    # Evaluates to null if a label is null and all the others match.
    is_copy = (
        F.col("client_type").isin(PRODUCER, CONSUMER)
        & (F.col("cluster_name") == cluster)
        & sink_labels_match
    )
    is_virtual = (F.bool_and(is_copy) & F.bool_or(is_copy & is_consumer)).alias(
        "is_virtual"
    )
    return (
        log.filter(cluster != "")
        .groupBy("cluster_id")
        .agg(is_virtual)
        .filter("is_virtual")
        .select("cluster_id")
    )


class StoredLog:
    """Stores a log and its archive as daily partitions of one table, so rows move between them in a single commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            f"{LOG_SCHEMA}, store string",
            F.concat_ws("_", "store", utc_day("ts")),
        )

    def start_with(self, log: DataFrame) -> None:
        """Initialize the table from ``log``. Does nothing if it is already initialized."""
        if not self.table.version:
            self.table.replace([], log.withColumn("store", F.lit(LIVE)))

    def read(self, store: str) -> DataFrame:
        return self.table.read(
            partition
            for partition in self.table.parts
            if partition.startswith(f"{store}_")
        )

    def purge(self, monitors: DataFrame) -> None:
        """Archive virtual clusters with no matching ``monitor`` in ``monitors``. Only affected days are rewritten."""
        log = self.read(LIVE)
        active = monitors.select(F.col("monitor").alias("cluster_id"))
        retired = find_virtual_clusters(log).join(active, "cluster_id", "left_anti")
        retired_lookup = LookupTable(
            retired.withColumn("moved_to", F.lit(ARCHIVE)), ["cluster_id"]
        )
        days = (
            retired_lookup.join(log, "left_semi")
            .select(utc_day("ts").cast("string"))
            .distinct()
            .collect()
        )
        partitions = [f"{store}_{day}" for store in (LIVE, ARCHIVE) for (day,) in days]
        if partitions:
            affected = retired_lookup.join(self.table.read(partitions), "left")
            self.table.replace(
                partitions,
                affected.withColumn("store", F.coalesce("moved_to", "store")),
            )
