"""Access to a deployment's input tables, stored in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowtally import schemas
from flowtally.sources.tables import read_parquet
from flowtally.sources.topics import FileTopics

INPUT_SCHEMAS = {
    "monitoring_log": schemas.LOG_SCHEMA,
    "monitoring_envelopes": schemas.ENVELOPE_SCHEMA,
    "topic_messages": schemas.ENVELOPE_SCHEMA,
    "replica_messages": schemas.ENVELOPE_SCHEMA,
    "client_traffic": schemas.TRAFFIC_SCHEMA,
    "selections": schemas.SELECTIONS_SCHEMA,
    "topic_mappings": schemas.MAPPINGS_SCHEMA,
    "monitor_specs": schemas.SPECS_SCHEMA,
}


@dataclass(frozen=True)
class Inputs:
    """Reads the input tables, each a Parquet file or folder named ``<name>.parquet`` in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), INPUT_SCHEMAS[name])

    @property
    def log(self) -> DataFrame:
        return self.read("monitoring_log")

    @property
    def log_path(self) -> str:
        return self.path("monitoring_log")

    @property
    def selections(self) -> DataFrame:
        return self.read("selections")

    @property
    def mappings(self) -> DataFrame:
        return self.read("topic_mappings")

    @property
    def specs(self) -> DataFrame:
        return self.read("monitor_specs")

    @property
    def monitor_names(self) -> DataFrame:
        """The distinct ``monitor`` names from the form selections and the specs of all launched monitors."""
        return (
            self.selections.select("monitor")
            .union(self.specs.select("monitor"))
            .distinct()
        )

    @property
    def monitoring(self) -> FileTopics:
        """The topics containing raw, undecoded monitoring records."""
        return FileTopics(self.spark, self.path("monitoring_envelopes"))

    @property
    def origin(self) -> FileTopics:
        """The text topics of the replication source cluster."""
        return FileTopics(self.spark, self.path("topic_messages"))

    @property
    def mirror(self) -> FileTopics:
        """The text topics of the replication target cluster."""
        return FileTopics(self.spark, self.path("replica_messages"))
