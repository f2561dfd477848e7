"""Queries that parse and validate monitor definitions and find gaps in their coverage."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.jobs import checks
from flowtally.operators import advice, definitions
from flowtally.operators.discovery import discover_clients
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import new_scratch_path


def assign_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each monitor's roles to discovered clients. Selected clients that never reported are ignored."""
    inputs = Inputs(spark, data_dir)
    return definitions.assign_roles(inputs.selections, discover_clients(inputs.log))


def monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each submitted form to launch arguments: comma-separated sources, sinks and mappings."""
    inputs = Inputs(spark, data_dir)
    return definitions.build_launch_arguments(
        inputs.selections, inputs.mappings, discover_clients(inputs.log)
    )


def map_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapped name, applied rule and record count for each monitor and matched topic."""
    inputs = Inputs(spark, data_dir)
    return definitions.summarise_mapped_topics(
        inputs.log, inputs.selections, inputs.mappings
    )


def unaligned_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics seen only at a monitor's sources or only at its sinks, indicating a missing or incorrect mapping."""
    inputs = Inputs(spark, data_dir)
    return advice.find_unaligned_topics(
        inputs.log, definitions.routes(inputs.selections, inputs.mappings)
    )


def suggest_topic_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules that map a monitor's unmatched sink topics to their source topics."""
    inputs = Inputs(spark, data_dir)
    return advice.suggest_mappings(
        inputs.log, definitions.routes(inputs.selections, inputs.mappings)
    )


def suggest_client_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended client for each selection that is unmatched because of case or extra whitespace."""
    inputs = Inputs(spark, data_dir)
    return advice.client_corrections(inputs.log, inputs.selections)


def monitor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify clients as monitored, reporting but unmonitored, or selected but never reporting."""
    inputs = Inputs(spark, data_dir)
    return advice.coverage(inputs.log, inputs.selections)


def suggest_replication_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a replication monitor for each topic with a '.replica' in another cluster, flagging existing monitors."""
    inputs = Inputs(spark, data_dir)
    return advice.replication_suggestions(inputs.log, inputs.selections)


def resolve_topic_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each launch's rules to one target per topic. Rules without a target are written to a separate report."""
    return checks.resolve_rules(
        Inputs(spark, data_dir).specs, new_scratch_path(spark, "rules")
    )
