"""Graph queries over chains of monitors and mapping rules."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import definitions, topology
from flowtally.sources.inputs import Inputs


def end_to_end_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lineage from single-hop monitors, comparing each origin's volume with that of every downstream client."""
    inputs = Inputs(spark, data_dir)
    return topology.build_lineage(inputs.log, inputs.selections)


def loss_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's under-delivering monitors, distinguishing the first failing hop from downstream failures."""
    inputs = Inputs(spark, data_dir)
    return topology.find_root_causes(inputs.log, inputs.selections)


def monitor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group monitors that cover the same flow, directly or transitively, and should be updated together."""
    return topology.find_monitor_groups(Inputs(spark, data_dir).selections)


def chained_regeneration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count copies per generation when copies re-enter the log and monitors select other monitors' output."""
    inputs = Inputs(spark, data_dir)
    return topology.count_chained_copies(
        inputs.log, definitions.routes(inputs.selections, inputs.mappings)
    )


def feedback_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selections whose copies would come back to them and circle forever, to be fixed before launch."""
    inputs = Inputs(spark, data_dir)
    return topology.find_feedback_loops(
        definitions.routes(inputs.selections, inputs.mappings)
    )


def mapping_chain_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve mapping rules transitively, revealing chains and cycles that a single hop leaves unaligned."""
    return topology.resolve_mapping_chains(Inputs(spark, data_dir).mappings)
