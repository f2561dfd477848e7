"""Queries that compare expected and actual delivery for dashboards and on-call reports."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.operators import definitions, delivery, timelines
from flowtally.sources.inputs import Inputs


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile produced and consumed message counts per cluster, topic and hour, for real and virtual clusters."""
    return delivery.reconcile(Inputs(spark, data_dir).log)


def delivery_graph_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series of expected, actual and outstanding messages for each monitor's graph."""
    inputs = Inputs(spark, data_dir)
    return delivery.build_graph_series(delivery.hourly(inputs.log, inputs.selections))


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivery at every drill-down level: per topic and day, per topic, per monitor and overall."""
    inputs = Inputs(spark, data_dir)
    return delivery.rollup(
        inputs.log, definitions.routes(inputs.selections, inputs.mappings)
    )


def delivery_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each monitor's consecutive hours of under-delivery into incidents with a start, end and size."""
    inputs = Inputs(spark, data_dir)
    return delivery.find_incidents(delivery.hourly(inputs.log, inputs.selections))


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all monitors by undelivered messages, with their complete, under-delivered and over-delivered hours."""
    inputs = Inputs(spark, data_dir)
    return delivery.build_scorecard(
        delivery.hourly(inputs.log, inputs.selections), inputs.selections
    )


def delivery_by_spec_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery per launch, matching each record to the definition in effect at its timestamp."""
    inputs = Inputs(spark, data_dir)
    return timelines.compute_delivery_by_launch(inputs.log, inputs.specs)


def peak_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each monitor's peak backlog and when its sinks caught up, to distinguish lag from loss."""
    inputs = Inputs(spark, data_dir)
    return timelines.peak_backlog(inputs.log, inputs.selections)


def consumer_group_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each consumer group with its topic's producers, so one group's surplus can't mask another's loss."""
    return delivery.aggregate_by_consumer_group(Inputs(spark, data_dir).log)


def sink_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of messages across each monitor's sinks, to detect starved branches."""
    inputs = Inputs(spark, data_dir)
    return delivery.compute_sink_balance(inputs.log, inputs.selections)


def silent_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sinks that have been idle for over an hour while their monitor's sources remained active."""
    inputs = Inputs(spark, data_dir)
    return timelines.silent_sinks(inputs.log, inputs.selections)
