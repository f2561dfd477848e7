"""Data quality audits for duplicate and late reports, offset gaps, and individual lost messages."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.jobs import checks
from flowtally.operators import audits, replicas, sketches
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import new_scratch_path


def duplicate_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where duplicate reports, whether resent or reloaded, distort a monitor's daily delivery status."""
    inputs = Inputs(spark, data_dir)
    return audits.compute_duplicate_impact(inputs.log, inputs.selections)


def late_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the initial and final delivery status of hours first published without their late-arriving records."""
    inputs = Inputs(spark, data_dir)
    return audits.find_restatements(inputs.log, inputs.selections)


def approx_report_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles, which indicate how long an hourly window must stay open."""
    return sketches.estimate_delay_quantiles(Inputs(spark, data_dir).log)


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps and duplicates in the captured monitoring topic, which look like lost or duplicated traffic."""
    return audits.find_offset_gaps(Inputs(spark, data_dir).read("monitoring_envelopes"))


def consumption_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the produced messages that each consumer group skipped, has yet to consume, or consumed twice."""
    return audits.find_consumption_gaps(Inputs(spark, data_dir).read("client_traffic"))


def replica_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each topic with its replica by message, reporting lost, duplicate and unknown messages per hour."""
    inputs = Inputs(spark, data_dir)
    return replicas.build_replica_audit(
        inputs.read("topic_messages"), inputs.read("replica_messages")
    )


def approx_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages missing from their replica using a compact stored summary of it, with no false positives."""
    inputs = Inputs(spark, data_dir)
    summary_dir = new_scratch_path(spark, "replica-summary")
    checks.store_replica_summary(inputs.read("replica_messages"), summary_dir)
    return checks.find_lost_messages(inputs.read("topic_messages"), summary_dir)
