"""Queries that copy monitors' records into their virtual clusters, as individual steps and as complete jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.clients import matches_any_client, is_sink, is_source
from flowtally.operators import definitions, regeneration
from flowtally.operators.discovery import compute_client_totals
from flowtally.queries.presets import (
    MIXED_MONITOR,
    READINGS_TOPIC,
    READINGS_BRANCH_TOPICS,
    REPLICATION_MONITOR,
    SPLIT_MONITOR,
)
from flowtally.schemas import LOG_SCHEMA
from flowtally.sources.inputs import Inputs
from flowtally.sources.scratch import new_scratch_path
from flowtally.sources.stored import AppendTable
from flowtally.sources.tables import write_table


def filter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to records from a monitor's sources."""
    return Inputs(spark, data_dir).log.filter(matches_any_client(MIXED_MONITOR.sources))


def filter_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to records from a monitor's sinks."""
    return Inputs(spark, data_dir).log.filter(matches_any_client(MIXED_MONITOR.sinks))


def rewrite_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel a monitor's source records as producers in its virtual cluster, representing expected traffic."""
    return regeneration.relabel_matches(
        regeneration.match_records(
            filter_sources(spark, data_dir), MIXED_MONITOR
        ).filter(is_source())
    )


def rewrite_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel a monitor's sink records as one consumer group in its virtual cluster, representing actual traffic."""
    return regeneration.relabel_matches(
        regeneration.match_records(filter_sinks(spark, data_dir), MIXED_MONITOR).filter(
            is_sink()
        )
    )


def refresh_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and derived session IDs for each of a monitor's copies, so copies can be traced back."""
    session_columns = {
        "original_session": F.col("session_id"),
        "session_id": regeneration.derive_copy_session(),
    }
    matches = regeneration.match_records(Inputs(spark, data_dir).log, MIXED_MONITOR)
    return matches.withColumns(session_columns).select(
        "record_id", "client_role", *session_columns
    )


def regenerate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy one monitor's source and sink log records into its virtual cluster."""
    return regeneration.regenerate(Inputs(spark, data_dir).log, MIXED_MONITOR)


def match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table of record-to-monitor matches, with the role, original client and each sink's count."""
    inputs = Inputs(spark, data_dir)
    return write_table(
        regeneration.match_audit(inputs.log, inputs.selections),
        new_scratch_path(spark, "audit"),
    )
