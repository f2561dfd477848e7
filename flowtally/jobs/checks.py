"""Validation jobs for launch arguments and remote replicas that persist their results or intermediate summaries."""

from pyspark.sql import DataFrame

from flowtally.operators import replicas, specs
from flowtally.sources.tables import read_parquet, write_parquet, write_table


def resolve_rules(launches: DataFrame, output: str) -> DataFrame:
    """Resolve each launch's rules to one target per topic. Rules without a target go to ``output/rejected_rules``."""
    write_parquet(specs.rejected_rules(launches), f"{output}/rejected_rules")
    return specs.resolved_rules(launches)


def check_launches(launches: DataFrame, output: str) -> DataFrame:
    """Parse and validate all launches as a dry run, and return the invalid ones.

    Writes ``clients``, ``rules``, ``rejected_rules`` and ``faults`` under ``output``.
    """
    write_parquet(specs.client_entries(launches), f"{output}/clients")
    write_parquet(resolve_rules(launches, output), f"{output}/rules")
    validated = write_table(
        specs.with_faults(launches).drop(*specs.LISTS), f"{output}/faults"
    )
    return validated.filter("NOT is_valid").select(
        "spec_id", "submitted_at", "monitor", "reason"
    )


def store_replica_summary(replica: DataFrame, summary_dir: str) -> None:
    """Write a summary of a mirror cluster's messages. Run on that cluster so only the summary is sent to the origin."""
    summary = replicas.summarize_replica(replica)
    write_parquet(summary.topics, f"{summary_dir}/topics")
    write_parquet(summary.blocks, f"{summary_dir}/blocks")


def find_lost_messages(origin: DataFrame, summary_dir: str) -> DataFrame:
    """Return the origin messages that the summary in ``summary_dir`` proves are missing from the replica."""
    summary = replicas.ReplicaSummary(
        topics=read_parquet(
            origin.sparkSession, f"{summary_dir}/topics", replicas.SUMMARY_TOPIC_SCHEMA
        ),
        blocks=read_parquet(
            origin.sparkSession, f"{summary_dir}/blocks", replicas.SUMMARY_BLOCK_SCHEMA
        ),
    )
    return replicas.find_missing_from_summary(origin, summary)
