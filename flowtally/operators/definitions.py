"""Monitor definitions entered through a form: selected clients (``selections``) and topic rules (``mappings``).

Every monitor, however it is defined, resolves to *routes*: one row per monitor, role and client, with the mapped
name under which the client's topic is reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.clients import client_key, is_sink, is_source
from flowtally.model import SINK, SOURCE
from flowtally.operators.discovery import compute_client_totals
from flowtally.plans.skew import splittable_join
from flowtally.schemas import CLIENT_COLUMNS, SELECTIONS_SCHEMA

SELECTION_COLUMNS = ["monitor", "client_role", *CLIENT_COLUMNS]
ROUTE_SCHEMA = f"{SELECTIONS_SCHEMA}, mapped_topic string"
LAUNCHED = "launched"


def choices(selections: DataFrame) -> DataFrame:
    """Return the distinct source and sink selections, so a client selected twice is not double-counted."""
    return (
        selections.filter(F.col("client_role").isin(SOURCE, SINK))
        .select(*SELECTION_COLUMNS)
        .distinct()
    )


def get_effective_rules(mappings: DataFrame) -> DataFrame:
    """Return the latest rule for each monitor and ``from_topic``, ignoring rules where either topic is empty."""
    complete_rules = mappings.filter(
        (F.col("from_topic") != "") & (F.col("to_topic") != "")
    )
    return complete_rules.groupBy("monitor", "from_topic").agg(
        F.max_by("to_topic", "rule_id").alias("to_topic"),
        F.max("rule_id").alias("rule_id"),
    )


def apply_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``mapped_topic`` by joining on ``monitor`` and ``topic``. Rules are non-transitive and ignore the cluster."""
    matched = splittable_join(
        df, rules.withColumnRenamed("from_topic", "topic"), ["monitor", "topic"], "left"
    )
    return matched.withColumn("mapped_topic", F.coalesce("to_topic", "topic")).drop(
        "to_topic"
    )


def routes(selections: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the routes of all monitors defined through the form, including invalid monitors."""
    return apply_rules(choices(selections), get_effective_rules(mappings)).select(
        *SELECTION_COLUMNS, "mapped_topic"
    )


def get_client_roles(selections: DataFrame) -> DataFrame:
    """Return one row per monitor and client, with ``is_source`` and ``is_sink`` flags. A client can be both."""
    valid_selections = selections.filter(F.col("client_role").isin(SOURCE, SINK))
    return valid_selections.groupBy("monitor", *CLIENT_COLUMNS).agg(
        F.bool_or(is_source()).alias("is_source"), F.bool_or(is_sink()).alias("is_sink")
    )


def assign_roles(selections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the roles each monitor assigns to clients in ``catalog``. Other selections are ignored."""
    discovered = splittable_join(
        get_client_roles(selections), catalog, CLIENT_COLUMNS, "left_semi"
    )
    return discovered.select("monitor", *CLIENT_COLUMNS, "is_source", "is_sink")


def build_launch_arguments(
    selections: DataFrame, mappings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Format each monitor's discovered sources and sinks, and its rules, as comma-separated launch arguments."""

    def concat_client_keys(has_role: Column) -> Column:
        keys = F.collect_list(F.when(has_role & F.col("is_discovered"), client_key()))
        return F.array_join(F.sort_array(keys), ",")

    clients = (
        mark_discovered(selections, catalog)
        .groupBy("monitor")
        .agg(
            concat_client_keys(is_source()).alias("sources"),
            concat_client_keys(is_sink()).alias("sinks"),
        )
    )
    rule = F.struct("rule_id", F.concat_ws("=", "from_topic", "to_topic").alias("text"))
    rules = (
        mappings.filter(F.col("from_topic") != "")
        .groupBy("monitor")
        .agg(
            F.array_join(F.sort_array(F.collect_list(rule))["text"], ",").alias(
                "mappings"
            )
        )
    )
    return clients.join(rules, "monitor", "left").fillna({"mappings": ""})


def verdicts(marked_selections: DataFrame, mappings: DataFrame) -> DataFrame:
    """Validate each monitor for launch and count its discovered sources and sinks.

    ``verdict`` is the first match among ``no_source``, ``no_sink``, ``bad_mapping`` (a rule without a
    target), ``name_clash`` (some monitor watches a cluster with this name and would read this one's output) and
    ``launched``. ``marked_selections`` is the result of :func:`mark_discovered`.
    """
    is_discovered = F.col("is_discovered")
    monitor_checks = marked_selections.groupBy("monitor").agg(
        F.count_if(is_discovered & is_source()).alias("source_clients"),
        F.count_if(is_discovered & is_sink()).alias("sink_clients"),
    )
    watched_clients = marked_selections.filter(
        is_discovered & (is_source() | is_sink())
    )
    names_by_error = {
        "has_bad_rule": mappings.filter(
            (F.col("from_topic") != "") & (F.col("to_topic") == "")
        ).select("monitor"),
        "is_watched_cluster": watched_clients.select(
            F.col("cluster_id").alias("monitor")
        ),
    }
    for error_flag, names in names_by_error.items():
        monitor_checks = monitor_checks.join(
            names.distinct().withColumn(error_flag, F.lit(True)), "monitor", "left"
        )
    verdict = (
        F.when(F.col("source_clients") == 0, "no_source")
        .when(F.col("sink_clients") == 0, "no_sink")
        .when(F.col("has_bad_rule"), "bad_mapping")
        .when(F.col("is_watched_cluster"), "name_clash")
        .otherwise(LAUNCHED)
    )
    return monitor_checks.select(
        "monitor", verdict.alias("verdict"), "source_clients", "sink_clients"
    )


def mark_discovered(selections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate selections and add ``is_discovered``: true for clients in ``catalog``, null otherwise."""
    discovered = catalog.select(*CLIENT_COLUMNS, F.lit(True).alias("is_discovered"))
    return splittable_join(
        selections.select(*SELECTION_COLUMNS).distinct(),
        discovered,
        CLIENT_COLUMNS,
        "left",
    )


def summarise_mapped_topics(
    log: DataFrame, selections: DataFrame, mappings: DataFrame
) -> DataFrame:
    """Return the mapped name, effective rule and record count for each monitor and matched topic."""
    matched = splittable_join(
        compute_client_totals(log), get_client_roles(selections), CLIENT_COLUMNS
    )
    topics = matched.groupBy("monitor", "topic").agg(F.sum("records").alias("records"))
    return apply_rules(topics, get_effective_rules(mappings)).select(
        "monitor", "topic", "mapped_topic", "rule_id", "records"
    )
