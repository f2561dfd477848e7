"""Check monitor definitions against the log for omissions and errors, and suggest fixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.clients import is_sink, is_source
from flowtally.functions.delivery import total
from flowtally.model import PRODUCER, REPLICA_SUFFIX, SINK, SOURCE
from flowtally.operators.definitions import SELECTION_COLUMNS, choices
from flowtally.operators.discovery import compute_client_totals
from flowtally.plans.reuse import materialize
from flowtally.plans.skew import splittable_join
from flowtally.schemas import CLIENT_COLUMNS

# Whitespace often pasted along with a name: space, tab, line feed, carriage return and no-break space.
PADDING_CHARS = " \t\n\r\u00a0"
SUGGESTED_CLIENT_COLUMNS = ["meant_cluster", "meant_type", "meant_topic"]


def find_unaligned_topics(log: DataFrame, monitor_routes: DataFrame) -> DataFrame:
    """Return mapped topics that appear in only one role of a monitor, indicating a missing or incorrect rule."""
    matched = materialize(
        splittable_join(compute_client_totals(log), monitor_routes, CLIENT_COLUMNS)
    )
    unaligned_topics = (
        matched.groupBy("monitor", "mapped_topic")
        .agg(
            F.when(F.bool_and(is_source()), SOURCE)
            .when(F.bool_and(is_sink()), SINK)
            .alias("only_role"),
            F.sum("messages").alias("messages"),
        )
        .filter(F.col("only_role").isNotNull())
    )
    return (
        splittable_join(
            unaligned_topics,
            matched.select("monitor", "mapped_topic", "topic"),
            ["monitor", "mapped_topic"],
        )
        .groupBy(*unaligned_topics.columns)
        .agg(
            F.array_join(F.sort_array(F.collect_set("topic")), ",").alias(
                "original_topics"
            )
        )
        .withColumnRenamed("mapped_topic", "topic")
    )


def suggest_mappings(log: DataFrame, monitor_routes: DataFrame) -> DataFrame:
    """Suggest a mapping rule for each sink topic whose mapped name matches none of the monitor's sources.

    Each rule targets a source's mapped topic. ``basis`` says how that source was chosen: ``name`` if its topic is
    the longest prefix or suffix of the sink's (e.g. ``orders`` for ``orders.replica``), otherwise ``only_source``
    if all sources share one mapped topic. Sinks with neither match get no suggestion.
    """
    active_routes = materialize(
        splittable_join(compute_client_totals(log), monitor_routes, CLIENT_COLUMNS)
    )
    sources = (
        active_routes.filter(is_source())
        .select("monitor", "topic", "mapped_topic")
        .distinct()
    )
    sinks = (
        active_routes.filter(is_sink() & (F.col("topic") != ""))
        .groupBy(*sources.columns)
        .agg(F.sum("messages").alias("messages"))
    )
    join_keys = ["monitor", "mapped_topic"]
    unmatched_sinks = splittable_join(
        sinks, sources.select(*join_keys).distinct(), join_keys, "left_anti"
    )

    targets = sources.filter(F.col("mapped_topic") != "").toDF(
        "monitor", "stem", "target"
    )
    affixes = unmatched_sinks.withColumn(
        "stem", F.explode_outer(_topic_affixes("topic"))
    )
    name_matches = (
        splittable_join(affixes, targets, ["monitor", "stem"], "left")
        .groupBy("monitor", "topic", "messages")
        .agg(
            F.max_by(
                "target",
                F.when(F.isnotnull("target"), F.struct(F.length("stem"), "stem")),
            ).alias("by_name")
        )
    )
    only_source = F.when(
        F.min("mapped_topic") == F.max("mapped_topic"),
        F.nullif(F.min("mapped_topic"), F.lit("")),
    )
    fallbacks = sources.groupBy("monitor").agg(only_source.alias("only_source"))
    rules = splittable_join(name_matches, fallbacks, ["monitor"]).select(
        "monitor",
        F.col("topic").alias("from_topic"),
        F.coalesce("by_name", "only_source").alias("to_topic"),
        F.when(F.isnotnull("by_name"), "name").otherwise("only_source").alias("basis"),
        "messages",
    )
    return rules.filter(F.isnotnull("to_topic"))


def _topic_affixes(topic_col: str) -> Column:
    """Return the prefix before and the suffix after each dot in a topic name."""
    dot_count = F.regexp_count(topic_col, F.lit(r"\."))
    segment_counts = F.array_remove(F.sequence(-dot_count, dot_count), 0)
    return F.transform(
        segment_counts,
        lambda n: F.call_function("substring_index", F.col(topic_col), F.lit("."), n),
    )


def coverage(log: DataFrame, selections: DataFrame) -> DataFrame:
    """Classify each client as ``watched``, ``unwatched`` (reporting, not selected) or ``stale`` (the reverse)."""
    combined = compute_client_totals(log).unionByName(
        choices(selections), allowMissingColumns=True
    )
    status = (
        F.when(F.count("monitor") == 0, "unwatched")
        .when(F.count("records") == 0, "stale")
        .otherwise("watched")
    )
    return combined.groupBy(*CLIENT_COLUMNS).agg(
        F.count_if(is_source()).alias("source_monitors"),
        F.count_if(is_sink()).alias("sink_monitors"),
        total("messages").alias("messages"),
        status.alias("coverage"),
    )


def client_corrections(log: DataFrame, selections: DataFrame) -> DataFrame:
    """Match each selected client that never reported to a reporting client that differs only in case or padding.

    ``lookalikes`` counts the matches. The one with the most records is suggested, with ties broken by sort order.
    """
    normalized_keys = {
        f"plain_{name}": F.lower(F.btrim(name, F.lit(PADDING_CHARS)))
        for name in CLIENT_COLUMNS
    }
    clients = materialize(compute_client_totals(log))
    stale_selections = splittable_join(
        choices(selections), clients, CLIENT_COLUMNS, "left_anti"
    )
    top_client = F.min(F.struct(-F.col("records"), *CLIENT_COLUMNS, "messages"))
    suggestions = (
        clients.withColumns(normalized_keys)
        .groupBy(*normalized_keys)
        .agg(
            *(
                top_client[name].alias(alias)
                for name, alias in zip(
                    CLIENT_COLUMNS, SUGGESTED_CLIENT_COLUMNS, strict=True
                )
            ),
            top_client["messages"].alias("messages"),
            F.count("*").alias("lookalikes"),
        )
    )
    corrected = splittable_join(
        stale_selections.withColumns(normalized_keys),
        suggestions,
        list(normalized_keys),
    )
    return corrected.select(
        *SELECTION_COLUMNS, *SUGGESTED_CLIENT_COLUMNS, "messages", "lookalikes"
    )


def replication_suggestions(
    log: DataFrame, selections: DataFrame, suffix: str = REPLICA_SUFFIX
) -> DataFrame:
    """Suggest a monitor for each produced topic whose replica (name plus ``suffix``) is produced in another cluster."""
    is_producer = (
        (F.col("client_type") == PRODUCER)
        & (F.col("cluster_id") != "")
        & (F.col("topic") != "")
    )
    source_cols = [
        F.col("cluster_id").alias("source_cluster"),
        F.col("topic").alias("source_topic"),
        F.concat("topic", F.lit(suffix)).alias("sink_topic"),
    ]
    sink_cols = [
        F.col("cluster_id").alias("sink_cluster"),
        F.col("topic").alias("sink_topic"),
    ]
    pair_keys = ["source_cluster", "source_topic", "sink_cluster", "sink_topic"]

    producers = materialize(compute_client_totals(log.filter(is_producer)))
    replica_pairs = (
        producers.select(*source_cols, F.col("messages").alias("expected"))
        .join(
            producers.select(*sink_cols, F.col("messages").alias("actual")),
            "sink_topic",
        )
        .filter(F.col("source_cluster") != F.col("sink_cluster"))
    )
    selected_producers = choices(selections).filter(is_producer)
    monitored_pairs = (
        selected_producers.filter(is_source())
        .select("monitor", *source_cols)
        .join(
            selected_producers.filter(is_sink()).select("monitor", *sink_cols),
            ["monitor", "sink_topic"],
        )
        .select(*pair_keys, F.lit(True).alias("is_monitored"))
        .distinct()
    )
    mapping = F.concat_ws("=", "sink_topic", "source_topic").alias("mapping")
    suggestions = replica_pairs.join(monitored_pairs, pair_keys, "left").fillna(
        {"is_monitored": False}
    )
    return suggestions.select(*pair_keys, mapping, "expected", "actual", "is_monitored")
