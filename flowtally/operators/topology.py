"""Monitor topology reports: multi-hop routes, shared flows, and dependencies between monitors."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.clients import is_sink, is_source, client_type_for_role
from flowtally.functions.delivery import missing
from flowtally.functions.times import utc_day
from flowtally.operators.definitions import (
    SELECTION_COLUMNS,
    choices,
    get_effective_rules,
    get_client_roles,
)
from flowtally.operators.delivery import aggregate_by_monitor
from flowtally.operators.discovery import compute_client_totals
from flowtally.plans import graphs
from flowtally.plans.condensed import build_reachability
from flowtally.plans.cycles import compute_cycle_lengths
from flowtally.plans.reuse import materialize, materialize_counted
from flowtally.plans.skew import splittable_join
from flowtally.schemas import CLIENT_COLUMNS

ORIGIN_COLUMNS = ["origin_cluster", "origin_type", "origin_topic"]


def find_monitor_groups(selections: DataFrame) -> DataFrame:
    """Group monitors into connected components by shared clients. Each group takes its smallest monitor name."""
    monitor_clients = selections.select("monitor", *CLIENT_COLUMNS)
    # Linking a client's monitors to one representative gives the same components as linking every pair.
    representatives = monitor_clients.groupBy(*CLIENT_COLUMNS).agg(
        F.min("monitor").alias("dst")
    )
    edges = splittable_join(monitor_clients, representatives, CLIENT_COLUMNS).select(
        F.col("monitor").alias("src"), "dst"
    )
    members = graphs.components(edges).withColumnRenamed("node", "monitor")
    client_counts = representatives.groupBy(F.col("dst").alias("monitor")).agg(
        F.count("*").alias("clients")
    )
    groups = (
        members.join(client_counts, "monitor", "left")
        .groupBy("component")
        .agg(
            F.min("monitor").alias("group_name"),
            F.count("*").alias("group_monitors"),
            F.sum("clients").alias("group_clients"),
        )
    )
    return splittable_join(members, groups, ["component"]).drop("component")


def resolve_mapping_chains(mappings: DataFrame) -> DataFrame:
    """Resolve each rule transitively. Mappings are applied only once, so multiple hops indicate a misconfiguration."""
    rules = get_effective_rules(mappings).withColumns(
        {
            "src": F.struct("monitor", F.col("from_topic").alias("topic")),
            "dst": F.struct("monitor", F.col("to_topic").alias("topic")),
        }
    )
    return rules.join(graphs.find_chain_ends(rules), "src").select(
        "monitor",
        "from_topic",
        "to_topic",
        F.col("end.topic").alias("final_topic"),
        "hops",
        F.col("end").isNull().alias("is_circular"),
    )


def find_feedback_loops(routes: DataFrame) -> DataFrame:
    """The choices whose copies would come back to them and circle forever, with the length of the loop."""
    edges = routes.withColumns(
        {"src": F.struct(*CLIENT_COLUMNS), "dst": F.struct(*_copy_client_columns())}
    )
    cyclic_edges = edges.join(compute_cycle_lengths(edges), ["src", "dst"])
    return cyclic_edges.select(*SELECTION_COLUMNS, F.col("length").alias("loop_length"))


def count_chained_copies(log: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the copies produced in each generation when copies re-enter the log and are matched again.

    A monitor never copies a descendant of its own copy, so every chain terminates. Records are not copied
    individually: those with the same client and ``trail`` of visited monitors are aggregated into one row.
    """
    routes, route_count = materialize_counted(
        routes.withColumn("is_circular", F.lit(True))
    )
    frontier = compute_client_totals(log).withColumn(
        "trail", F.array().cast("array<string>")
    )
    generations, cycles_flagged = [], False
    for generation in count(1):
        matched = splittable_join(frontier, routes, CLIENT_COLUMNS).filter(
            ~F.array_contains("trail", F.col("monitor"))
        )
        visited = F.when(
            F.col("is_circular"),
            F.sort_array(F.array_append("trail", F.col("monitor"))),
        )
        copies = matched.groupBy(
            *_copy_client_columns(),
            visited.otherwise(F.array("monitor")).alias("trail")
        )
        frontier, row_count = materialize_counted(
            copies.agg(
                F.sum("records").alias("records"), F.sum("messages").alias("messages")
            )
        )
        generations.append(frontier.withColumn("generation", F.lit(generation)))
        if not row_count:
            break
        if row_count > route_count and not cycles_flagged:
            routes = materialize(_flag_circular_routes(routes.drop("is_circular")))
            cycles_flagged = True

    all_copies = reduce(DataFrame.union, generations).withColumnRenamed(
        "cluster_id", "monitor"
    )
    return all_copies.groupBy("monitor", "generation", "client_type", "topic").agg(
        F.sum("records").alias("copies"), F.sum("messages").alias("messages")
    )


def _copy_client_columns() -> list[Column]:
    """Return the client key columns assigned to a route's copies."""
    values = [F.col("monitor"), client_type_for_role(), F.col("mapped_topic")]
    return [value.alias(name) for name, value in zip(CLIENT_COLUMNS, values)]


def _flag_circular_routes(routes: DataFrame) -> DataFrame:
    """Set ``is_circular`` only for routes that lie on a cycle of monitors.

    A copy on any other route cannot revisit earlier monitors, so its ``trail`` can be reset. This lets parallel
    chains merge instead of multiplying at every branch and cycle.
    """
    monitor_edges = routes.select(
        F.col("cluster_id").alias("src"), F.col("monitor").alias("dst")
    )
    cyclic_edges = (
        compute_cycle_lengths(monitor_edges)
        .select("src", "dst", F.lit(True))
        .toDF("cluster_id", "monitor", "is_circular")
    )
    return routes.join(cyclic_edges, ["cluster_id", "monitor"], "left")


def build_lineage(log: DataFrame, selections: DataFrame) -> DataFrame:
    """Pair each origin with every downstream client, with the minimum monitor hops and both message counts.

    A monitor links each source to each of its sinks, excluding self-links. An origin has outgoing links but no
    incoming ones.
    """
    members = get_client_roles(selections)
    source_counts = members.groupBy("monitor").agg(
        F.count_if("is_source").alias("sources")
    )
    has_other_source = F.col("sources") > F.col("is_source").cast("int")
    client_flags = (
        splittable_join(members, source_counts, ["monitor"])
        .groupBy(*CLIENT_COLUMNS)
        .agg(
            F.bool_or("is_source").alias("is_source"),
            F.bool_or(F.col("is_sink") & has_other_source).alias("is_fed"),
        )
    )
    origins = client_flags.filter(F.col("is_source") & ~F.col("is_fed")).select(
        _hash_node_id(*CLIENT_COLUMNS).alias("src")
    )
    distances = graphs.compute_shortest_distances(
        _build_flow_edges(choices(selections)), origins
    )

    selected_clients = (
        selections.select(*CLIENT_COLUMNS)
        .distinct()
        .join(compute_client_totals(log), CLIENT_COLUMNS, "left")
        .fillna(0)
    )
    clients = materialize(
        selected_clients.select(
            _hash_node_id(*CLIENT_COLUMNS).alias("dst"), *CLIENT_COLUMNS, "messages"
        )
    )
    pairs = (
        distances.filter(F.col("src") != F.col("dst"))
        .join(clients, "dst")
        .join(clients.toDF("src", *ORIGIN_COLUMNS, "origin_messages"), "src")
    )
    monitor_hops = (F.col("hops") / 2).cast("int")
    return pairs.select(
        *ORIGIN_COLUMNS,
        *CLIENT_COLUMNS,
        monitor_hops.alias("hops"),
        "origin_messages",
        "messages"
    )


def find_root_causes(log: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each day's under-delivering monitors, with counts of failing upstream and all downstream monitors.

    One monitor feeds another through a junction: a client that is a sink of the first and a source of the second.
    A failure with no upstream failures is a root cause.
    """
    client_choices = choices(selections)
    node = _hash_node_id("monitor").alias("node")
    junctions = client_choices.groupBy(*CLIENT_COLUMNS).agg(
        (F.bool_or(is_source()) & F.bool_or(is_sink())).alias("is_junction")
    )
    junction_choices = materialize(
        splittable_join(
            client_choices, junctions.filter("is_junction"), CLIENT_COLUMNS, "left_semi"
        )
    )
    monitors = junction_choices.select(node).distinct()
    reachability = build_reachability(monitors, _build_flow_edges(junction_choices))

    daily_delivery = aggregate_by_monitor(
        log, client_choices, day=utc_day("ts")
    ).select("monitor", node, "day", missing().alias("missing"))
    failures = materialize(daily_delivery.filter(F.col("missing") > 0))
    upstream = reachability.count_upstream(failures, "day").withColumnRenamed(
        "count", "failing_upstream"
    )
    downstream = (
        reachability.reversed()
        .count_upstream(monitors)
        .withColumnRenamed("count", "downstream_monitors")
    )
    enriched = (
        failures.join(upstream, ["node", "day"], "left")
        .join(downstream, "node", "left")
        .fillna(0)
    )
    is_root_cause = (F.col("failing_upstream") == 0).alias("is_root_cause")
    return enriched.select(
        "monitor",
        "day",
        "missing",
        "failing_upstream",
        is_root_cause,
        "downstream_monitors",
    )


def _build_flow_edges(client_choices: DataFrame) -> DataFrame:
    """Build source-to-monitor and monitor-to-sink edges: one per choice rather than one per source-sink pair."""
    client = _hash_node_id(*CLIENT_COLUMNS)
    monitor = _hash_node_id("monitor")
    return client_choices.select(
        F.when(is_source(), client).otherwise(monitor).alias("src"),
        F.when(is_source(), monitor).otherwise(client).alias("dst"),
    )


def _hash_node_id(*values: Column | str) -> Column:
    """Hash ``values`` into a 128-bit node ID so that graph traversals don't shuffle long strings."""
    return F.unhex(F.md5(F.to_json(F.array(*values))))
