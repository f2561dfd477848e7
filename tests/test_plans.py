"""Check that skew-resistant plans match their naive equivalents and distribute hot keys across partitions."""

from collections import Counter
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.plans import condensed, cycles, graphs, reach
from flowtally.plans.lookup import BROADCAST_BYTES_SETTING, LookupTable
from flowtally.plans.ordered import OrderedGroups, aggregate_following, before
from flowtally.plans.reuse import cached
from flowtally.plans.skew import TASK_ROWS_SETTING, HotKeys, splittable_join
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_query_plan,
    settings,
    collect_sorted_tuples,
)

NUM_ROWS = 30_000
EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which half the rows have key 0 and differ only by id."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 97 + 1)
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        yield spark.range(0, NUM_ROWS, numPartitions=16).select(
            "id", key.alias("key"), F.lit(7).alias("time")
        )


def max_partition_rows(df: DataFrame) -> int:
    return (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_ordered_group_scan_matches_window_functions(skewed):
    scanned = OrderedGroups(skewed, ["key"], ["time", "id"]).scan(
        so_far=before(F.sum, F.col("id")),
        following=aggregate_following(F.min, F.col("id")),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.select(
        "id",
        F.sum("id").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead("id").over(window),
    )
    assert_same_rows(scanned.select("id", "so_far", "following"), expected)


def test_slice_size_is_bounded_when_all_sort_keys_tie(skewed):
    groups = OrderedGroups(skewed.drop("id"), ["key"], ["time"])
    scanned = groups.scan(earlier=before(F.sum, F.lit(1)))
    assert (
        scanned.groupBy(*groups.slice_keys).count().agg(F.max("count")).first()[0]
        <= 1000
    )
    assert scanned.select("key", "earlier").distinct().count() == NUM_ROWS


def test_small_lookup_is_broadcast(spark, skewed):
    plan = get_query_plan(LookupTable(spark.range(5).toDF("key"), ["key"]).join(skewed))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(100).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("value")
    )
    joined = LookupTable(lookup_df, ["key"]).join(skewed, how)
    assert "Broadcast" not in get_query_plan(joined)
    assert_same_rows(joined, skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_huge")
def test_large_lookup_distributes_identical_rows_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = LookupTable(spark.range(100).toDF("key"), ["key"]).join(
            skewed.drop("id")
        )
        assert max_partition_rows(joined) < NUM_ROWS / 4


@pytest.mark.usefixtures("as_if_huge")
def test_large_lookup_distributes_high_fanout_rows_across_partitions(spark):
    df = spark.range(10_000, numPartitions=1).select(
        "id", (F.col("id") % 100).alias("key")
    )
    lookup_df = spark.range(-200, 100).select(F.greatest("id", F.lit(0)).alias("key"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = LookupTable(lookup_df, ["key"]).join(df)
        assert joined.count() == 30_000
        assert max_partition_rows(joined) < 30_000 / 4


def test_large_lookup_with_few_keys_filters_unmatched_rows_before_shuffle(
    spark, skewed
):
    lookup_df = spark.range(300).select(
        (F.col("id") % 3 + 1).alias("key"), F.col("id").alias("value")
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        joined = LookupTable(lookup_df, ["key"]).join(skewed)
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(
        joined
    ) and "SortMergeJoin Inner" in get_query_plan(joined)
    assert joined.count() == skewed.join(lookup_df, "key").count()


def test_large_uniformly_distributed_keys_are_not_hot(spark):
    with settings(spark, {TASK_ROWS_SETTING: "10"}):
        assert not HotKeys.find(
            spark.range(NUM_ROWS).select((F.col("id") % 100).alias("key")), ["key"]
        )


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_is_split_when_joining_rows_to_their_aggregates(spark, skewed):
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    totals = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    plain = skewed.join(totals, "key")
    splittable = splittable_join(skewed, totals, ["key"])
    with settings(spark, small_partition_conf):
        assert_same_rows(splittable, plain)
        assert max_partition_rows(plain.filter("id < total")) >= NUM_ROWS / 2
        assert max_partition_rows(splittable.filter("id < total")) < NUM_ROWS / 4


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="bigint on one side and int on the other"):
        splittable_join(
            make_df(spark, [(1,)], "key bigint"),
            make_df(spark, [(1,)], "key int"),
            ["key"],
        )


def test_small_cached_aggregate_coalesces_shuffle_partitions(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}), cached(
        skewed.groupBy("key").count()
    ) as counts:
        assert counts.select(F.spark_partition_id()).distinct().count() == 1


def random_edges(seed: int) -> list[tuple[int, int]]:
    """Generate a sparse random graph with cycles and duplicate edges, plus a long chain and a hub."""
    rng = Random(seed)
    sparse_edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]
    chain = [(node, node + 1) for node in range(100, 111)]
    hub = [(node, 200) for node in range(201, 260)] + [
        (200, node) for node in range(300, 360)
    ]
    return sparse_edges + sparse_edges[:3] + chain + hub + [(5, 5)]


def compute_hop_counts(root: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    hops, frontier, depth = {}, {root}, 0
    while frontier:
        depth += 1
        frontier = {dst for src, dst in edges if src in frontier and dst not in hops}
        hops |= dict.fromkeys(frontier, depth)
    return hops


@pytest.mark.parametrize(
    ("small_join_rows", "hub_shortcuts"),
    [(graphs.SMALL_JOIN_ROWS, 0), (0, 50), (0, 3)],
    ids=["without precautions", "around one hub", "around many hubs"],
)
def test_shortest_distances_match_bfs(
    spark, monkeypatch, small_join_rows, hub_shortcuts
):
    monkeypatch.setattr(graphs, "SMALL_JOIN_ROWS", small_join_rows)
    monkeypatch.setattr(graphs, "HUB_SHORTCUTS", hub_shortcuts)
    edges = random_edges(0)
    roots = [*range(10), 100, 201]
    expected = [
        (root, node, hops)
        for root in roots
        for node, hops in compute_hop_counts(root, edges).items()
    ]
    actual = graphs.compute_shortest_distances(
        make_df(spark, edges, EDGES_SCHEMA),
        make_df(spark, [(root,) for root in roots], "src bigint"),
    )
    assert_same_rows(actual, expected)


def test_hub_does_not_cause_join_explosion_or_slow_chain_traversal(spark, monkeypatch):
    fanout, root, hub = 20_000, -1, -2
    into_hub = [
        edge
        for node in range(1000, 1000 + fanout)
        for edge in [(root, node), (node, hub)]
    ]
    out_of_hub = [(hub, -node) for node in range(1000, 1000 + fanout)]
    chain = [(hub, 0), *((node, node + 1) for node in range(100))]
    materialize_spy = Mock(wraps=graphs.materialize_measured)
    monkeypatch.setattr(graphs, "materialize_measured", materialize_spy)

    actual = graphs.compute_shortest_distances(
        make_df(spark, into_hub + out_of_hub + chain, EDGES_SCHEMA),
        make_df(spark, [(root,)], "src bigint"),
    )
    expected = [
        (1, fanout),
        (2, 1),
        (3, fanout + 1),
        *((hops, 1) for hops in range(4, 104)),
    ]
    assert_same_rows(actual.groupBy("hops").count(), expected)
    assert materialize_spy.call_count <= 10


@pytest.mark.parametrize(
    ("hub_edges", "mask_bits", "listable_edges"),
    [(1000, 62, 1000), (3, 62, 1000), (3, 2, 1000), (3, 2, 0)],
    ids=["no hub", "many hubs", "more hubs than bits", "condensed"],
)
def test_upstream_and_downstream_counts_match_bfs(
    spark, monkeypatch, hub_edges, mask_bits, listable_edges
):
    monkeypatch.setattr(condensed, "LISTABLE_EDGES", listable_edges)
    monkeypatch.setattr(reach, "HUB_EDGES", hub_edges)
    monkeypatch.setattr(reach, "MASK_BITS", mask_bits)
    edges = random_edges(1)
    memberships = [
        (node, group) for node in range(360) for group in (1, 2, 3) if node % group == 0
    ]
    downstream = {
        node: compute_hop_counts(node, edges).keys() - {node} for node in range(360)
    }
    pairs = [
        (src, dst, group)
        for src, group in memberships
        for dst in downstream[src]
        if (dst, group) in memberships
    ]

    memberships_df = make_df(spark, memberships, "node bigint, group int")
    graph = condensed.build_reachability(
        memberships_df.select("node"), make_df(spark, edges, EDGES_SCHEMA)
    )
    for directed_graph, endpoint_index in [(graph, 1), (graph.reversed(), 0)]:
        actual = memberships_df.join(
            directed_graph.count_upstream(memberships_df, "group"), ["node", "group"]
        ).filter("count > 0")
        expected = Counter((pair[endpoint_index], pair[2]) for pair in pairs)
        assert_same_rows(actual, [(*key, count) for key, count in expected.items()])


@pytest.mark.parametrize(
    "core_edges", [1000, 30, 0], ids=["all core", "some core", "no core"]
)
def test_shortest_cycle_lengths_match_bfs(spark, monkeypatch, core_edges):
    monkeypatch.setattr(cycles, "CORE_EDGES", core_edges)
    edges = (
        random_edges(1)
        + random_edges(2)[:15]
        + [(111, 100), (103, 107), (301, 201), (302, 202)]
    )
    return_distances = {
        (src, dst): {**compute_hop_counts(dst, edges), dst: 0}.get(src)
        for src, dst in edges
    }
    expected = [
        (*edge, hops + 1) for edge, hops in return_distances.items() if hops is not None
    ]
    assert len(expected) > 3
    assert_same_rows(
        cycles.compute_cycle_lengths(make_df(spark, edges, EDGES_SCHEMA)), expected
    )


@pytest.mark.parametrize(
    "task_rows", ["0", "100000"], ids=["pass by pass", "finished in a task"]
)
def test_connected_components_of_random_graph_and_long_chain(spark, task_rows):
    edges = random_edges(2)
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    expected = {
        frozenset(compute_hop_counts(node, undirected_edges)) for node, _ in edges
    } | {frozenset(range(1000, 3001))}
    chain = [(node, node + 1) for node in range(1000, 3000)]
    with settings(spark, {TASK_ROWS_SETTING: task_rows}):
        labels = collect_sorted_tuples(
            graphs.components(make_df(spark, edges + chain, EDGES_SCHEMA))
        )
    component_ids = {component for _, component in labels}
    assert {
        frozenset(node for node, component in labels if component == component_id)
        for component_id in component_ids
    } == expected


def test_chain_ends_have_no_depth_limit(spark):
    chain = [(node, node + 1) for node in range(1000)]
    cycle_with_tail = [(-1, -2), (-2, -3), (-3, -4), (-4, -2)]
    expected = [(node, 1000, 1000 - node) for node in range(1000)] + [
        (node, None, None) for node in range(-4, 0)
    ]
    actual = graphs.find_chain_ends(
        make_df(spark, [*chain, *cycle_with_tail, (-8, -9), (-9, -9)], EDGES_SCHEMA)
    )
    assert_same_rows(actual, [*expected, (-8, -9, 1), (-9, -9, 0)])
