"""Graph algorithms over edge DataFrames with ``src`` and ``dst`` columns of any comparable type.

None has a depth limit, and each covers a growing distance per pass, so long chains need few passes. Every pass
is materialized in the shared scratch directory, which truncates the lineage and survives executor loss.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.plans.reuse import materialize, materialize_counted, materialize_measured
from flowtally.plans.skew import splittable_join, task_rows

# A join that can't produce more rows than this needs no special handling for hubs.
SMALL_JOIN_ROWS = 50_000_000
# A node with more shortcuts than this is a hub. Root paths extend through it, but other nodes' shortcuts do not.
HUB_SHORTCUTS = 64


def compute_shortest_distances(
    edges: DataFrame, roots: DataFrame | None = None
) -> DataFrame:
    """Return the shortest distance (``hops``, at least one) from each root (``src``) to each reachable ``dst``.

    ``roots`` has the column ``src``; by default every node is a root. Every node keeps shortcuts to nearby
    nodes. A path or shortcut is *open* until it has been extended by all shortcuts of its destination. Both are
    extended in each pass, so the distance covered doubles. Shortcuts stop at hubs to avoid a cross product of
    incoming and outgoing paths. The result is exact once no path from a root is open.
    If ``edges`` has a ``hops`` column, it is used as the edge weight.
    """
    is_root = F.col("is_root")
    is_open = F.col("is_open")
    hops = F.col("hops") if "hops" in edges.columns else F.lit(1)
    weighted_edges = edges.select(
        "src", "dst", hops.alias("hops"), F.lit(True).alias("is_open")
    )
    root_edges = (
        weighted_edges
        if roots is None
        else splittable_join(weighted_edges, roots, ["src"], "left_semi")
    )
    paths = weighted_edges.withColumn("is_root", F.lit(False)).union(
        root_edges.withColumn("is_root", F.lit(True))
    )
    edge_count = None
    while True:
        paths, metrics = materialize_measured(
            _keep_shortest_paths(paths),
            open_shortcuts=F.count_if(~is_root & is_open),
            open_paths=F.count_if(is_root & is_open),
        )
        if not metrics["open_paths"]:
            return paths.filter(is_root).select("src", "dst", "hops")

        frontier = paths.filter(is_open)
        edge_count = edge_count or metrics["open_shortcuts"]
        shortcuts = paths.filter(~is_root).select(
            F.col("src").alias("dst"), F.struct("dst", "hops", is_open).alias("next")
        )
        if metrics["open_shortcuts"] * edge_count > SMALL_JOIN_ROWS:
            hubs = (
                shortcuts.groupBy("dst").count().filter(F.col("count") > HUB_SHORTCUTS)
            )
            frontier = (
                splittable_join(frontier, hubs, ["dst"], "left")
                .filter(is_root | F.isnull("count"))
                .drop("count")
            )
        extended_paths = frontier.join(shortcuts, "dst").select(
            "src",
            "next.dst",
            (F.col("hops") + F.col("next.hops")).alias("hops"),
            "next.is_open",
            is_root,
        )
        paths = paths.unionByName(
            frontier.withColumn("is_open", F.lit(False))
        ).unionByName(extended_paths)


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Keep the shortest path per node pair and ``is_root``, preferring closed paths on ties."""
    min_rank = F.min(2 * F.col("hops") + F.col("is_open").cast("int"))
    hops = F.shiftright(min_rank, 1)
    is_open = min_rank % 2 == 1
    return paths.groupBy("src", "dst", "is_root").agg(
        hops.alias("hops"), is_open.alias("is_open")
    )


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Return each ``src`` with its chain's ``end`` and the ``hops`` to it, given at most one outgoing edge per node.

    A chain ends at a node with no outgoing edge or with a self-loop, which does not count as a hop. ``end`` and
    ``hops`` are null for chains that enter a cycle. Pointer jumping doubles the distance covered in each pass.
    While any terminating chain is unresolved, each pass resolves at least one, so a pass without progress
    leaves only chains that enter cycles.
    """
    is_self_loop = F.col("src") == F.col("dst")
    chains = edges.select(
        "src",
        "dst",
        (~is_self_loop).cast("long").alias("hops"),
        is_self_loop.alias("is_done"),
    )
    chains, unresolved_count = materialize_counted(chains, ~F.col("is_done"))
    previous_count = None
    while unresolved_count not in (0, previous_count):
        successors = chains.select(
            F.col("src").alias("dst"), F.struct("dst", "hops", "is_done").alias("next")
        )
        extended_chains = (
            chains.filter(~F.col("is_done"))
            .join(successors, "dst", "left")
            .select(
                "src",
                F.coalesce("next.dst", "dst").alias("dst"),
                (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
                F.coalesce("next.is_done", F.lit(True)).alias("is_done"),
            )
        )
        previous_count = unresolved_count
        chains, unresolved_count = materialize_counted(
            chains.filter("is_done").union(extended_chains), ~F.col("is_done")
        )
    return chains.select(
        "src",
        F.when(F.col("is_done"), F.col("dst")).alias("end"),
        F.when(F.col("is_done"), F.col("hops").cast("int")).alias("hops"),
    )


def components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of an undirected graph with its connected ``component``, labelled by an arbitrary member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its lowest-hashing
    neighbour, with a new seed for each pass, until no edges remain. Hubs only go through aggregations, which
    are combined map-side before the shuffle. Once the remaining edge count is small enough for one task, a
    single pass merges them all.
    """
    src = F.col("src")
    dst = F.col("dst")
    is_edge = F.col("is_edge")

    def make_link(source: Column, target: Column, edge_flag: bool) -> Column:
        return F.struct(
            source.alias("src"), target.alias("dst"), F.lit(edge_flag).alias("is_edge")
        )

    # Links hold the edges in both directions, plus a pointer from each node to its current representative.
    link_structs = F.array(
        make_link(src, dst, True),
        make_link(dst, src, True),
        make_link(src, src, False),
        make_link(dst, dst, False),
    )
    links = edges.select(F.inline(link_structs))
    for seed in count():
        links, edge_count = materialize_counted(
            links.filter(~is_edge | (src != dst)).distinct(), is_edge
        )
        if not edge_count:
            return links.select(src.alias("node"), dst.alias("component"))
        remaining_edges = links.filter(is_edge).select(src, dst)
        is_last_pass = seed > 0 and edge_count <= task_rows(edges.sparkSession)
        merges = materialize(
            _find_component_representatives(remaining_edges)
            if is_last_pass
            else _find_merge_targets(remaining_edges, seed)
        )
        for endpoint in ("src", "dst"):
            links = splittable_join(
                links, merges.toDF(endpoint, f"{endpoint}_into"), [endpoint], "left"
            )
        new_src = F.when(is_edge, F.col("src_into")).otherwise(src)
        links = links.select(
            new_src.alias("src"), F.coalesce("dst_into", dst).alias("dst"), is_edge
        )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hashing neighbour (itself included), applying the mapping twice."""
    neighbours = edges.select(
        F.col("src").alias("node"), F.explode(F.array("src", "dst")).alias("near")
    )
    min_neighbours = neighbours.groupBy("node").agg(
        F.min_by("near", F.xxhash64(F.lit(seed), "near")).alias("via")
    )
    return splittable_join(
        min_neighbours, min_neighbours.toDF("via", "target"), ["via"]
    ).select("node", "target")


def _find_component_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to its component's representative. ``edges`` must fit in one task and list both directions."""

    def union_find(edge_table: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*edge_table["src"].chunks, *edge_table["dst"].chunks]
        ).dictionary_encode()
        (src, dst), roots = endpoints.indices.to_numpy().reshape(2, -1), np.arange(
            len(endpoints.dictionary)
        )
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, roots[src], roots[dst])
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return pa.table(
            {"src": endpoints.dictionary, "dst": endpoints.dictionary.take(roots)}
        )

    node_type = edges.schema["src"].dataType.simpleString()
    return edges.groupBy().applyInArrow(union_find, f"src {node_type}, dst {node_type}")
