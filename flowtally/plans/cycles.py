"""Find the shortest cycle through each edge without computing all-pairs distances on the full graph.

Each pass contracts low-degree nodes, replacing the paths through them with shortcut edges. This preserves distances
and shrinks chains, rings and trees by a third per pass. Distances are then computed on the remaining core and
propagated back through the passes in reverse, as in a contraction hierarchy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.plans.graphs import compute_shortest_distances
from flowtally.plans.reuse import materialize, materialize_counted, materialize_measured
from flowtally.plans.skew import splittable_join

# Contraction stops at CORE_EDGES edges or fewer, or when the share of contractible nodes is below MIN_SIMPLE_SHARE.
CORE_EDGES = 24
MIN_SIMPLE_SHARE = 0.05
EDGE_COLUMNS = ["src", "dst"]


def compute_cycle_lengths(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the shortest cycle ``length`` for each edge that lies on a cycle."""
    is_self_loop = F.col("src") == F.col("dst")
    edges, edge_count = materialize_counted(edges.select(*EDGE_COLUMNS).distinct())
    graph = edges.filter(~is_self_loop).withColumn("hops", F.lit(1))
    levels = []
    while (
        edge_count > CORE_EDGES
        and (nodes_to_contract := _select_nodes_to_contract(graph, seed=len(levels)))
        is not None
    ):
        levels.append(_build_shortcuts(graph, nodes_to_contract))
        shortcuts = (
            levels[-1]
            .filter(~is_self_loop)
            .select(*EDGE_COLUMNS, (F.col("hops_in") + F.col("hops_out")).alias("hops"))
        )
        graph = graph.unionByName(shortcuts)
        for endpoint in EDGE_COLUMNS:
            graph = splittable_join(
                graph,
                nodes_to_contract.select(F.col("node").alias(endpoint)),
                [endpoint],
                "left_anti",
            )
        graph, edge_count = materialize_counted(
            graph.groupBy(*EDGE_COLUMNS).agg(F.min("hops").alias("hops"))
        )

    return_paths = (
        compute_shortest_distances(graph)
        .toDF("dst", "src", "back")
        .join(graph, EDGE_COLUMNS, "left_semi")
    )
    for level_shortcuts in reversed(levels):
        return_paths = materialize(
            return_paths.unionByName(
                _expand_shortcut_return_paths(level_shortcuts, return_paths)
            )
        )
    return_hops = F.when(is_self_loop, 0).otherwise(F.col("back"))
    return (
        edges.join(return_paths, EDGE_COLUMNS, "left")
        .select(*EDGE_COLUMNS, (return_hops + 1).alias("length"))
        .filter(F.isnotnull("length"))
    )


def _select_nodes_to_contract(graph: DataFrame, seed: int) -> DataFrame | None:
    """Select the nodes to contract in this pass, or return None if too few are contractible.

    These are the dead ends, plus nodes that hash lower than all their neighbours and whose contraction does not
    increase the edge count.
    """
    endpoints = F.stack(F.lit(2), "src", "dst", F.lit(1), "dst", "src", F.lit(0)).alias(
        "node", "other", "out"
    )
    out_degree = F.sum("out")
    in_degree = F.sum(1 - F.col("out"))
    nodes = (
        graph.select(endpoints)
        .groupBy("node")
        .agg(
            (in_degree * out_degree == 0).alias("is_dead_end"),
            (in_degree * out_degree <= in_degree + out_degree).alias("is_simple"),
            (
                F.xxhash64(F.lit(seed), "node")
                < F.min(F.xxhash64(F.lit(seed), "other"))
            ).alias("is_first"),
        )
    )
    nodes, metrics = materialize_measured(
        nodes, share=F.avg(F.col("is_simple").cast("int"))
    )
    if (metrics["share"] or 0) < MIN_SIMPLE_SHARE:
        return None
    return nodes.filter(
        F.col("is_dead_end") | (F.col("is_simple") & F.col("is_first"))
    ).select("node", "is_dead_end")


def _build_shortcuts(graph: DataFrame, nodes_to_contract: DataFrame) -> DataFrame:
    """Return every two-edge path from ``src`` to ``dst`` whose ``via`` node is being contracted."""
    via_nodes = nodes_to_contract.filter(~F.col("is_dead_end")).select(
        F.col("node").alias("via")
    )
    edges = graph.select(*EDGE_COLUMNS, "hops")
    incoming_edges = splittable_join(
        edges.toDF("src", "via", "hops_in"), via_nodes, ["via"], "left_semi"
    )
    return splittable_join(
        incoming_edges, edges.toDF("via", "dst", "hops_out"), ["via"]
    )


def _expand_shortcut_return_paths(
    shortcuts: DataFrame, return_paths: DataFrame
) -> DataFrame:
    """Compute the return distance for both edges of a shortcut: that of the shortcut plus the other edge's length."""
    return_hops = F.when(F.col("src") == F.col("dst"), 0).otherwise(F.col("back"))
    unpacked_edges = F.stack(
        F.lit(2),
        "src",
        "via",
        return_hops + F.col("hops_out"),
        "via",
        "dst",
        return_hops + F.col("hops_in"),
    )
    candidates = (
        shortcuts.join(return_paths, EDGE_COLUMNS, "left")
        .filter(return_hops.isNotNull())
        .select(unpacked_edges.alias(*EDGE_COLUMNS, "back"))
    )
    return candidates.groupBy(*EDGE_COLUMNS).agg(F.min("back").alias("back"))
