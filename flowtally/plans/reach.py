"""Upstream and downstream node counts that avoid enumerating the pairs connected through a hub.

Every node upstream of a hub reaches every node downstream of it. Each node therefore gets two bitmasks: the hubs it
reaches and the hubs that reach it. Nodes with the same mask are counted together. Only pairs that are not connected
through a hub are enumerated.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowtally.plans.graphs import compute_shortest_distances
from flowtally.plans.reuse import array_literal, materialize
from flowtally.plans.skew import splittable_join

# Hubs are the nodes with more than HUB_EDGES edges, limited to the top MASK_BITS by degree.
HUB_EDGES = 500
MASK_BITS = 62


@dataclass(frozen=True)
class Reachability:
    """A reachability index made up of explicit node pairs and hub bitmasks.

    ``pairs`` holds the reachable (``src``, ``dst``) pairs not connected through a hub. ``masks`` holds each
    ``node``'s ``to_hubs`` and ``from_hubs``, and is None in a graph without hubs.
    """

    pairs: DataFrame
    masks: DataFrame | None

    @classmethod
    def among(cls, nodes: DataFrame, edges: DataFrame) -> Self:
        """Build the index for ``nodes``, a single-column DataFrame. Paths may pass through any node of ``edges``."""
        hubs = _find_hubs(edges)
        src = F.col("src")
        dst = F.col("dst")
        non_hub_edges = edges.filter(~src.isin(hubs) & ~dst.isin(hubs))
        pairs = (
            compute_shortest_distances(non_hub_edges, nodes.toDF("src"))
            .filter(src != dst)
            .select(src, dst)
        )
        if not hubs:
            return cls(pairs, None)

        to_hubs = _compute_upstream_hub_masks(_reverse_edges(edges), hubs)
        from_hubs = _compute_upstream_hub_masks(edges, hubs)
        masks = materialize(
            to_hubs.join(from_hubs, "node", "full").toDF("node", "to_hubs", "from_hubs")
        )
        pairs = splittable_join(
            pairs, masks.select(F.col("node").alias("src"), "to_hubs"), ["src"], "left"
        )
        pairs = splittable_join(
            pairs,
            masks.select(F.col("node").alias("dst"), "from_hubs"),
            ["dst"],
            "left",
        )
        return cls(pairs.filter(_shared_hub_mask() == 0).select(src, dst), masks)

    def reversed(self) -> Self:
        """Return the index for the reversed graph, swapping upstream and downstream."""
        masks = (
            None
            if self.masks is None
            else self.masks.toDF("node", "from_hubs", "to_hubs")
        )
        return type(self)(_reverse_edges(self.pairs), masks)

    def count_upstream(
        self, nodes: DataFrame, *group_keys: str, weight: Column | None = None
    ) -> DataFrame:
        """Return the ``count`` of other upstream ``nodes`` in the same group, per distinct ``node`` and ``group_keys``.

        Each row contributes ``weight``, which defaults to 1. Rows with no upstream nodes may be omitted.
        """
        nodes = nodes.select(
            "node",
            *group_keys,
            (F.lit(1) if weight is None else weight).alias("weight")
        )
        weighted_pairs = splittable_join(
            self.pairs, nodes.withColumnRenamed("node", "src"), ["src"]
        )
        counts = weighted_pairs.select(
            F.col("dst").alias("node"), *group_keys, F.col("weight").alias("count")
        )
        if self.masks is not None:
            counts = counts.unionByName(
                _count_through_hubs(nodes.join(self.masks, "node"), group_keys)
            )
        return counts.groupBy("node", *group_keys).agg(F.sum("count").alias("count"))


def _find_hubs(edges: DataFrame) -> list:
    degrees = (
        edges.select(F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
    )
    return [
        row.node
        for row in degrees.filter(F.col("count") > HUB_EDGES)
        .orderBy(F.desc("count"))
        .take(MASK_BITS)
    ]


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select("dst", "src").toDF("src", "dst")


def _compute_upstream_hub_masks(edges: DataFrame, hubs: list) -> DataFrame:
    """Return each ``node`` with a bitmask of its upstream hubs. Self-loops include each hub in its own mask."""
    hub_array = F.lit(hubs).cast(ArrayType(edges.schema["src"].dataType))
    roots = edges.sparkSession.tvf.explode(hub_array).toDF("src")
    distances = compute_shortest_distances(
        edges.select("src", "dst").union(roots.select("src", "src")), roots
    )
    bit = F.element_at(
        _single_bit_masks(), F.array_position(hub_array, F.col("src")).cast("int")
    )
    return distances.groupBy(F.col("dst").alias("node")).agg(F.bit_or(bit))


def _count_through_hubs(nodes: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """Count the upstream nodes connected through hubs.

    Two masks join on every hub they share, so only the lowest shared bit is kept to avoid double counting.
    """

    def explode_hubs(masks: DataFrame, mask_column: str) -> DataFrame:
        return masks.withColumn("hub", F.explode(_single_bit_masks())).filter(
            F.col(mask_column).bitwiseAND(F.col("hub")) != 0
        )

    upstream = explode_hubs(
        nodes.groupBy("to_hubs", *group_keys).agg(F.sum("weight").alias("count")),
        "to_hubs",
    )
    downstream = explode_hubs(
        nodes.select("from_hubs", *group_keys).distinct(), "from_hubs"
    )
    matched = upstream.join(downstream, ["hub", *group_keys]).filter(
        _shared_hub_mask().bitwiseAND(F.col("hub") - 1) == 0
    )
    totals = matched.groupBy("from_hubs", *group_keys).agg(
        F.sum("count").alias("count")
    )
    upstream_count = F.col("count") - F.when(
        _shared_hub_mask() != 0, F.col("weight")
    ).otherwise(0)
    return splittable_join(nodes, totals, ["from_hubs", *group_keys]).select(
        "node", *group_keys, upstream_count.alias("count")
    )


def _shared_hub_mask() -> Column:
    return F.coalesce(F.col("to_hubs").bitwiseAND(F.col("from_hubs")), F.lit(0))


def _single_bit_masks() -> Column:
    return array_literal(
        [1 << bit_index for bit_index in range(MASK_BITS)], "array<bigint>"
    )
