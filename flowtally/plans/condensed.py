"""Upstream node counts for graphs with long cycles and chains.

Each strongly connected component (SCC) is condensed into one node, since its members all reach one another. An
unbranched chain of SCCs is a *run*: incoming edges enter at its head and outgoing edges leave from its tail. Counts
within a run are running sums, so :class:`flowtally.plans.reach.Reachability` only handles the graph of runs.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.plans.cycles import EDGE_COLUMNS, compute_cycle_lengths
from flowtally.plans.graphs import find_chain_ends, components
from flowtally.plans.ordered import OrderedGroups, before
from flowtally.plans.reach import Reachability
from flowtally.plans.reuse import materialize, materialize_counted
from flowtally.plans.skew import splittable_join

# Up to this many edges, enumerating the reachable pairs is cheaper than condensing the graph.
LISTABLE_EDGES = 2000


@dataclass(frozen=True)
class CondensedReachability:
    """Reachability over a condensed graph. ``places`` maps each ``node`` to its ``run`` and position (``place``)."""

    places: DataFrame
    runs: Reachability

    @classmethod
    def of(cls, edges: DataFrame) -> Self:
        nodes = edges.select(F.explode(F.array(*EDGE_COLUMNS)).alias("node")).distinct()
        sccs = nodes.join(components(compute_cycle_lengths(edges)), "node", "left")
        sccs = materialize(
            sccs.select("node", F.coalesce("component", "node").alias("src"))
        )
        scc_edges = chain_edges = materialize(_contract_edges(edges, sccs))
        for endpoint in EDGE_COLUMNS:
            branch_nodes = (
                scc_edges.groupBy(endpoint).count().filter(F.col("count") > 1)
            )
            chain_edges = splittable_join(
                chain_edges, branch_nodes, [endpoint], "left_anti"
            )
        run = F.coalesce("end", "src").alias("run")
        position = (-F.coalesce("hops", F.lit(0))).alias("place")
        positions = materialize(
            sccs.join(find_chain_ends(chain_edges), "src", "left").select(
                "node", run, position
            )
        )
        return cls(
            positions,
            Reachability.among(
                positions.select("run"),
                materialize(_contract_edges(edges, positions.drop("place"))),
            ),
        )

    def reversed(self) -> Self:
        return type(self)(
            self.places.withColumn("place", -F.col("place")), self.runs.reversed()
        )

    def count_upstream(self, nodes: DataFrame, *group_keys: str) -> DataFrame:
        """Count upstream nodes per group. See :meth:`Reachability.count_upstream`."""
        positioned = nodes.select("node", *group_keys).join(self.places, "node")
        position_counts = materialize(
            positioned.groupBy("run", "place", *group_keys).agg(
                F.count("*").alias("here")
            )
        )
        within_run = OrderedGroups(
            position_counts, ["run", *group_keys], ["place"]
        ).scan(earlier=before(F.sum, F.col("here")))
        weights = position_counts.groupBy(F.col("run").alias("node"), *group_keys).agg(
            F.sum("here").alias("weight")
        )
        across_runs = self.runs.count_upstream(
            weights, *group_keys, weight=F.col("weight")
        ).withColumnRenamed("node", "run")
        counts = splittable_join(
            within_run, across_runs, ["run", *group_keys], "left"
        ).fillna(0, ["earlier", "count"])
        upstream_count = (F.col("count") + F.col("earlier") + F.col("here") - 1).alias(
            "count"
        )
        return splittable_join(
            positioned, counts, ["run", "place", *group_keys]
        ).select("node", *group_keys, upstream_count)


def build_reachability(
    nodes: DataFrame, edges: DataFrame
) -> Reachability | CondensedReachability:
    """Build the cheaper reachability implementation for the graph's size. Both give the same counts."""
    edges, edge_count = materialize_counted(edges)
    return (
        CondensedReachability.of(edges)
        if edge_count > LISTABLE_EDGES
        else Reachability.among(nodes, edges)
    )


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct edges between different groups. ``groups`` has two columns: a node and its group."""
    for endpoint in EDGE_COLUMNS:
        edges = (
            splittable_join(edges, groups.toDF(endpoint, "group"), [endpoint])
            .withColumn(endpoint, F.col("group"))
            .drop("group")
        )
    return edges.filter(F.col("src") != F.col("dst")).select(*EDGE_COLUMNS).distinct()
