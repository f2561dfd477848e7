"""Find the exact connected components of candidates with similar shingle sets, without enumerating all pairs.

Each *candidate group* has a pivot and any number of members. A group is split into blocks of bounded size, and each
task finds the components of one block plus the pivot. This resolves every small group, and every member of a large
group that is connected to the pivot, so a very large cluster of near-duplicates takes linear work.

The remaining members of a large group are *unmatched* (``is_stray``). Those with too many shingles unique within the
group can't meet the threshold and are pruned, which eliminates documents that only share a passage. The few that
remain are compared against every block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.batches import sizes_to_offsets
from flowtally.plans.reuse import materialize, materialize_counted
from flowtally.plans.skew import splittable_join

# Target number of members per block. Blocks have fewer members if their shingle count would exceed BLOCK_SHINGLES.
BLOCK_MEMBERS = 128
BLOCK_SHINGLES = 2**19
# Number of shingles a task compares at a time.
STRIP_SHINGLES = 2**14
COMPONENT_SCHEMA = (
    "pivot bigint, doc_id bigint, set_id bigint, root bigint, is_stray boolean"
)
SHINGLE_SUMMARY_SCHEMA = "pivot bigint, slice bigint, shingles array<bigint>, owners array<bigint>, holders array<bigint>"


def verify_candidate_edges(
    candidate_groups: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connectivity as all in-group pairs at least ``min_percent`` similar.

    ``candidate_groups`` has the ``pivot``, plus the ``doc_id`` and set ``size`` of each non-pivot member.
    ``shingle_sets`` has ``doc_id`` and ``shingles`` for pivots and members, and may contain multiple sets per id.
    """
    shingle_sets = shingle_sets.withColumn("set_id", F.xxhash64("doc_id", "shingles"))
    block_counts = _compute_block_counts(candidate_groups, "blocks")
    members = splittable_join(
        candidate_groups.select("pivot", "doc_id"), block_counts, ["pivot"]
    ).join(shingle_sets, "doc_id")
    members = members.withColumn("block", _assign_block("blocks"))
    pivots = block_counts.select(
        "*", F.col("pivot").alias("doc_id"), _explode_indices("blocks").alias("block")
    ).join(shingle_sets, "doc_id")
    components = _find_block_components(
        members.unionByName(pivots), ["block"], min_percent
    )
    components, unmatched_count = materialize_counted(components, F.col("is_stray"))
    if unmatched_count:
        components = components.unionByName(
            _resolve_unmatched(components.filter("is_stray"), members, min_percent)
        )
    return (
        components.filter(F.col("doc_id") != F.col("root"))
        .select("doc_id", "root")
        .toDF("src", "dst")
    )


def _resolve_unmatched(
    unmatched: DataFrame, members: DataFrame, min_percent: int
) -> DataFrame:
    """Compare unmatched members that could still meet the threshold with their whole group, block by block."""
    members = materialize(
        splittable_join(
            members, unmatched.select("pivot").distinct(), ["pivot"], "left_semi"
        )
    )
    # Upper bound on similarity: assume all of the member's shared shingles are in the group's smallest member.
    max_intersection = F.col("size") - F.coalesce("unshared", F.lit(0))
    min_union = (
        F.col("size") + F.greatest("smallest", max_intersection) - max_intersection
    )
    candidates, candidate_count = materialize_counted(
        members.join(unmatched, ["pivot", "set_id"], "left_semi")
        .join(_count_unshared_shingles(members), ["pivot", "set_id"], "left")
        .withColumn("size", F.size("shingles").cast("long"))
        .filter(100 * max_intersection >= min_percent * min_union)
    )
    if not candidate_count:
        return unmatched.limit(0)
    block_counts = _compute_block_counts(candidates, "turns").select("pivot", "turns")
    candidate_blocks = splittable_join(candidates, block_counts, ["pivot"]).withColumn(
        "turn", _assign_block("turns")
    )
    replicated_members = splittable_join(members, block_counts, ["pivot"]).withColumn(
        "turn", _explode_indices("turns")
    )
    block_pairs = (
        candidate_blocks.withColumn("block", _explode_indices("blocks"))
        .select(*replicated_members.columns)
        .union(replicated_members)
    )
    return _find_block_components(block_pairs, ["block", "turn"], min_percent)


def _count_unshared_shingles(members: DataFrame) -> DataFrame:
    """For each ``pivot`` and ``set_id``, count the shingles that occur in no other member of the group.

    Each block is pre-aggregated to its distinct shingles, which are shuffled as one array per hash slice.
    """

    def aggregate_block(block: pa.Table) -> pa.Table:
        shingles, first_idx, set_counts = np.unique(
            _flatten_to_numpy(block["shingles"]), return_index=True, return_counts=True
        )
        set_ids = np.repeat(
            block["set_id"].to_numpy(), pc.list_value_length(block["shingles"])
        )[first_idx]
        shingle_slices = shingles % block["slices"][0].as_py()
        order, (slice_ids, sizes) = np.argsort(shingle_slices), np.unique(
            shingle_slices, return_counts=True
        )
        columns = {"shingles": shingles, "owners": set_ids, "holders": set_counts}
        lists = {
            name: pa.ListArray.from_arrays(sizes_to_offsets(sizes), values[order])
            for name, values in columns.items()
        }
        return pa.table(
            {
                "pivot": pa.repeat(block["pivot"][0], len(slice_ids)),
                "slice": slice_ids,
                **lists,
            }
        )

    def count_unshared(hash_slice: pa.Table) -> pa.Table:
        _, first_idx, block_counts = np.unique(
            _flatten_to_numpy(hash_slice["shingles"]),
            return_index=True,
            return_counts=True,
        )
        unshared_idx = first_idx[
            (block_counts == 1)
            & (_flatten_to_numpy(hash_slice["holders"])[first_idx] == 1)
        ]
        set_ids, counts = np.unique(
            _flatten_to_numpy(hash_slice["owners"])[unshared_idx], return_counts=True
        )
        return pa.table(
            {
                "pivot": pa.repeat(hash_slice["pivot"][0], len(set_ids)),
                "set_id": set_ids,
                "unshared": counts,
            }
        )

    summaries = members.groupBy("pivot", "block").applyInArrow(
        aggregate_block, SHINGLE_SUMMARY_SCHEMA
    )
    counts = summaries.groupBy("pivot", "slice").applyInArrow(
        count_unshared, "pivot bigint, set_id bigint, unshared bigint"
    )
    return counts.groupBy("pivot", "set_id").agg(F.sum("unshared").alias("unshared"))


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _compute_block_counts(members: DataFrame, count_col: str) -> DataFrame:
    """For each ``pivot``, compute the number of member blocks and shingle ``slices``, and the minimum set size."""
    num_slices = F.ceil(F.sum("size") / BLOCK_SHINGLES)
    num_blocks = F.least(
        F.greatest(F.ceil(F.count("*") / BLOCK_MEMBERS), num_slices), F.count("*")
    )
    return members.groupBy("pivot").agg(
        num_blocks.alias(count_col),
        num_slices.alias("slices"),
        F.min("size").alias("smallest"),
    )


def _assign_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(count_col), "set_id"), F.col(count_col))


def _explode_indices(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _find_block_components(
    df: DataFrame, block_keys: list[str], min_percent: int
) -> DataFrame:
    """Label each row with its ``root``, the smallest id in its connected component within the block."""

    def label_components(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        adjacency = _compute_adjacency_matrix(block["shingles"], min_percent) | (
            ids == ids[:, None]
        )
        roots, prev_roots = ids, None
        while not np.array_equal(roots, prev_roots):
            roots, prev_roots = (
                np.where(adjacency, roots, roots[:, None]).min(axis=1),
                roots,
            )
        is_unmatched = ~np.isin(roots, roots[ids == block["pivot"][0].as_py()]) & (
            block["blocks"][0].as_py() > 1
        )
        key_columns = {name: block[name] for name in ("pivot", "doc_id", "set_id")}
        return pa.table({**key_columns, "root": roots, "is_stray": is_unmatched})

    return df.groupBy("pivot", *block_keys).applyInArrow(
        label_components, COMPONENT_SCHEMA
    )


def _compute_adjacency_matrix(
    shingle_sets: pa.ChunkedArray, min_percent: int
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets whose exact Jaccard similarity is at least ``min_percent``."""
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    _, shingle_idx, set_counts = np.unique(
        _flatten_to_numpy(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = set_counts[shingle_idx] > 1
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    strip_idx, col_idx = np.divmod(
        (np.cumsum(set_counts > 1) - 1)[shingle_idx[is_shared]], STRIP_SHINGLES
    )
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for i in range(strip_idx.max(initial=-1) + 1):
        in_strip = strip_idx == i
        incidence = np.zeros((len(sizes), col_idx[in_strip].max() + 1), np.float32)
        incidence[set_idx[in_strip], col_idx[in_strip]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return 100 * intersections >= min_percent * (sizes + sizes[:, None] - intersections)
