"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

Documents with identical sets are deduplicated first. The rest are bucketed by LSH banding of their min-max signatures
(:mod:`flowtally.llm.shingles`), candidates that share a bucket are verified on their full sets
(:mod:`flowtally.llm.set_links`), and the groups are the connected components of the verified edges.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.llm.batches import slice_text_batches
from flowtally.llm.columns import (
    PASSTHROUGH_PREFIX,
    restore_columns,
    stash_columns,
    clean_text,
)
from flowtally.llm.set_links import verify_candidate_edges
from flowtally.llm.shingles import (
    compute_band_buckets,
    compute_min_max_signatures,
    compute_shingle_sets,
)
from flowtally.plans.graphs import components
from flowtally.plans.lookup import LookupTable
from flowtally.plans.reuse import materialize, materialize_counted
from flowtally.plans.skew import splittable_join

# Small enough for a slice's shingles to stay in the CPU cache across all permutations.
SLICE_BYTES = 2**20
# Use the longest bands for which a pair at the threshold matches on a given band with at least this probability.
BAND_AGREEMENT = 0.3


def find_near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 80,
    words_per_shingle: int = 5,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Pairs below
    the threshold never get an edge. A pair exactly at it is missed with probability ``false_negative_rate``, and
    more similar pairs far less often.

    Text that is null or has no words produces no edges. Rows that share an id count as one document, with the edges
    of all their texts. A row with a null id has no edges, has a null component and is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    sketches = materialize(
        _compute_sketches(
            texts,
            words_per_shingle,
            *choose_lsh_params(min_percent, false_negative_rate),
        )
    )
    valid_sketches = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    aggs = [F.min("doc_id"), F.count("*"), F.first("n_shingles"), F.first("buckets")]
    unique_sketches = (
        valid_sketches.groupBy("set_key")
        .agg(*aggs)
        .toDF("set_key", "doc_id", "copies", "size", "buckets")
    )
    unique_sketches = materialize(unique_sketches)
    candidates = materialize(_build_candidate_groups(unique_sketches))
    candidate_ids = LookupTable(
        candidates.select(
            F.explode(F.array("pivot", "doc_id")).alias("doc_id")
        ).distinct(),
        ["doc_id"],
    )
    shingle_sets = materialize(
        _build_shingle_sets(
            candidate_ids.join(texts, "left_semi").distinct(), words_per_shingle
        )
    )

    duplicate_sets = LookupTable(
        unique_sketches.filter(F.col("copies") > 1).select(
            "set_key", F.col("doc_id").alias("dst")
        ),
        ["set_key"],
    )
    exact_edges = duplicate_sets.join(
        valid_sketches.select("set_key", F.col("doc_id").alias("src"))
    ).select("src", "dst")
    members = components(
        exact_edges.unionByName(
            verify_candidate_edges(candidates, shingle_sets, min_percent)
        )
    )
    min_ids = members.groupBy("component").agg(F.min("node").alias("smallest"))
    groups = splittable_join(members, min_ids, ["component"]).select(
        F.col("node").alias("doc_id"), "smallest"
    )
    component = F.coalesce("smallest", "doc_id")
    return sketches.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 80, words_per_shingle: int = 5
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, plus all rows with a null id.

    Columns are unchanged. If several rows share the kept id, the one whose text sorts last is retained.
    """
    id_counts = (
        find_near_duplicate_groups(docs, min_percent, words_per_shingle)
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = id_counts.filter(
        F.isnotnull("doc_id") & (~F.col("kept") | (F.col("count") > 1))
    )
    flagged_ids, num_repeated_ids = materialize_counted(flagged_ids, F.col("kept"))
    df = stash_columns(docs, doc_id=F.col("doc_id"))
    deduped_df = df.join(flagged_ids, "doc_id", "left_anti")
    if num_repeated_ids:
        repeated_by_id = df.join(
            flagged_ids.filter("kept"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        canonical_df = repeated_by_id.agg(
            F.max_by(F.struct("*"), clean_text(f"{PASSTHROUGH_PREFIX}text")).alias(
                "chosen"
            )
        )
        deduped_df = deduped_df.union(canonical_df.select("chosen.*"))
    return restore_columns(deduped_df)


def choose_lsh_params(min_percent: int, false_negative_rate: float) -> tuple[int, int]:
    """Return permutation and band counts that keep misses at the threshold within ``false_negative_rate``."""
    if not 0 < min_percent <= 100:
        raise ValueError("the similarity threshold must be from 1 to 100 percent")
    similarity = min(min_percent, 95) / 100
    band_length = max(1, math.floor(math.log(BAND_AGREEMENT, similarity)))
    # Half of the bands use min hashes and half use max hashes.
    half_bands = math.ceil(
        math.log(false_negative_rate, 1 - similarity**band_length) / 2
    )
    return half_bands * band_length, 2 * half_bands


def _compute_sketches(
    texts: DataFrame, words_per_shingle: int, num_permutations: int, num_bands: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            shingles, offsets = compute_shingle_sets(batch["text"], words_per_shingle)
            buckets = compute_band_buckets(
                compute_min_max_signatures(shingles, offsets, num_permutations),
                num_bands,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "set_key": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in np.split(shingles, offsets[1:-1])
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(batch) + 1) * num_bands, buckets.ravel()
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, set_key binary, buckets array<bigint>",
    )


def _build_shingle_sets(texts: DataFrame, words_per_shingle: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES):
            shingles, offsets = compute_shingle_sets(batch["text"], words_per_shingle)
            shingle_sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _build_candidate_groups(unique_sketches: DataFrame) -> DataFrame:
    """Pair each document in a shared LSH bucket with that bucket's pivot, as ``pivot``, ``doc_id`` and ``size``.

    The pivot is the member with the most collisions across all of its buckets. That tends to be the text the others
    were derived from, so a cluster's buckets get the same pivot and merge into one candidate group.
    """
    entries = unique_sketches.select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg((F.count("*") - 1).alias("others"))
        .filter(F.col("others") > 0)
    )
    collisions = splittable_join(entries, shared_buckets, ["bucket"])
    collisions = materialize(
        collisions.withColumn(
            "company", F.sum("others").over(Window.partitionBy("doc_id"))
        )
    )
    pivots = collisions.groupBy("bucket").agg(
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot")
    )
    candidates = splittable_join(collisions, pivots, ["bucket"]).filter(
        F.col("doc_id") != F.col("pivot")
    )
    return candidates.select("pivot", "doc_id", "size").distinct()
