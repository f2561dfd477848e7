"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

Spark counts the chunks of each length, :mod:`flowtally.llm.packing_plan` turns those counts into patterns, and the
n-th chunk of a given length is assigned to the n-th slot of that length. One plan covers the whole corpus, so no
space is wasted at partition boundaries.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.llm.batches import SMALL_BATCH_CONF, sizes_to_offsets, to_binary_array
from flowtally.llm.columns import restore_columns, stash_columns, clean_text
from flowtally.llm.packing_plan import Pattern, plan_patterns
from flowtally.llm.tokens import make_batch_encoder
from flowtally.plans.reuse import materialize
from flowtally.plans.skew import HotKeys, get_shuffle_partitions
from flowtally.session import unless_set

CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "sequences",
    "first_sequence",
    "first_offset",
]
# A modular stride of this fraction of a range covers the range most evenly, as in Fibonacci hashing.
INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids``. Only a document's
    last chunk can be shorter than ``capacity``. Null or empty text yields one chunk containing just the end id.
    Each row is treated as a separate document, even if its id is null or duplicated.
    """
    encode = make_batch_encoder(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encode(batches):
            chunk_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = (
                np.arange(len(doc_idx)) - sizes_to_offsets(chunk_counts)[doc_idx]
            )
            chunk_offsets = np.append(
                doc_offsets[doc_idx] + chunk_idx * capacity, len(token_ids)
            )
            metadata = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
            }
            yield pa.record_batch(
                {
                    **metadata,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_array(token_ids, chunk_offsets),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), clean_text().alias("text")
    ).mapInArrow(chunk_batches, CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence. Both start at 0 and leave no gaps.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Chunks of equal length are assigned to slots in an order hashed from id and chunk index. Duplicate
    rows each get their own slot among different neighbours, and sequences with the same pattern get widely spaced
    ids, so a mixed corpus stays mixed when read in ``sequence_id`` order. Empty input produces no sequences.
    """
    spark = chunks.sparkSession
    df = stash_columns(
        chunks, length=F.col("length").cast("long"), draw=F.xxhash64("doc_id", "piece")
    )
    with unless_set(spark, SMALL_BATCH_CONF):
        df = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    patterns = plan_patterns(counts, capacity)
    # The number of slot ranges depends only on the capacity, so they can be broadcast.
    slots = F.broadcast(spark.createDataFrame(_build_slot_ranges(patterns)))
    rank, length = F.col("rank"), F.col("length")
    in_range = (
        (length == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    sequence_idx = F.expr("first_sequence + (rank - first_rank) % sequences")
    return restore_columns(
        _rank_within_length(df).join(slots, in_range),
        sequence_id=_permute_index(
            sequence_idx, sum(repeats for _, repeats in patterns)
        ),
        offset=F.expr("first_offset + (rank - first_rank) div sequences * length"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for masking."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length, in hash order. Ranking is salted, since most chunks may share one length.

    A chunk with too many duplicates for one task, which mixing can produce, is spread by its materialized ``serial``.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    if hot_keys := HotKeys.find(df, ["draw"]):
        df = df.withColumn(
            "draw",
            F.when(hot_keys.holds_row, F.xxhash64("serial")).otherwise(F.col("draw")),
        )
    df = df.withColumn("lane", F.shiftright(F.shiftright("draw", 32) * num_salts, 32))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    rank_offsets = (
        df.groupBy("length", "lane")
        .count()
        .select("length", "lane", preceding_count.alias("earlier"))
    )
    window = Window.partitionBy("length", "lane")
    # Duplicates share the same ``draw`` hash. Rehashing it with the row number separates them without another shuffle.
    row_hash = F.xxhash64("draw", F.row_number().over(window.orderBy("draw")))
    df = df.join(rank_offsets, ["length", "lane"]).withColumn("own_draw", row_hash)
    return df.withColumn(
        "rank", F.col("earlier") + F.row_number().over(window.orderBy("own_draw")) - 1
    )


def _permute_index(index: Column, total: int) -> Column:
    """Permute the indices below ``total`` so that any consecutive run is spread evenly over the whole range."""
    stride = next(
        step
        for step in count(round(total * INVERSE_GOLDEN_RATIO))
        if math.gcd(step, total) == 1
    )
    return (index.cast("decimal(19,0)") * stride % max(total, 1)).cast("long")


def _build_slot_ranges(patterns: list[tuple[Pattern, int]]) -> pa.Table:
    """Return the range of chunk ranks and the position of the first slot for each length in each pattern."""
    ranges = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, repeats in patterns:
        offset = 0
        for length, group in groupby(pattern):
            num_slots = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += num_slots * repeats
            ranges.append(
                dict(
                    zip(
                        SLOT_COLUMNS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            repeats,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            offset += num_slots * length
        first_sequence += repeats
    return pa.Table.from_pylist(
        ranges, pa.schema(dict.fromkeys(SLOT_COLUMNS, pa.int64()))
    )
