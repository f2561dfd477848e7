import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowtally.llm import queries
from flowtally.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from flowtally.llm.packing_plan import best_fit, plan_patterns
from flowtally.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from tests.helpers import assert_same_rows, collect_dicts, make_df, read_input
from tests.helpers import settings as spark_settings
from tests.llm.corpus import (
    documents,
    encode_token_ids,
    generate_text,
    with_edge_case_rows,
)

CHUNK_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    result = []
    for doc_id, text in rows:
        ids = np.array(encode_token_ids(text, 0), TOKEN_ID_DTYPE)
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            result.append(
                (doc_id, start // capacity, start, len(chunk), zlib.crc32(chunk))
            )
    return result


def validate_sequence_lengths(packed: list[dict], capacity: int) -> list[int]:
    """Return sequence lengths, asserting that IDs and offsets are contiguous and no sequence exceeds capacity."""
    lengths = defaultdict(int)
    for chunk in sorted(
        packed, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    counts=st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)
    )
)
def test_plan_assigns_each_chunk_exactly_once(counts):
    for plan in (plan_patterns(counts, 40), best_fit(counts, 40)):
        assigned_counts = Counter()
        for pattern, repeats in plan:
            assert 0 < sum(pattern) <= 40 and repeats > 0
            assigned_counts.update(
                {length: repeats * count for length, count in Counter(pattern).items()}
            )
        assert assigned_counts == counts


def test_plan_fills_remaining_capacity_with_available_singles_pairs_and_triples():
    assert plan_patterns({60: 3, 40: 1, 21: 1, 19: 1, 14: 1, 13: 2}, 100) == [
        ((60, 40), 1),
        ((60, 21, 19), 1),
        ((60, 14, 13, 13), 1),
    ]
    assert plan_patterns({60: 1, 20: 1}, 100) == [((60, 20), 1)]


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sum(repeats for _, repeats in plan_patterns(counts, 100)) == 9
    assert sum(repeats for _, repeats in best_fit(counts, 100)) == 11


def test_chunks_packs_and_assembles_edge_case_rows(spark):
    rows = with_edge_case_rows(
        [
            *(generate_text(seed, seed) for seed in range(40)),
            "a " * 63,
            "a " * 64,
            generate_text(0, 20_000),
        ]
    )
    chunks = chunk_documents(
        documents(spark, rows, "piece length"),
        get_tokenizer_path(queries.VOCABULARY_FILE),
        0,
        64,
    )
    packed = pack_chunks(
        chunks.withColumns(
            {"ids_crc32": F.crc32("ids"), "rank": F.lit("x"), "offset": F.lit("x")}
        ),
        64,
    )
    assert_same_rows(packed.select(*CHUNK_COLUMNS), reference_chunks(rows, 64))
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(validate_sequence_lengths(collect_dicts(packed), 64)) == len(sequences)
    for chunk in packed.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[TOKEN_ID_DTYPE.itemsize * chunk.offset :].startswith(
            chunk.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_packing_handles_skewed_lengths_and_is_invariant_to_partitioning(spark):
    length = (
        F.when(F.col("id") % 3 > 0, 30).otherwise(F.col("id") % 100 + 1).alias("length")
    )
    chunks = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length
    )
    packed = pack_chunks(chunks, 100).toArrow()
    assert (
        sum(validate_sequence_lengths(collect_dicts(packed), 100))
        == chunks.agg(F.sum("length")).first()[0]
    )
    assert_same_rows(pack_chunks(chunks.repartition(5), 100), packed)


@pytest.mark.usefixtures("as_if_huge")
def test_heavily_duplicated_chunk_is_distributed_across_partitions(spark):
    chunks = spark.range(3000).selectExpr("1L AS doc_id", "0 AS piece", "30 AS length")
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        packed = collect_dicts(
            pack_chunks(chunks, 100).withColumn("task", F.spark_partition_id())
        )
    assert validate_sequence_lengths(packed, 100) == [90] * 1000
    assert max(Counter(chunk["task"] for chunk in packed).values()) < 1500


def test_packing_separates_upsampled_duplicates_and_shuffles_sequences(spark):
    chunks = spark.range(9000).selectExpr(
        "id div 3 AS doc_id", "0 AS piece", "IF(id < 4500, 50, 10) AS length"
    )
    packed = collect_dicts(pack_chunks(chunks, 100))
    assert validate_sequence_lengths(packed, 100) == [100] * 2700
    doc_ids_by_sequence = defaultdict(list)
    for chunk in packed:
        doc_ids_by_sequence[chunk["sequence_id"]].append(chunk["doc_id"])
    assert sum(
        len(set(ids)) < len(ids) for ids in doc_ids_by_sequence.values()
    ) < 0.02 * len(doc_ids_by_sequence)
    assert len({frozenset(ids) for ids in doc_ids_by_sequence.values()}) > 0.98 * len(
        doc_ids_by_sequence
    )
    short_per_decile = Counter(
        sequence_id // 270
        for sequence_id, ids in doc_ids_by_sequence.items()
        if len(ids) == 10
    )
    assert all(35 <= short_per_decile[decile] <= 55 for decile in range(10))


def test_query_sequence_count_is_near_optimal(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir).toArrow()
    rows = [(doc["doc_id"], doc["text"]) for doc in read_input(sample_dir, "documents")]
    assert_same_rows(packed.select(CHUNK_COLUMNS), reference_chunks(rows, 2048))
    lengths = validate_sequence_lengths(collect_dicts(packed), 2048)
    assert len(lengths) <= math.ceil(1.005 * sum(lengths) / 2048)


def test_handles_empty_input(spark):
    assert (
        pack_chunks(
            chunk_documents(
                documents(spark, []), get_tokenizer_path(queries.VOCABULARY_FILE), 0
            )
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            make_df(
                spark,
                [(1, 0, 11), (2, 0, None), (3, 0, 5)],
                "doc_id bigint, piece int, length int",
            ),
            10,
        )
