import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowtally.llm import queries
from flowtally.llm.vector_search import Page, build_index, to_fixed_point, top_k
from tests.helpers import assert_same_rows
from tests.llm.corpus import assert_matches_sql

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    result = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        neighbours = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        result += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbours, 1)
        ]
    return result


def reference_all_pairs_top_k(rows: list[tuple[int, list[int]]], k: int) -> list[tuple]:
    result = []
    for query_id in dict(rows):
        pairs = [
            (query_vector, *row)
            for row_id, query_vector in rows
            if row_id == query_id
            for row in rows
            if row[0] != query_id
        ]
        neighbours = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for query_vector, vec_id, vector in pairs
        )[:k]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbours, 1)
        ]
    return result


def test_query_matches_sql(spark, large_sample_dir):
    assert_matches_sql(spark, queries.exact_top_k, large_sample_dir)


@pytest.mark.parametrize(
    ("bits", "spread"),
    [(1, 2), (8, 2**29)],
    ids=["many ties", "scores beyond a double"],
)
def test_top_k_matches_brute_force_across_pages_and_blocks(spark, bits, spread):
    matrix = np.random.default_rng(0).integers(-spread, spread, (600, 8))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
    result = top_k(
        build_index(df, bits, page_components=400),
        df.filter("vec_id % 10 = 0"),
        7,
        block_components=200,
    )
    assert_same_rows(result, reference_top_k(vectors, list(range(0, 600, 10)), 7))


def test_score_bounds_prune_most_exact_reads(spark):
    matrix = np.random.default_rng(0).normal(0, 128, (8000, 16)).astype(np.int64)
    index = build_index(
        spark.createDataFrame(enumerate(matrix.tolist()), VECTORS_SCHEMA)
    )
    row = index.pages.limit(1).toArrow()
    page = Page(row, index.bits)
    assert len(list(page.search(np.arange(50), matrix[:50], 3))) == 50
    assert page.reads < 0.1 * 50 * len(row["ids"][0])


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]
    valid_rows = [
        (0, [0.5, -0.0001]),
        (1, []),
        (2, [1.0, 1.0, 1.0]),
        (3, [-1.0]),
        (3, [0.25]),
        (3, [0.25]),
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0])],
        "vec_id bigint, floats array<float>",
    )
    colliding_columns = dict.fromkeys(["page", "score", "rank", "query_id"], F.lit("x"))
    df = df.withColumns(
        {"vector": to_fixed_point(F.col("floats"), 1024), **colliding_columns}
    )
    expected = reference_all_pairs_top_k(
        [(0, [512, -1]), (1, []), (2, [1024] * 3), (3, [-1024]), (3, [256])], 10
    )
    assert_same_rows(top_k(build_index(df), df), expected)


def test_large_magnitude_vectors_are_scored_exactly(spark):
    large_vectors = [
        [2**40, 2**40, 1],
        [2**40, -(2**40), 3],
        [-(2**40), -(2**40), 0],
        [0, 0, 0, 2**63 - 1],
    ]
    vectors = list(
        enumerate([*large_vectors, *([i, 1, -i, 1] for i in range(-20, 20))])
    )
    df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    for page_components in (5, 1000):
        result = top_k(build_index(df, page_components=page_components), df, 42)
        assert sorted(map(tuple, result.collect())) == reference_all_pairs_top_k(
            vectors, 42
        )


@pytest.mark.parametrize(
    "other",
    [1e7, -1e7, 1e30],
    ids=["score too high", "score too low", "component too large"],
)
def test_raises_on_int64_overflow(spark, other):
    df = spark.createDataFrame(
        [(0, [1e7]), (1, [other])], "vec_id bigint, floats array<float>"
    )
    df = df.withColumn("vector", to_fixed_point(F.col("floats"), 1024))
    with pytest.raises(PySparkException, match="does not fit a long"):
        top_k(build_index(df), df).collect()


@pytest.mark.parametrize(
    "rows", [[], [(0, [1, 2])]], ids=["no vectors", "only the query"]
)
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert top_k(build_index(vectors), vectors).collect() == []
