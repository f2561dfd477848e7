"""Exact top-k search by inner product over vector-approximation files (Weber, Schek and Blott, 1998).

Vectors are hash-partitioned into pages of bounded size. Each page quantizes every dimension into roughly
equal-frequency cells and stores the cell indices with the vectors. A search scans only the cells to get lower and
upper score bounds, then reads exact vectors by descending upper bound until no remaining vector can enter the top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.plans.reuse import materialize_measured

PAGE_SCHEMA = "page int, ids array<bigint>, marks array<bigint>, cells binary, vectors array<bigint>"
HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# The range of a long is [-LONG_LIMIT, LONG_LIMIT).
LONG_LIMIT = 2.0**63
SCORE_OVERFLOW_MESSAGE = "the score of query %s and vector %s does not fit a long"
# Number of score bounds a task holds in memory at once.
SCAN_BOUNDS = 2**20
# The ids and scores of a query's top-k vectors.
TopKResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index. ``pages`` has one row per page (ids below ``page_count``), with ``2 ** bits`` cells per dimension."""

    pages: DataFrame
    page_count: int
    bits: int


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``. Return null if the vector contains a null, NaN or infinity.

    A component that overflows a long raises an error, whereas ``floor`` alone would silently clip it.
    """

    def scale_component(x: Column) -> Column:
        in_range = (scale * x >= -LONG_LIMIT) & (scale * x < LONG_LIMIT)
        error = F.raise_error(
            F.format_string(f"the component %s times {scale} does not fit a long", x)
        )
        return F.when(in_range, F.floor(scale * x)).otherwise(error)

    doubles = vector.cast("array<double>")
    return F.when(
        F.forall(doubles, lambda x: F.abs(x) < math.inf),
        F.transform(doubles, scale_component),
    )


def build_index(
    vectors: DataFrame, bits: int = 6, page_components: int = 2**20
) -> ApproximationFile:
    """Build an index over ``vec_id`` and integer ``vector``, with about ``page_components`` components per page.

    Rows with a null id, vector or component are dropped. Rows are deduplicated, but distinct vectors that
    share an id remain separate candidates. Vectors of different lengths are treated as zero-padded.
    """
    if not 1 <= bits <= 8:
        raise ValueError("a cell number takes 1 to 8 bits")
    valid_vectors, component_count = _filter_valid_vectors(vectors)
    page_count = max(
        math.ceil(component_count / page_components),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )

    def build_page(page_rows: pa.Table) -> pa.Table:
        matrix = _to_matrix(page_rows["vector"])
        cell_edges = np.sort(matrix, axis=0)[
            np.linspace(0, len(matrix) - 1, 2**bits + 1).astype(int)
        ]
        cells = [
            np.searchsorted(inner_edges, values, "right")
            for inner_edges, values in zip(cell_edges[1:-1].T, matrix.T)
        ]
        page_fields = {
            "ids": page_rows["vec_id"].to_numpy(),
            "marks": cell_edges.ravel(),
            "cells": np.column_stack(cells).astype(np.uint8).tobytes(),
            "vectors": matrix.ravel(),
        }
        return pa.table(
            {
                "page": page_rows["page"][:1],
                **{name: [value] for name, value in page_fields.items()},
            }
        )

    pages = valid_vectors.withColumn(
        "page", F.pmod(F.hash("vec_id"), page_count)
    ).groupBy("page")
    return ApproximationFile(
        pages.applyInArrow(build_page, PAGE_SCHEMA), page_count, bits
    )


def top_k(
    index: ApproximationFile,
    queries: DataFrame,
    k: int = 10,
    block_components: int = 2**20,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` follows the same schema and rules as the indexed rows and can be any size: it is cogrouped with the
    pages in blocks of about ``block_components`` components. Ties are broken by ascending ``vec_id``, and a query
    never matches its own id. A query with fewer than ``k`` candidates returns them all, or no rows if it has none.
    Vectors with the same query id share one ranking. Scores are exact; a result that overflows a long raises an error.
    """
    queries, component_count = _filter_valid_vectors(queries)
    block_count = max(math.ceil(component_count / block_components), 1)
    pages = index.pages.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    blocks = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(index.page_count - 1))).alias(
            "query_page"
        ),
        F.pmod(F.hash("vec_id"), block_count).alias("query_block"),
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
    )
    bits = index.bits
    tiles = pages.groupBy("page", "block").cogroup(
        blocks.groupBy("query_page", "query_block")
    )
    hits = tiles.applyInArrow(
        lambda page, block: _search_tile(page, block, bits, k), HIT_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_hits = hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    error = F.raise_error(F.format_string(SCORE_OVERFLOW_MESSAGE, "query_id", "vec_id"))
    return top_hits.withColumn(
        "score",
        F.when(F.isnull("score") & (F.col("rank") <= k), error).otherwise(
            F.col("score")
        ),
    )


class Page:
    """An index page loaded in a task. ``reads`` counts the exact vectors read across searches."""

    def __init__(self, row: pa.Table, bits: int):
        self._ids = row["ids"][0].values.to_numpy()
        self._exact = row["vectors"][0].values.to_numpy().reshape(len(self._ids), -1)
        self.width, self.reads = self._exact.shape[1], 0
        cell_edges = (
            row["marks"][0]
            .values.to_numpy()
            .reshape(2**bits + 1, self.width)
            .astype(float)
        )
        cells = (
            np.frombuffer(row["cells"][0].as_buffer(), np.uint8)
            .reshape(self._exact.shape)
            .astype(np.intp)
        )
        low, high = (
            np.take_along_axis(cell_edges, edge_indices, axis=0)
            for edge_indices in (cells, cells + 1)
        )
        # Pad the radius for floating-point rounding error in the sums, so the bounds always hold.
        self._centre = (low + high) / 2
        self._radius = (high - low) / 2 + 1e-9 * (np.abs(low) + np.abs(high))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[TopKResult]:
        """Yield the ids and scores of each query's top ``k`` vectors in this page."""
        batch_size = max(1, SCAN_BOUNDS // len(self._ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            estimates = batch @ self._centre.T
            errors = np.abs(batch.astype(float)) @ self._radius.T
            for query_id, query, estimate, error in zip(
                query_ids[start:], batch, estimates, errors
            ):
                candidates = np.flatnonzero(self._ids != query_id)
                yield self._refine(
                    query,
                    candidates,
                    (estimate - error)[candidates],
                    (estimate + error)[candidates],
                    k,
                )

    def _refine(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> TopKResult:
        """Score exact vectors by descending upper bound, doubling the number read until the top k is final."""
        candidates = (
            np.flatnonzero(upper >= np.partition(lower, -k)[-k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        candidates = candidates[np.argsort(-upper[candidates])]
        if (
            len(candidates)
            and max(upper[candidates[0]], -lower[candidates].min()) >= LONG_LIMIT
        ):
            # Fall back to Python integers, which are slower but can't overflow.
            query = query.astype(object)
        ids = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        read_count = 0
        while read_count < len(candidates) and (
            len(ids) < k or upper[candidates[read_count]] >= scores[-1]
        ):
            batch_rows = rows[candidates[read_count : max(k, 2 * read_count)]]
            ids = np.append(ids, self._ids[batch_rows])
            scores = np.append(scores, self._exact[batch_rows] @ query)
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            read_count = read_count + len(batch_rows)
        self.reads += read_count
        return ids, scores


def _search_tile(row: pa.Table, block: pa.Table, bits: int, k: int) -> pa.Table:
    if not row.num_rows or not block.num_rows:
        return pa.schema(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())
        ).empty_table()
    page = Page(row, bits)
    query_ids = block["query_id"].to_numpy()
    ids, scores = zip(
        *page.search(
            query_ids, _to_matrix(block["query"], page.width)[:, : page.width], k
        )
    )
    hit_query_ids = np.repeat(query_ids, [len(hit_ids) for hit_ids in ids])
    ids, scores = np.concatenate(ids), np.concatenate(scores)
    if scores.dtype == object:
        if scores[max_index := scores.argmax()] >= LONG_LIMIT:
            raise OverflowError(
                SCORE_OVERFLOW_MESSAGE % (hit_query_ids[max_index], ids[max_index])
            )
        # Null out scores below the long range so they rank last; hits from other pages may still displace them.
        scores = pa.array(
            [score if score >= -LONG_LIMIT else None for score in scores], pa.int64()
        )
    return pa.table({"query_id": hit_query_ids, "vec_id": ids, "score": scores})


def _filter_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct valid rows and their total component count, counting each id as one component."""
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    rows = rows.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    materialized, metrics = materialize_measured(
        rows.distinct(), components=F.sum(F.size("vector") + 1)
    )
    return materialized, metrics["components"] or 0


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), max(sizes.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
