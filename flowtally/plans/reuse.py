"""Materialization, caching and expression helpers that avoid recomputation in query plans."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flowtally.session import unless_set
from flowtally.sources.scratch import new_scratch_path
from flowtally.sources.tables import write_table

# A cache that is read only twice isn't worth compressing, and a small one should coalesce its shuffle partitions.
TEMP_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared scratch directory, or to a new ``path`` to retain them, and read them back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    return write_table(rows, path or new_scratch_path(rows.sparkSession, "step"))


def materialize_measured(
    rows: DataFrame, path: str | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the values of ``aggregates``, observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        path,
    )
    return materialized_df, observation.get


def materialize_counted(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, counting only rows that match ``where`` if given."""
    materialized_df, metrics = materialize_measured(
        rows, rows=F.count("*") if where is None else F.count_if(where)
    )
    return materialized_df, metrics["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Suits micro-batches, since it leaves no files behind."""
    with unless_set(rows.sparkSession, TEMP_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but block predicate pushdown so that filters don't re-evaluate an expensive ``expr``.

    The optimizer pushes filters through projections by inlining the expression, but not through a generator.
    """
    return rows.select("*", F.explode(F.array(expr)).alias(name))


def array_literal(values: list, data_type: str) -> Column:
    """Build a single array literal from a possibly nested list. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
