"""Delivery metrics: expected, actual and missing counts, and delivery status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.clients import is_sink, is_source
from flowtally.model import CONSUMER, PRODUCER


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum ``column``, optionally filtered by ``where``. Nulls count as 0, and the sum of no rows is 0."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def delivery_aggs_by_role(column: str) -> list[Column]:
    """Return the ``expected`` (source) and ``actual`` (sink) aggregates for rows with a monitor's ``client_role``."""
    return [
        total(column, is_source()).alias("expected"),
        total(column, is_sink()).alias("actual"),
    ]


def delivery_aggs_by_type() -> list[Column]:
    """Return the ``expected`` (produced) and ``actual`` (consumed) aggregates for monitoring records."""
    return [
        total("msg_count", F.col("client_type") == PRODUCER).alias("expected"),
        total("msg_count", F.col("client_type") == CONSUMER).alias("actual"),
    ]


def delivery_aggs_from_partials() -> list[Column]:
    """Return aggregates that combine partial sums of ``expected`` and ``actual``."""
    return [F.sum("expected").alias("expected"), F.sum("actual").alias("actual")]


def missing() -> Column:
    return F.col("expected") - F.col("actual")


def delivery_status(missing_count: Column) -> Column:
    return (
        F.when(missing_count > 0, "under")
        .when(missing_count < 0, "over")
        .otherwise("complete")
    )


def with_delivery_status(df: DataFrame) -> DataFrame:
    """Add ``missing`` and ``status`` columns derived from ``expected`` and ``actual``."""
    return df.withColumns({"missing": missing(), "status": delivery_status(missing())})
