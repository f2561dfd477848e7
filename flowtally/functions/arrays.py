"""Array column helpers that run in linear or near-linear time per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def array_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Stride doubling takes O(n log n) steps, whereas appending takes O(n^2)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        combined = F.transform(
            acc,
            lambda value, index: F.coalesce(
                combine(value, F.get(acc, index - stride)), value
            ),
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    return F.aggregate(
        F.expr(f"array({', '.join(str(2**power) for power in range(31))})"),
        values,
        scan_step,
    )
