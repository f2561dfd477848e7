"""Running totals and previous or next values within groups of any size.

A window function processes each group in one task. Here, oversized groups are range-partitioned into slices of
consecutive rows. Each slice is aggregated, the few aggregates are scanned to compute each slice's carry-in value,
and then all slices are scanned in parallel. Without hot keys, this reduces to a plain window function.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from flowtally.plans.reuse import array_literal, materialize
from flowtally.plans.skew import HotKeys, task_rows

SLICE_COLUMN = "_slice"
SORT_KEY_COLUMN = "_place"
CARRY_IN_COLUMN = "_inherited"
MAX_SLICES = 10_000
SAMPLES_PER_SLICE = 30


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's rows strictly before or strictly after the current row; null if there are none.

    ``combine`` must give the same result when applied to its own partial results: ``sum``, ``min`` or ``max``.
    """

    combine: Callable[[str], Column]
    value: Column
    direction: Callable[[str], Column]


def before(combine: Callable[[str], Column], value: Column) -> RunningAggregate:
    return RunningAggregate(combine, value, F.asc)


def aggregate_following(
    combine: Callable[[str], Column], value: Column
) -> RunningAggregate:
    return RunningAggregate(combine, value, F.desc)


class OrderedGroups:
    """``rows`` grouped by ``keys`` and ordered by ``order``, whose columns are non-null integers or timestamps.

    ``rows`` is read more than once, so materialize it first if it is expensive to compute. ``slice_keys`` are the
    columns that identify a range of consecutive rows small enough for one task.
    """

    def __init__(self, rows: DataFrame, keys: list[str], order: list[str]):
        self.keys, self.order = keys, order
        self.slice_keys = [*keys, SLICE_COLUMN]
        self._hot = HotKeys.find(rows, keys)
        self._rows = rows.withColumn(SLICE_COLUMN, F.lit(-1))
        if self._hot:
            self._rows = self._rows.filter(~self._hot.holds_row).unionByName(
                self._slice_hot_groups(rows)
            )

    def scan(self, **aggregates: RunningAggregate) -> DataFrame:
        """Return the rows with one additional column for each of ``aggregates``."""
        return self.rescan(self._rows, **aggregates)

    def rescan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Like :meth:`scan`, but over the output of an earlier scan of these groups."""
        rows = rows.withColumns(
            {
                CARRY_IN_COLUMN: F.lit(False),
                **{name: agg.value for name, agg in aggregates.items()},
            }
        )
        if self._hot:
            summaries = (
                rows.filter(F.col(SLICE_COLUMN) >= 0)
                .groupBy(*self.slice_keys)
                .agg(
                    F.lit(True).alias(CARRY_IN_COLUMN),
                    *(
                        agg.combine(name).alias(name)
                        for name, agg in aggregates.items()
                    ),
                )
            )
            rows = rows.unionByName(
                _apply_running_aggregates(
                    summaries, self.keys, [SLICE_COLUMN], aggregates
                ),
                allowMissingColumns=True,
            )
        return (
            _apply_running_aggregates(rows, self.slice_keys, self.order, aggregates)
            .filter(~F.col(CARRY_IN_COLUMN))
            .drop(CARRY_IN_COLUMN)
        )

    def _slice_hot_groups(self, rows: DataFrame) -> DataFrame:
        """Return the hot groups' rows with their slice. Ties are broken by a row ID, materialized to keep it stable."""
        order_values = [
            (
                F.unix_micros(name)
                if rows.schema[name].dataType == TimestampType()
                else F.col(name).cast("long")
            )
            for name in self.order
        ]
        sort_key = F.array(
            self._hot.key_hash, *order_values, F.monotonically_increasing_id()
        )
        keyed_rows = materialize(
            rows.filter(self._hot.holds_row).withColumn(SORT_KEY_COLUMN, sort_key)
        )
        slice_count = min(
            2 * math.ceil(self._hot.rows / task_rows(rows.sparkSession)), MAX_SLICES
        )
        bounds = _sample_range_bounds(keyed_rows, self._hot.rows, slice_count)
        return keyed_rows.withColumn(
            SLICE_COLUMN, _search_range_bounds(F.col(SORT_KEY_COLUMN), bounds)
        ).drop(SORT_KEY_COLUMN)


def _apply_running_aggregates(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Apply the window aggregates. The carry-in row sorts first in either direction, so the whole slice includes it."""

    def build_window(agg: RunningAggregate):
        window = Window.partitionBy(*keys).orderBy(
            F.desc(CARRY_IN_COLUMN), *map(agg.direction, order)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    return rows.withColumns(
        {
            name: agg.combine(name).over(build_window(agg))
            for name, agg in aggregates.items()
        }
    )


def _sample_range_bounds(
    keyed_rows: DataFrame, row_count: int, slice_count: int
) -> list[list[int]]:
    """Return sort keys that split the rows into roughly equal slices. Sampling affects balance, not correctness."""
    fraction = min(1.0, slice_count * SAMPLES_PER_SLICE / row_count)
    sample = sorted(
        row[SORT_KEY_COLUMN]
        for row in keyed_rows.select(SORT_KEY_COLUMN).sample(fraction, seed=0).collect()
    )
    return sample[:: max(1, len(sample) // slice_count)]


def _search_range_bounds(sort_key: Column, bounds: list[list[int]]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``sort_key``, using binary search."""
    bounds_array = array_literal(bounds, "array<array<bigint>>")
    steps = F.array(
        *(F.lit(2**power) for power in range(len(bounds).bit_length(), -1, -1))
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.try_element_at(bounds_array, index + step) <= sort_key, index + step
        ).otherwise(index),
    )
