"""Helpers for handling skewed keys and inputs with too few partitions."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowtally.plans.reuse import array_literal

TASK_ROWS_SETTING = "spark.flowtally.taskRows"
DEFAULT_TASK_ROWS = 100_000
# A key ranked below this limit by row count has under 0.1% of the rows, and is not split.
MAX_HOT_KEYS = 1000
# Splits are hash-partitioned across tasks, so several per task are needed to balance the load.
SPLITS_PER_TASK = 8
KEY_HASH_COLUMN = "_key_hash"


def task_rows(spark: SparkSession) -> int:
    """Return the row count threshold at or below which a key is never split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that would cause straggler tasks, tracked by hash. A collision only splits a small key as well.

    A key is hot if its row count exceeds both :func:`task_rows` and half the average rows per shuffle partition.
    """

    keys: list[str]
    rows_by_hash: dict[int, int]
    even_share: float

    @classmethod
    def find(
        cls, df: DataFrame, keys: list[str], partners: DataFrame | None = None
    ) -> Self:
        """Detect hot keys in ``df``. For a join, pass the other side as ``partners`` to weight rows by fan-out."""
        spark = df.sparkSession
        key_hash = F.xxhash64(*keys).alias(KEY_HASH_COLUMN)
        observation = Observation()
        key_counts = df.groupBy(key_hash).agg(F.count("*").alias("rows"))
        if partners is not None:
            key_counts = key_counts.join(
                partners.groupBy(key_hash).count(), KEY_HASH_COLUMN, "left"
            )
            key_counts = key_counts.select(
                KEY_HASH_COLUMN,
                (F.col("rows") * F.coalesce("count", F.lit(1))).alias("rows"),
            )
        candidates = key_counts.observe(
            observation, F.sum("rows").alias("rows")
        ).filter(F.col("rows") > task_rows(spark))
        top_keys = candidates.orderBy(F.desc("rows")).take(MAX_HOT_KEYS)
        avg_partition_rows = (
            observation.get["rows"] / get_shuffle_partitions(spark) if top_keys else 0
        )
        return cls(
            keys,
            {key: count for key, count in top_keys if count > avg_partition_rows / 2},
            avg_partition_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    @property
    def key_hash(self) -> Column:
        return F.xxhash64(*self.keys)

    @property
    def rows(self) -> int:
        return sum(self.rows_by_hash.values())

    @property
    def holds_row(self) -> Column:
        return self.key_hash.isin(*self.rows_by_hash)

    @property
    def pieces(self) -> Column:
        """The number of splits for a row's key: proportional to its row count if it is hot, otherwise 1."""
        split_counts = [
            math.ceil(SPLITS_PER_TASK * count / self.even_share)
            for count in self.rows_by_hash.values()
        ]
        index = F.array_position(
            array_literal(list(self.rows_by_hash), "array<bigint>"), self.key_hash
        )
        return F.when(
            self.holds_row,
            F.element_at(array_literal(split_counts, "array<int>"), index.cast("int")),
        ).otherwise(1)


def splittable_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream reuses its
    partitioning. That excludes, for example, joining rows to their own aggregates. Adding the key hash as an extra
    join key prevents the join from sharing its partitioning with any upstream or downstream operator.
    """
    require_same_key_types(left, right, keys)
    left, right = (
        side.withColumn(KEY_HASH_COLUMN, F.xxhash64(*keys)) for side in (left, right)
    )
    return left.join(right, [KEY_HASH_COLUMN, *keys], how).drop(KEY_HASH_COLUMN)


def shuffled_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`splittable_join` as a sort-merge join, for two tables that both grow with the input.

    Spark chooses broadcast joins by compressed size, and would otherwise send millions of narrow rows via the driver.
    """
    return splittable_join(left, right.hint("merge"), keys, how)


def require_same_key_types(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    """Raise ``TypeError`` if join key types differ, since equal values would hash differently and fail to match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"join key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few files across all cores before expensive per-row work. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
