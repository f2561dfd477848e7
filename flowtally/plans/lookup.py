"""Joins between potentially skewed row-level data and a lookup table of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.plans.reuse import materialize_measured
from flowtally.plans.skew import KEY_HASH_COLUMN, HotKeys, require_same_key_types
from flowtally.schemas import quote_identifier

BROADCAST_BYTES_SETTING = "spark.flowtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Per-row memory overhead in a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 48
SALT_COLUMN = "_salt"


class LookupTable:
    """A reusable lookup table whose size is measured once, as it is materialized at ``path`` or in scratch space.

    If it fits within ``spark.flowtally.broadcastBytes``, it is broadcast and the large side is not shuffled.
    Otherwise both sides are shuffled and the large side's hot keys are salted. If the key hashes fit within
    the limit, they are broadcast to filter out unmatched rows before the shuffle in inner and semi joins.
    """

    def __init__(self, table: DataFrame, keys: list[str], path: str | None = None):
        row_bytes = (
            F.octet_length(F.to_json(F.struct(*table.columns))) + ROW_OVERHEAD_BYTES
        )
        self.table, metrics = materialize_measured(table, path, size=F.sum(row_bytes))
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self.keys = keys
        self.is_small = (metrics["size"] or 0) <= broadcast_limit
        self._hashes = self.table.select(
            F.xxhash64(*keys).alias(KEY_HASH_COLUMN)
        ).distinct()
        self._has_few_keys = (
            not self.is_small
            and broadcast_limit > 0
            and self._hashes.count() * ROW_OVERHEAD_BYTES <= broadcast_limit
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` with the lookup table. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        if self._has_few_keys and how in ("inner", "left_semi"):
            require_same_key_types(df, self.table, self.keys)
            df = df.join(
                F.broadcast(self._hashes),
                F.xxhash64(*self.keys) == F.col(KEY_HASH_COLUMN),
                "left_semi",
            )
        return salted_join(
            df, self.table, HotKeys.find(df, self.keys, partners=self.table), how
        )


def salted_join(
    df: DataFrame, table: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the ``hot_keys`` of ``df`` across tasks and replicates their ``table`` rows.

    The salt is derived from a row's values and its input partition ID. This distributes even identical rows,
    and unlike a random salt it is deterministic across task retries.
    """
    require_same_key_types(df, table, hot_keys.keys)
    if not hot_keys:
        return df.join(table.hint("merge"), hot_keys.keys, how)
    hashable_columns = [
        quote_identifier(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_hash = F.when(
        hot_keys.holds_row,
        F.hash(*hashable_columns).cast("long") + F.spark_partition_id(),
    ).otherwise(0)
    salted = df.withColumn(SALT_COLUMN, F.pmod(salt_hash, hot_keys.pieces).cast("int"))
    replicated = table.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), hot_keys.pieces - 1))
    )
    return salted.join(
        replicated.hint("merge"), [*hot_keys.keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)
