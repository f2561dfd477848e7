"""Mix sources to target weights using Poisson sampling with replacement.

Each source's sampling rate is its target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that mean, which handles both downsampling and upsampling without ranking within a source.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.llm.columns import restore_columns, stash_columns
from flowtally.plans.lookup import LookupTable
from flowtally.plans.reuse import materialize_measured
from flowtally.plans.skew import get_shuffle_partitions

# Maximum consecutive copies of one document that a task generates. Larger counts are split across tasks.
COPIES_PER_BUNDLE = 64


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Map each source to its given weight. The key ``None`` matches a null source, and unlisted sources get 0."""
    weight_expr = F.when(F.isnull("source"), float(weights.get(None, 0)))
    for source, weight in weights.items():
        weight_expr = weight_expr.when(F.col("source") == source, float(weight))
    return weight_expr.otherwise(0.0)


def tempered_weights(exponent: float = 0.5) -> Column:
    """Weight each source by its size raised to ``exponent``: 1 keeps the current mix, and 0 weights all equally."""
    return F.pow("size", exponent)


def mix_sources(
    docs: DataFrame,
    weights: Column,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` into random order, adding the zero-based index ``copy`` and ``shuffle_key``.

    ``weights`` is an expression over a source's name ``source`` and total ``size``, such as :func:`fixed_weights`.
    Size is the document count unless ``size`` gives a per-document size, such as a token count. In expectation, the
    result is ``epochs`` times as large as ``docs``, and each source's share equals its weight normalized over the
    sources present. The output is globally sorted by ``shuffle_key``. Counts and order depend only on ``seed`` and
    each row's id and text, never on partitioning or retries.

    Null is treated as a separate source. Null or negative weights and sizes count as 0, and sources with zero weight
    or size are excluded. Null ids and texts are hashed like any other value, and duplicate rows get the same count.
    """
    doc_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    source_sizes = (
        docs.groupBy("source")
        .agg(F.sum(doc_size).alias("size"))
        .filter(F.col("size") > 0)
    )
    sources, metrics = materialize_measured(
        source_sizes.withColumn(
            "weight", F.greatest(weights.cast("double"), F.lit(0.0))
        ),
        size=F.sum("size"),
        weight=F.sum("weight"),
        boost=F.max(F.col("weight") / F.col("size")),
    )
    scale = epochs * metrics["size"] / metrics["weight"] if metrics["weight"] else 0.0
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rates = sources.select(
        source_key.alias("source"),
        (scale * F.col("weight") / F.col("size")).alias("rate"),
    )

    df = stash_columns(
        docs, source=source_key, draw=F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    df = LookupTable(rates.filter(F.col("rate") > 0), ["source"]).join(df)
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
    df = df.withColumn("copies", poisson_quantile(uniform, F.col("rate")))
    bundles = df.withColumn(
        "first",
        F.explode(_exclusive_range(F.lit(0), F.col("copies"), COPIES_PER_BUNDLE)),
    )
    if scale * (metrics["boost"] or 0) > COPIES_PER_BUNDLE:
        bundles = bundles.repartition(
            get_shuffle_partitions(docs.sparkSession), "draw", "first"
        )
    end = F.least(F.col("first") + COPIES_PER_BUNDLE, F.col("copies"))
    copies = bundles.withColumn(
        "copy", F.explode(_exclusive_range(F.col("first"), end))
    )
    return _sort_by_shuffle_key(
        restore_columns(
            copies, copy=F.col("copy"), shuffle_key=F.xxhash64("draw", "copy")
        )
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``. ``mean`` must be positive.

    Terms are computed in log space, since the first ones underflow for means above 745. Less than 1e-20 of the
    probability mass lies beyond the largest count evaluated.
    """

    def make_state(log_term: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), cdf.alias("below"), count.alias("count")
        )

    def accumulate(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_term"])
        quantile = F.when(cdf < probability, count).otherwise(acc["count"])
        return make_state(acc["log_term"] + F.log(mean / count), cdf, quantile)

    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 15))
    return F.aggregate(
        counts, make_state(-mean, F.lit(0.0), F.lit(0).cast("long")), accumulate
    )["count"]


def _exclusive_range(start: Column, end: Column, step: int = 1) -> Column:
    return F.when(start < end, F.sequence(start, end - 1, F.lit(step)))


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``. The key is uniform, so partition bounds are known without a sampling pass."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = F.shiftright(
        (F.shiftright("shuffle_key", 32) + 2**31) * num_partitions, 32
    ).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
