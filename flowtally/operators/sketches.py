"""Estimate metrics with small mergeable sketches where exact values would require shuffling the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.times import utc_day

# 2**14 registers take 8 KB and give a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
DELAY_QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}


def build_daily_sender_sketches(log: DataFrame) -> DataFrame:
    """Count records and build HyperLogLog sketches of clients and sessions per cluster and UTC day."""
    # Hash values first because the sketch ignores empty strings.
    session_hash = F.when(F.col("session_id").isNotNull(), F.xxhash64("session_id"))
    return log.groupBy("cluster_id", utc_day("ts").alias("day")).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(F.xxhash64("client_type", "topic"), SKETCH_PRECISION).alias(
            "clients"
        ),
        F.hll_sketch_agg(session_hash, SKETCH_PRECISION).alias("sessions"),
    )


def estimate_active_senders(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct clients and sessions per cluster and ``period``, which can be any expression over ``day``."""
    return sketches.groupBy("cluster_id", period).agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_sessions"),
    )


def estimate_delay_quantiles(log: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of arrival delay, in seconds, per cluster and client type."""
    delay_seconds = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / 1e6
    delay_stats = log.groupBy("cluster_id", "client_type").agg(
        F.count("*").alias("records"),
        F.percentile_approx(
            delay_seconds, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max(delay_seconds).alias("max_delay_s"),
    )
    quantiles = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    )
    return delay_stats.select(
        "cluster_id", "client_type", "records", *quantiles, "max_delay_s"
    )
