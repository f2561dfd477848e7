"""Cluster clients by their hour-of-day message distribution.

Implements k-means with one aggregation per iteration. MLlib's version is not used because its clusters depend on
the input partitioning and can be empty, whereas alert rules refer to these clusters by index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.arrays import array_sum, let
from flowtally.functions.delivery import total
from flowtally.functions.times import HOUR, window_number
from flowtally.operators.discovery import compute_client_totals
from flowtally.plans.reuse import array_literal, materialize_counted
from flowtally.schemas import CLIENT_COLUMNS

HOURS_OF_DAY = range(24)
KMEANS_INIT_ATTEMPTS = 12
# K-means has converged once at most this fraction of clients is closer to another cluster's centroid.
CONVERGENCE_THRESHOLD = 0.01
# Round centroids to this many decimals so that Spark's summation order can't affect tie-breaking.
CENTROID_DECIMALS = 13


def build_daily_profiles(log: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute ``profile``, the message share per UTC hour of day, for clients active in at least ``min_hours`` hours."""
    hourly_totals = compute_client_totals(
        log.filter(F.col("msg_count") > 0), hour=window_number("ts", HOUR)
    )
    hour_of_day = F.pmod("hour", F.lit(len(HOURS_OF_DAY)))
    clients = hourly_totals.groupBy(*CLIENT_COLUMNS).agg(
        F.count("*").alias("busy_hours"),
        F.sum("messages").alias("total"),
        F.array(
            *(total("messages", hour_of_day == hour) for hour in HOURS_OF_DAY)
        ).alias("by_hour"),
    )
    profile = F.transform("by_hour", lambda messages: messages / F.col("total"))
    peak_hour = (F.array_position("by_hour", F.array_max("by_hour")) - 1).cast("int")
    return clients.filter(F.col("busy_hours") >= min_hours).select(
        *CLIENT_COLUMNS, peak_hour.alias("peak_hour"), profile.alias("profile")
    )


def cluster_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Replace ``profile`` with its cluster index, ``rhythm``, and its squared ``distance`` to that cluster's centroid.

    Results are deterministic, with no empty clusters. There are fewer than ``k`` only if too few profiles are distinct.
    """
    profiles, client_count = materialize_counted(profiles)
    prev_centroids = centroids = _init_centroids(profiles, k) if client_count else []
    is_mean_of_previous, seen_states = False, []
    # A state can only repeat when profiles differ by less than the centroid precision.
    while (
        client_count
        and (prev_centroids, centroids, is_mean_of_previous) not in seen_states
    ):
        seen_states.append((prev_centroids, centroids, is_mean_of_previous))
        new_centroids, reassigned_count = _update_centroids(
            profiles, centroids, prev_centroids
        )
        if (
            is_mean_of_previous
            and reassigned_count <= CONVERGENCE_THRESHOLD * client_count
        ):
            break
        is_mean_of_previous = len(new_centroids) == len(centroids)
        while len(new_centroids) < len(centroids):
            new_centroids.append(_find_farthest_profile(profiles, new_centroids))
        prev_centroids = centroids
        centroids = new_centroids
    assigned = profiles.withColumn("rhythm", _nearest_centroid_index(prev_centroids))
    return assigned.withColumn(
        "distance", F.get(_squared_distances(centroids), "rhythm")
    ).drop("profile")


def _init_centroids(profiles: DataFrame, k: int) -> list[list[float]]:
    """Return the best of several k-means++ initializations, run together with one pass over all profiles per centroid.

    Uses weighted sampling: each profile gets a hash-based exponential variate, divided by its squared distance to the
    nearest centroid so far, and the smallest is selected. The sample depends only on the data, not its partitioning.
    """

    def compute_min_distances(centroid_sets: list) -> DataFrame:
        exploded_sets = F.posexplode(
            array_literal(centroid_sets, "array<array<array<double>>>")
        ).alias("attempt", "centres")
        min_distance = F.coalesce(
            F.array_min(_squared_distances(F.col("centres"))), F.lit(1.0)
        )
        return profiles.select("profile", exploded_sets).select(
            "attempt", "profile", min_distance.alias("gap")
        )

    centroid_sets = [[] for _ in range(KMEANS_INIT_ATTEMPTS)]
    for i in range(k):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(i), "attempt", "profile"), 12) + 0.5
        ) / 2**52
        sampled_profile = F.min_by(
            "profile", F.try_divide(-F.log(uniform), "gap")
        ).alias("profile")
        for attempt, profile in (
            compute_min_distances(centroid_sets)
            .groupBy("attempt")
            .agg(sampled_profile)
            .dropna()
            .collect()
        ):
            centroid_sets[attempt].append(profile)
    costs = (
        compute_min_distances(centroid_sets)
        .groupBy("attempt")
        .agg(F.sum(F.col("gap").cast("decimal(28,18)")).alias("cost"))
    )
    return centroid_sets[costs.orderBy("cost", "attempt").first().attempt]


def _update_centroids(
    profiles: DataFrame, centroids: list, prev_centroids: list
) -> tuple[list[list[float]], int]:
    """Return updated centroids for non-empty clusters and the number of clients reassigned since ``prev_centroids``."""
    assigned = profiles.select(
        "profile",
        _nearest_centroid_index(centroids).alias("rhythm"),
        _nearest_centroid_index(prev_centroids).alias("before"),
    )
    cluster_stats = assigned.groupBy("rhythm").agg(
        F.array(*(F.expr(f"avg(profile[{hour}])") for hour in HOURS_OF_DAY)).alias(
            "mean"
        ),
        F.count_if(F.col("rhythm") != F.col("before")).alias("moved"),
    )
    rows = sorted(cluster_stats.collect())
    return [
        [round(share, CENTROID_DECIMALS) for share in row.mean] for row in rows
    ], sum(row.moved for row in rows)


def _find_farthest_profile(profiles: DataFrame, centroids: list) -> list[float]:
    return (
        profiles.orderBy(F.desc(F.array_min(_squared_distances(centroids))), "profile")
        .first()
        .profile
    )


def _nearest_centroid_index(centroids: list) -> Column:
    return let(
        _squared_distances(centroids),
        lambda distances: F.array_position(distances, F.array_min(distances)) - 1,
    ).cast("int")


def _squared_distances(centroids: list | Column) -> Column:
    """Return the squared Euclidean distance from ``profile`` to each centroid."""
    return F.transform(
        (
            array_literal(centroids, "array<array<double>>")
            if isinstance(centroids, list)
            else centroids
        ),
        lambda centroid: array_sum(
            F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)), "double"
        ),
    )
