"""Validate model results against brute-force computations and held-out data."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowtally.operators import baselines, definitions, rhythms
from flowtally.plans import reuse
from flowtally.queries import learning
from flowtally.queries.presets import TRAINING_CUTOFF
from flowtally.schemas import LOG_SCHEMA, MAPPINGS_SCHEMA, SELECTIONS_SCHEMA
from flowtally.sources.inputs import Inputs
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    make_log_row,
    get_query_plan,
    run_sql,
    collect_sorted_tuples,
)


def count_messages_by_period(period: str, data_dir: str) -> dict[tuple, dict]:
    """Return each client's message counts, grouped by the SQL expression ``period``."""
    totals = defaultdict(dict)
    statement = f"""
        SELECT cluster_id, client_type, topic, {period}, sum(msg_count)::BIGINT
        FROM monitoring_log WHERE msg_count > 0 GROUP BY ALL
    """
    for *client, period_value, message_count in collect_sorted_tuples(
        run_sql(statement, data_dir)
    ):
        totals[tuple(client)][period_value] = message_count
    return totals


def build_hourly_matrix(data_dir: str) -> tuple[list[tuple], np.ndarray]:
    """Return the sorted clients with at least 24 active hours and a matrix of their hourly message counts."""
    series = count_messages_by_period(
        "date_diff('hour', TIMESTAMPTZ '2025-03-03 00:00:00+00', ts)", data_dir
    )
    clients = sorted(client for client, hours in series.items() if len(hours) >= 24)
    return clients, np.array(
        [
            [series[client].get(hour, 0) for hour in range(14 * 24)]
            for client in clients
        ],
        float,
    )


def pairwise_cosine_similarity(matrix: np.ndarray) -> np.ndarray:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.triu(normalized @ normalized.T, 1)


def test_profile_clusters_are_compact_converged_and_deterministic(
    spark, large_sample_dir
):
    clients, matrix = build_hourly_matrix(large_sample_dir)
    by_hour = matrix.reshape(len(clients), -1, 24).sum(axis=1)
    profiles = by_hour / by_hour.sum(axis=1, keepdims=True)
    rows = collect_sorted_tuples(
        learning.client_rhythm_clusters(spark, large_sample_dir)
    )
    assert [row[:3] for row in rows] == clients

    peak_hours, labels, distances = (
        np.array([row[column] for row in rows]) for column in (3, 4, 5)
    )
    assert set(labels) == set(range(5))
    centroids = [profiles[labels == label].mean(axis=0) for label in range(5)]
    centroid_distances = np.array(
        [np.square(profiles - centroid).sum(axis=1) for centroid in centroids]
    )
    assert np.array_equal(peak_hours, by_hour.argmax(axis=1))
    assert np.allclose(distances, labels.choose(centroid_distances), rtol=0, atol=1e-12)
    assert np.mean(centroid_distances.argmin(axis=0) == labels) >= 0.99
    assert distances.sum() <= 0.3 * np.square(profiles - profiles.mean(axis=0)).sum()

    shuffled = rhythms.build_daily_profiles(
        Inputs(spark, large_sample_dir).log
    ).repartition(5)
    reclustered = rhythms.cluster_profiles(shuffled)
    assert "Python" not in get_query_plan(reclustered)
    assert_same_rows(reclustered, rows)


def test_single_outlier_can_seed_a_cluster(spark):
    rows = [
        make_log_row(0, f"c:PRODUCER:{number}", at(0), 10**6 + number)
        for number in range(3000)
    ]
    rows += [
        make_log_row(0, f"c:PRODUCER:{number}", at(hours=1), 10**6)
        for number in range(3000)
    ]
    rows += [
        make_log_row(0, f"c:PRODUCER:odd{hour}", at(hours=hour))
        for hour in (5, 10, 15, 20)
    ]
    clusters = rhythms.cluster_profiles(
        rhythms.build_daily_profiles(make_df(spark, rows, LOG_SCHEMA), min_hours=1)
    )
    assert sorted(size for _, size in clusters.groupBy("rhythm").count().collect()) == [
        1,
        1,
        1,
        1,
        3000,
    ]


@pytest.mark.parametrize("distinct_profiles", [1, 3, 5, 6])
def test_cluster_count_equals_distinct_profiles_capped_at_five(
    spark, distinct_profiles
):
    hours = [0] * 30 + list(range(distinct_profiles))
    rows = [
        make_log_row(number, f"c:PRODUCER:{number}", at(hours=hour))
        for number, hour in enumerate(hours)
    ]
    clusters = rhythms.cluster_profiles(
        rhythms.build_daily_profiles(make_df(spark, rows, LOG_SCHEMA), min_hours=1)
    )
    assert {row.rhythm for row in clusters.collect()} == set(
        range(min(distinct_profiles, 5))
    )


def test_clustering_terminates_for_nearly_identical_profiles(spark):
    rows = [
        make_log_row(
            2 * number + hour,
            f"c:PRODUCER:{number}",
            at(hours=hour),
            10**14 + number * hour,
        )
        for number in range(3)
        for hour in range(2)
    ]
    clusters = rhythms.cluster_profiles(
        rhythms.build_daily_profiles(make_df(spark, rows, LOG_SCHEMA), min_hours=1)
    )
    assert [row.distance < 1e-20 for row in clusters.collect()] == [True] * 3


def test_forecast_outperforms_naive_last_day_baseline(spark, sample_dir):
    daily_counts = count_messages_by_period("ts::DATE", sample_dir)
    eligible_clients = [
        client
        for client, days in daily_counts.items()
        if sum(day < TRAINING_CUTOFF for day in days) >= 7
    ]
    days = [date(2025, 3, day) for day in (14, 15, 16)]
    rows = collect_sorted_tuples(learning.traffic_forecast(spark, sample_dir))
    assert_same_rows(
        [row[:5] for row in rows],
        [
            (*client, day, daily_counts[client].get(day, 0))
            for client in eligible_clients
            for day in days
        ],
    )

    actual = np.log1p([row[4] for row in rows])
    forecast = np.log1p([row[5] for row in rows])
    naive_forecast = np.log1p(
        [daily_counts[row[:3]].get(date(2025, 3, 13), 0) for row in rows]
    )
    assert np.all(np.isfinite(forecast) & (forecast >= 0))
    assert np.median(abs(forecast - actual)) <= 0.5 * np.median(
        abs(naive_forecast - actual)
    )


def test_forecast_has_no_future_data_leakage(spark, sample_dir):
    log = Inputs(spark, sample_dir).log
    train_only_forecast = baselines.forecast(
        log.filter(F.col("ts") < at(days=1)), TRAINING_CUTOFF
    )
    assert_same_rows(
        baselines.forecast(log, TRAINING_CUTOFF).drop("messages"),
        train_only_forecast.drop("messages"),
    )


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the query plans of intermediate tables written during a test."""
    plans, write_table = [], reuse.write_table

    def capture_plan_and_write(df, path):
        plans.append(get_query_plan(df))
        return write_table(df, path)

    monkeypatch.setattr(reuse, "write_table", capture_plan_and_write)
    return plans
