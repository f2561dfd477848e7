"""Check approximate queries against exact results to verify their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from flowtally.jobs.checks import find_lost_messages, store_replica_summary
from flowtally.queries.audits import approx_lost_messages, approx_report_delay
from flowtally.queries.discovery import approx_active_senders
from flowtally.sources.inputs import Inputs
from tests.helpers import run_sql, collect_sorted_tuples

EXACT_SENDERS_SQL = """
    SELECT cluster_id, ts::DATE AS day, count(*), count(DISTINCT (client_type, topic)), count(DISTINCT session_id)
    FROM monitoring_log GROUP BY GROUPING SETS ((cluster_id, day), (cluster_id))
"""
SORTED_DELAYS_SQL = """
    SELECT cluster_id, client_type, list_sort(list((epoch_us(arrived_at) - epoch_us(ts)) / 1e6))
    FROM monitoring_log GROUP BY ALL
"""
LOST_POSITIONS_SQL = """
    SELECT DISTINCT topic, partition_no, log_offset, ts, msg_key FROM topic_messages o
    WHERE topic || '.replica' IN (SELECT topic FROM replica_messages) AND NOT EXISTS (
        SELECT 1 FROM replica_messages r
        WHERE r.topic = o.topic || '.replica' AND r.partition_no = o.partition_no AND r.ts = o.ts
          AND r.msg_key IS NOT DISTINCT FROM o.msg_key AND r.payload IS NOT DISTINCT FROM o.payload)
"""


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_clients_and_sessions_are_within_five_percent(spark, data_dir):
    pairs = zip(
        collect_sorted_tuples(approx_active_senders(spark, data_dir)),
        collect_sorted_tuples(run_sql(EXACT_SENDERS_SQL, data_dir)),
        strict=True,
    )
    for approx_row, exact_row in pairs:
        assert approx_row[:3] == exact_row[:3]
        for approx_count, exact_count in zip(
            approx_row[3:], exact_row[3:], strict=True
        ):
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    pairs = zip(
        collect_sorted_tuples(approx_report_delay(spark, data_dir)),
        collect_sorted_tuples(run_sql(SORTED_DELAYS_SQL, data_dir)),
        strict=True,
    )
    for (*group, record_count, p50, p95, p99, max_delay), (
        *exact_group,
        delays,
    ) in pairs:
        assert (group, record_count, max_delay) == (
            exact_group,
            len(delays),
            delays[-1],
        )
        assert delays[0] <= p50 <= p95 <= p99 <= max_delay
        for quantile, estimate in [(0.5, p50), (0.95, p95), (0.99, p99)]:
            assert (
                bisect_left(delays, estimate) <= (quantile + 0.002) * record_count + 1
            )
            assert (
                bisect_right(delays, estimate) >= (quantile - 0.002) * record_count - 1
            )


def assert_finds_lost_messages(spark, data_dir: str) -> None:
    reported = collect_sorted_tuples(approx_lost_messages(spark, data_dir))
    lost = set(collect_sorted_tuples(run_sql(LOST_POSITIONS_SQL, data_dir)))
    assert lost and set(reported) <= lost
    assert len(reported) == len(set(reported)) >= 0.99 * len(lost)


def test_finds_lost_messages_without_false_positives(spark, data_dir):
    assert_finds_lost_messages(spark, data_dir)


@pytest.mark.usefixtures("as_if_huge")
def test_finds_lost_messages_when_summary_is_too_large_to_broadcast(spark, awkward_dir):
    assert_finds_lost_messages(spark, awkward_dir)


def test_stored_summary_has_high_recall_at_about_two_bytes_per_message(spark, tmp_path):
    columns = [
        "'t' topic",
        "0 partition_no",
        "id log_offset",
        "timestamp_seconds(id div 9) ts",
        "binary(null) msg_key",
    ]
    source_df = spark.range(400_000).selectExpr(*columns, "binary(string(id)) payload")
    store_replica_summary(
        source_df.filter("log_offset % 2 = 0").withColumn("topic", F.lit("t.replica")),
        tmp_path,
    )
    assert {dtype for _, dtype in spark.read.parquet(f"{tmp_path}/blocks").dtypes} == {
        "bigint"
    }
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2.3 * 200_000
    )

    reported = (
        find_lost_messages(source_df, tmp_path)
        .groupBy(F.col("log_offset") % 2 == 1)
        .count()
    )
    ((is_lost, count),) = reported.collect()
    assert is_lost and count > 0.9988 * 200_000
