"""Tests for branching and splitting text messages, checked against a Python reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowtally.operators.routing import split_at_random
from flowtally.queries.live import stream_split
from flowtally.queries.topics import branch_first_match, routed_sink, text_topic_scan
from tests.helpers import assert_same_rows, read_input, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def decode_payload_text(message: dict) -> str | None:
    return (
        None
        if message["payload"] is None
        else message["payload"].decode(errors="replace")
    )


def readings(data_dir: str) -> list[dict]:
    return [
        message
        for message in read_input(data_dir, "topic_messages")
        if message["topic"] == "sensor.readings"
    ]


def test_branch_routes_by_first_matching_condition(spark, data_dir):
    def get_expected_branch(message: dict) -> str:
        if "level=ERROR" in (decode_payload_text(message) or ""):
            return "alerts"
        if len(message["payload"] or b"") > 1000:
            return "bulky"
        return "unkeyed" if message["msg_key"] is None else "rest"

    expected = [
        (
            get_expected_branch(row),
            row["topic"],
            row["partition_no"],
            row["log_offset"],
            row["msg_key"],
            decode_payload_text(row),
        )
        for row in read_input(data_dir, "topic_messages")
    ]
    assert_same_rows(branch_first_match(spark, data_dir), expected)


def test_text_topic_scan_replaces_invalid_utf8(spark, data_dir):
    expected = [
        tuple({**message, "payload": decode_payload_text(message)}.values())
        for message in readings(data_dir)
    ]
    assert_same_rows(text_topic_scan(spark, data_dir), expected)


def test_split_outputs_are_complete_disjoint_and_balanced(spark, data_dir):
    output_rows = collect_sorted_tuples(stream_split(spark, data_dir))
    expected = [
        (
            row["partition_no"],
            row["log_offset"],
            row["ts"],
            row["msg_key"],
            row["payload"] and decode_payload_text(row).encode(),
        )
        for row in readings(data_dir)
    ]
    assert_same_rows([row[1:] for row in output_rows], expected)

    partition_offsets = {row[1:3] for row in output_rows}
    topic_counts = Counter(topic for topic, *_ in {row[:3] for row in output_rows})
    assert topic_counts.total() == len(partition_offsets)
    assert abs(
        topic_counts["sensor.readings.a"] - len(partition_offsets) / 2
    ) <= 2.5 * math.sqrt(len(partition_offsets))
    assert_same_rows(routed_sink(spark, data_dir), output_rows)


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    messages = spark.range(1000).select(
        F.lit(0).alias("partition_no"), F.col("id").alias("log_offset")
    )
    baseline = collect_sorted_tuples(split_at_random(messages, "a", "b"))
    assert (
        collect_sorted_tuples(split_at_random(messages.repartition(3), "a", "b"))
        == baseline
    )
    assert (
        collect_sorted_tuples(split_at_random(messages, "a", "b", seed=1)) != baseline
    )
