import pytest
from pyspark.sql import functions as F

from flowtally import Monitor
from flowtally.operators.regeneration import regenerate
from flowtally.queries import regeneration as queries
from flowtally.schemas import (
    LOG_SCHEMA,
    MAPPINGS_SCHEMA,
    SELECTIONS_SCHEMA,
    SPECS_SCHEMA,
)
from tests.helpers import assert_same_rows, at, make_df, make_log_row, get_query_plan

MONITOR_ARGS = (
    "m",
    "c1:CONSUMER:a,c1:CONSUMER:a,c1:PRODUCER:both",
    "c2:PRODUCER:b,c1:PRODUCER:both",
    "a=b,b=c",
)
MONITOR = Monitor.parse(*MONITOR_ARGS)
CLIENTS = [
    "c1:CONSUMER:a",
    "c2:PRODUCER:b",
    "c1:PRODUCER:both",
    "c1:PRODUCER:a",
    "c2:CONSUMER:a",
    "c1:CONSUMER:A",
    "c2:PRODUCER:a",
    "m:PRODUCER:b",
]


@pytest.fixture
def log(spark):
    rows = [
        make_log_row(record_id, key, group_id="g", client_id="i", session_id="s")
        for record_id, key in enumerate(CLIENTS)
    ]
    return make_df(spark, rows, LOG_SCHEMA)


def test_exact_matches_are_relabelled_by_role_and_mapped_non_transitively(log):
    copies = regenerate(log, MONITOR)
    assert_same_rows(
        copies.select(
            "record_id", "client_type", "topic", "group_id", "client_id", "session_id"
        ),
        [
            (0, "PRODUCER", "b", "g", "i", "m:source:0"),
            (1, "CONSUMER", "c", "m", "m", "m:sink:1"),
            (2, "PRODUCER", "both", "g", "i", "m:source:2"),
            (2, "CONSUMER", "both", "m", "m", "m:sink:2"),
        ],
    )
    assert_same_rows(
        copies.select("cluster_id", "cluster_name").distinct(), [("m", "m")]
    )


def test_copies_are_not_regenerated(log):
    assert regenerate(regenerate(log, MONITOR), MONITOR).isEmpty()


def test_extra_columns_are_preserved_and_mappings_are_optional(log):
    copies = regenerate(
        log.withColumn("zone", F.lit("z")),
        Monitor.parse("n", "c1:CONSUMER:a", "c2:PRODUCER:b"),
    )
    assert_same_rows(copies.select("topic", "zone"), [("a", "z"), ("b", "z")])


def test_single_monitor_uses_one_filtered_scan_without_shuffles_or_python_udfs(
    spark, sample_dir
):
    plan = get_query_plan(queries.regenerate(spark, sample_dir))
    assert plan.count("PushedFilters") == 1
    assert "EqualTo(cluster_id,alder)" in plan
    assert "Exchange" not in plan and "Python" not in plan
