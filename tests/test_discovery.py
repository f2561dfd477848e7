import time
from datetime import timedelta
from random import Random
from threading import Event, Thread

import pytest
from pyspark.sql import functions as F

from flowtally.operators.discovery import SearchLimits, discover_within
from flowtally.queries.live import stream_discover_clients
from flowtally.schemas import ENVELOPE_SCHEMA, LOG_SCHEMA
from flowtally.sources.inputs import Inputs
from flowtally.sources.topics import FileTopics
from flowtally.streaming.discovery import Discovery
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    at,
    make_envelope,
    make_df,
    make_log_row,
)


def found(
    spark, arrivals: list[tuple[float, str]], limits: SearchLimits = SearchLimits()
) -> set[str]:
    rows = [
        make_log_row(index - 3, f"c:PRODUCER:{topic}", at(second))
        for index, (second, topic) in enumerate(arrivals)
    ]
    return {
        row.topic
        for row in discover_within(
            make_df(spark, rows[::-1], LOG_SCHEMA), limits
        ).collect()
    }


@pytest.mark.parametrize(
    ("arrivals", "expected"),
    [
        pytest.param(
            [(0, "A"), (30, "A"), (31, "B")], "AB", id="the comparison is strict"
        ),
        pytest.param(
            [(0, "A"), (30.000001, "A"), (32, "B")], "A", id="fractions count"
        ),
        pytest.param(
            [(0, "A"), (20, "A"), (40, "A"), (41, "B")],
            "A",
            id="known clients don't reset the idle time",
        ),
        pytest.param(
            [(0, "A"), (90, "B"), (100, "C")],
            "ABC",
            id="a new client never trips the idle limit",
        ),
        pytest.param(
            [(0, "A"), (120, "B"), (121, "C"), (121, "D")],
            "ABC",
            id="the stopping record is included",
        ),
        pytest.param([(0, "A"), (50, "A"), (50, "B")], "A", id="ties go by record id"),
    ],
)
def test_stop_condition_uses_event_time(spark, arrivals, expected):
    assert found(spark, arrivals) == set(expected)


@pytest.mark.parametrize(
    ("seed", "idle", "total"),
    [(0, 0, 50), (1, 3, 100), (2, 5, 40), (3, 7, 1000), (4, 900, 1000)],
)
def test_search_matches_sequential_reference(spark, seed, idle, total):
    rng = Random(seed)
    arrivals = [
        (second, str(rng.randrange(40)))
        for second in sorted(rng.choices(range(150), k=200))
    ]
    expected, last_discovered_at = set(), None
    for second, topic in arrivals:
        if topic not in expected:
            expected.add(topic)
            last_discovered_at = second
        if second - last_discovered_at > idle or second - arrivals[0][0] > total:
            break
    assert (
        found(
            spark,
            arrivals,
            SearchLimits(timedelta(seconds=idle), timedelta(seconds=total)),
        )
        == expected
    )


def report(number: int) -> dict:
    return make_envelope(number, b'{"topic":"t%d"}' % number)


def test_known_clients_are_compacted_and_catalog_has_no_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Discovery, "MAX_FOLDERS", 2)
    topics = FileTopics(
        spark, add_parquet_file(tmp_path / "in", [report(0)], ENVELOPE_SCHEMA)
    )
    first_job = Discovery(topics, tmp_path / "job")
    second_job = Discovery(topics, tmp_path / "job")
    # Each file repeats all earlier clients and adds a new one. The two job instances alternate.
    for job, new_clients in [
        (first_job, range(1, 6)),
        (second_job, [6]),
        (first_job, [7]),
    ]:
        for latest_client in new_clients:
            add_parquet_file(
                tmp_path / "in", map(report, range(latest_client + 1)), ENVELOPE_SCHEMA
            )
        job.catch_up(batch_limit=1)
        assert_same_rows(
            job.catalog.read().select("topic"),
            [(f"t{number}",) for number in range(latest_client + 1)],
        )
        assert (
            len(job.known_clients().inputFiles())
            <= 2
            < len(job.catalog.read().inputFiles())
        )
    assert len(list((tmp_path / "job" / "known").iterdir())) == 2


def test_streaming_search_stops_on_idle_timeout(spark, tmp_path):
    topics = FileTopics(
        spark,
        add_parquet_file(tmp_path / "in", [report(1), report(2)], ENVELOPE_SCHEMA),
    )
    start_time = time.monotonic()
    clients = Discovery(topics, tmp_path / "job").search(
        SearchLimits(timedelta(seconds=2), timedelta(seconds=100))
    )
    assert 2 < time.monotonic() - start_time < 60
    assert_same_rows(clients.select("topic"), [("t1",), ("t2",)])
    assert not spark.streams.active


def test_streaming_search_stops_on_total_timeout_despite_new_clients(spark, tmp_path):
    topics = FileTopics(
        spark, add_parquet_file(tmp_path / "in", [report(0)], ENVELOPE_SCHEMA)
    )
    stop_event = Event()

    def produce_reports() -> None:
        number = 1
        while not stop_event.wait(0.2):
            add_parquet_file(tmp_path / "in", [report(number)], ENVELOPE_SCHEMA)
            number += 1

    producer = Thread(target=produce_reports)
    start_time = time.monotonic()
    producer.start()
    try:
        clients = Discovery(topics, tmp_path / "job").search(
            SearchLimits(timedelta(seconds=100), timedelta(seconds=6))
        )
    finally:
        stop_event.set()
        producer.join()
    assert 6 < time.monotonic() - start_time < 60
    assert clients.count() > 1


def test_single_file_search_finds_all_clients_and_stops_on_idle_timeout(
    spark, sample_dir, tmp_path
):
    start_time = time.monotonic()
    clients = Discovery(Inputs(spark, sample_dir).monitoring, tmp_path).search(
        SearchLimits(timedelta(seconds=3))
    )
    assert time.monotonic() - start_time > 3
    assert_same_rows(clients, stream_discover_clients(spark, sample_dir))


def test_slow_backlog_returns_partial_results_on_total_timeout(spark, tmp_path):
    class SlowDiscovery(Discovery):
        def process_records(self, accepted, load):
            if not self.catalog.read().isEmpty():
                sleep_expr = F.reflect(
                    F.lit("java.lang.Thread"), F.lit("sleep"), F.lit(200).cast("long")
                )
                spark.range(20_000, numPartitions=20_000).select(sleep_expr).collect()
            super().process_records(accepted, load)

    for number in range(3):
        topics = FileTopics(
            spark, add_parquet_file(tmp_path / "in", [report(number)], ENVELOPE_SCHEMA)
        )
    start_time = time.monotonic()
    limits = SearchLimits(total=timedelta(seconds=12))
    clients = SlowDiscovery(topics, tmp_path / "job").search(limits, batch_limit=1)
    assert 12 < time.monotonic() - start_time < 30
    assert clients.count() == 1 and not spark.streams.active
    assert Discovery(topics, tmp_path / "job").catch_up().catalog.read().count() == 3
