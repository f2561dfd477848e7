"""Tests that streaming results are unaffected by batch boundaries, restarts and mid-batch failures."""

import os
from collections.abc import Callable
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally import InvalidMonitor, Monitor
from flowtally.operators import definitions
from flowtally.plans.skew import TASK_ROWS_SETTING
from flowtally.queries import live, get_reference_sql
from flowtally.queries.presets import (
    ORDERS,
    READINGS_TOPIC,
    READINGS_BRANCH_TOPICS,
    WATCH_MONITOR,
)
from flowtally.schemas import (
    ENVELOPE_SCHEMA,
    LOG_SCHEMA,
    MAPPINGS_SCHEMA,
    SELECTIONS_SCHEMA,
    SPECS_SCHEMA,
)
from flowtally.sources.folders import Folder
from flowtally.sources.inputs import INPUT_SCHEMAS, Inputs
from flowtally.sources.scratch import SHARED_FOLDER_SETTING
from flowtally.sources.topics import FileTopics
from flowtally.streaming.archive import Archive
from flowtally.streaming.closing import BrokenPromise, LossAlerts, MeteringJob
from flowtally.streaming.delivery import HourlyDelivery, RollingDelivery
from flowtally.streaming.discovery import Discovery
from flowtally.streaming.job import Batch, StreamingJob
from flowtally.streaming.launches import LiveLaunchJob
from flowtally.streaming.regeneration import (
    MonitorRegenerationJob,
    SharedRegenerationJob,
)
from flowtally.streaming.replicas import ReplicaMatchJob
from flowtally.streaming.reports import ClientActivityJob, ReportDeduplicationJob
from flowtally.streaming.split import MonitoredSplit, Split
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    at,
    chunks,
    make_envelope,
    make_df,
    make_log_row,
    read_input,
    run_sql,
    make_selection,
    settings,
    write_inputs,
)


@dataclass(frozen=True)
class StreamingCase:
    """A streaming job factory, the job's streaming input tables, and a function that reads its outputs."""

    build: Callable[[Inputs, str], StreamingJob]
    streamed: list[str]
    results: Callable[[StreamingJob], list[DataFrame]]


def routes(inputs: Inputs) -> DataFrame:
    return definitions.routes(inputs.selections, inputs.mappings)


def quarantine(job) -> DataFrame:
    return (
        job.quarantine.read()
        .groupBy("partition_no", "log_offset", "payload", "reason")
        .sum("times_read")
    )


def run_split_monitoring(split_job: MonitoredSplit) -> DataFrame:
    for job in split_job.jobs[1:]:
        job.catch_up(batch_limit=3)
    return split_job.report()


CASES = {
    "discovery": StreamingCase(
        lambda inputs, folder: Discovery(inputs.monitoring, folder),
        ["monitoring_envelopes"],
        lambda job: [job.catalog.read(), quarantine(job)],
    ),
    "archive": StreamingCase(
        lambda inputs, folder: Archive(inputs.monitoring, folder),
        ["monitoring_envelopes"],
        lambda job: [job.log.read().drop("arrived_at"), quarantine(job)],
    ),
    "one monitor": StreamingCase(
        lambda inputs, folder: MonitorRegenerationJob(
            inputs.monitoring, WATCH_MONITOR, folder
        ),
        ["monitoring_envelopes"],
        lambda job: [job.written(), quarantine(job)],
    ),
    "all monitors": StreamingCase(
        lambda inputs, folder: SharedRegenerationJob(
            inputs.monitoring, routes(inputs), folder, audited=True
        ),
        ["monitoring_envelopes"],
        lambda job: [job.written(), quarantine(job), job.audit.read()],
    ),
    "launches": StreamingCase(
        lambda inputs, folder: LiveLaunchJob(
            inputs.spark, inputs.path("monitor_specs"), inputs.log_path, folder
        ),
        ["monitoring_log"],
        lambda job: [job.copies.read(), job.refused.read()],
    ),
    "monitored split": StreamingCase(
        lambda inputs, folder: MonitoredSplit(
            inputs.origin, READINGS_TOPIC, *READINGS_BRANCH_TOPICS, folder
        ),
        ["topic_messages"],
        lambda job: [run_split_monitoring(job)],
    ),
    "split": StreamingCase(
        lambda inputs, folder: Split(
            inputs.origin, READINGS_TOPIC, *READINGS_BRANCH_TOPICS, folder
        ),
        ["topic_messages"],
        lambda job: [job.written()],
    ),
    "hourly delivery": StreamingCase(
        lambda inputs, folder: HourlyDelivery(inputs.log_path, routes(inputs), folder),
        ["monitoring_log"],
        lambda job: [job.table.read()],
    ),
    "rolling delivery": StreamingCase(
        lambda inputs, folder: RollingDelivery(inputs.log_path, routes(inputs), folder),
        ["monitoring_log"],
        lambda job: [job.table.read()],
    ),
    "resends": StreamingCase(
        lambda inputs, folder: ReportDeduplicationJob(
            inputs.spark, inputs.log_path, folder
        ),
        ["monitoring_log"],
        lambda job: [job.clean_log.read().drop("record_id", "arrived_at")],
    ),
    "activity": StreamingCase(
        lambda inputs, folder: ClientActivityJob(inputs.spark, inputs.log_path, folder),
        ["monitoring_log"],
        lambda job: [job.table.read()],
    ),
    "replica": StreamingCase(
        lambda inputs, folder: ReplicaMatchJob(
            inputs.origin, inputs.mirror, ORDERS, folder
        ),
        ["topic_messages", "replica_messages"],
        lambda job: [job.read()],
    ),
    "alerts": StreamingCase(
        lambda inputs, folder: LossAlerts(inputs.log_path, inputs.selections, folder),
        ["monitoring_log"],
        lambda job: [job.close_all().output.read(), job.late.read()],
    ),
    "metering": StreamingCase(
        lambda inputs, folder: MeteringJob(
            inputs.spark, inputs.path("client_traffic"), folder
        ),
        ["client_traffic"],
        lambda job: [job.close_all().output.read(), job.late.read()],
    ),
}


def inject_failure_after_publish(patch: pytest.MonkeyPatch) -> None:
    """Make jobs fail right after publishing any output, before Spark commits the batch."""
    original_publishing = Folder.publishing

    @contextmanager
    def publish_then_fail(folder: Folder, name: str):
        with original_publishing(folder, name) as staging:
            yield staging
        raise ConnectionError("made-up failure")

    patch.setattr(Folder, "publishing", publish_then_fail)


@pytest.mark.parametrize("case", CASES.values(), ids=CASES)
def test_results_are_unaffected_by_batching_restarts_and_failures(
    spark, awkward_dir, tmp_path, monkeypatch, case
):
    tables = generate_edge_case_tables()
    static_tables = {
        name: tables[name] for name in ("selections", "topic_mappings", "monitor_specs")
    }
    inputs = Inputs(spark, write_inputs(tmp_path, static_tables))

    def write_chunk(index: int) -> None:
        for name in case.streamed:
            add_parquet_file(
                tmp_path / f"{name}.parquet",
                chunks(tables[name], 4)[index],
                INPUT_SCHEMAS[name],
            )

    def restart() -> StreamingJob:
        return case.build(inputs, str(tmp_path / "job")).catch_up(batch_limit=1)

    write_chunk(0)
    restart()
    write_chunk(1)
    with monkeypatch.context() as patch:
        inject_failure_after_publish(patch)
        with pytest.raises(StreamingQueryException, match="made-up failure"):
            restart()
        for _ in range(2):
            with suppress(StreamingQueryException):
                restart()
    write_chunk(2)
    restart()
    write_chunk(3)
    restart()

    single_batch_job = case.build(
        Inputs(spark, awkward_dir), str(tmp_path / "whole")
    ).catch_up()
    for actual, expected in zip(
        case.results(restart()), case.results(single_batch_job), strict=True
    ):
        assert not expected.isEmpty()
        assert_same_rows(actual, expected)


def test_jobs_can_be_chained_from_raw_topic_to_delivery_table(spark, tmp_path):
    scratch_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_paths = set(scratch_dir.glob("flowtally-*/*"))
    route_rows = [
        ("m", "source", "c", "PRODUCER", "t", "t"),
        ("m", "sink", "d", "PRODUCER", "t", "t"),
    ]
    archive_job = Archive(
        FileTopics(spark, str(tmp_path / "topics")), tmp_path / "archive"
    )
    dedup_job = ReportDeduplicationJob(
        spark, archive_job.log.folder.path, tmp_path / "resends"
    )
    clean_log_path = dedup_job.clean_log.folder.path
    delivery_job = HourlyDelivery(
        clean_log_path,
        make_df(spark, route_rows, definitions.ROUTE_SCHEMA),
        tmp_path / "hourly",
    )

    def ingest_and_count_missing(
        first_offset: int, *cluster_counts: tuple[bytes, int]
    ) -> int:
        payload_template = (
            b'{"cluster_id":"%b","client_type":"PRODUCER","topic":"t","msg_count":%d}'
        )
        rows = [
            make_envelope(offset, payload_template % cluster_count)
            for offset, cluster_count in enumerate(cluster_counts, first_offset)
        ]
        add_parquet_file(tmp_path / "topics", rows, ENVELOPE_SCHEMA)
        for job in (archive_job, dedup_job, delivery_job):
            job.catch_up()
        return delivery_job.table.read().first().missing

    assert ingest_and_count_missing(0, (b"c", 10), (b"d", 7)) == 3
    assert ingest_and_count_missing(2, (b"c", 10), (b"d", 3)) == 0
    assert set(scratch_dir.glob("flowtally-*/*")) == existing_paths


def test_copies_can_be_written_back_to_input_topic(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path / "topics"))
    original = make_envelope(
        1, b'{"cluster_id":"c","client_type":"CONSUMER","topic":"t"}', msg_key=b"k"
    )
    topics.append(make_df(spark, [original], ENVELOPE_SCHEMA), "senders")
    monitor = Monitor.parse("m", "c:CONSUMER:t", "c:CONSUMER:t")
    job = MonitorRegenerationJob(topics, monitor, tmp_path / "job", output=topics)
    for _ in range(3):
        job.catch_up()
    assert_same_rows(
        job.written().select("msg_key", "cluster_id", "client_type"),
        [(b"k", "c", "CONSUMER"), (b"k", "m", "CONSUMER"), (b"k", "m", "PRODUCER")],
    )


def test_write_back_is_rejected_for_monitors_in_feedback_loop(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path / "topics"))
    selections = [
        make_selection("a", "source", "b:PRODUCER:t"),
        make_selection("b", "source", "a:PRODUCER:t"),
    ]
    cyclic_routes = definitions.routes(
        make_df(spark, selections, SELECTIONS_SCHEMA),
        make_df(spark, [], MAPPINGS_SCHEMA),
    )
    with pytest.raises(InvalidMonitor, match="circle forever"):
        SharedRegenerationJob(topics, cyclic_routes, tmp_path / "job", output=topics)


@pytest.fixture
def alerts_after(spark, tmp_path):
    """Return a function that appends log rows, runs the alert job from the same checkpoint, and returns the job."""
    selections = make_df(
        spark,
        [
            make_selection("m", "source", "c:PRODUCER:t"),
            make_selection("m", "sink", "c:CONSUMER:t"),
        ],
        SELECTIONS_SCHEMA,
    )

    def run(*rows: dict, **job_options) -> LossAlerts:
        return LossAlerts(
            add_parquet_file(tmp_path / "log", rows, LOG_SCHEMA),
            selections,
            tmp_path / "job",
            **job_options,
        ).catch_up()

    return run


def test_alert_is_emitted_exactly_once_after_window_closes(alerts_after):
    just_before_close = at(minutes=70, microseconds=-1)
    job = alerts_after(
        make_log_row(1, "c:PRODUCER:t", at(minutes=5), 100),
        make_log_row(3, "c:PRODUCER:t", at(minutes=70), 7),
    )
    assert job.close_until(just_before_close).output.read().isEmpty()

    alert = ("m", at(0), 100, 90, 10, "loss")
    job = alerts_after(
        make_log_row(2, "c:CONSUMER:t", at(minutes=6), 90, arrived_at=just_before_close)
    )
    assert_same_rows(job.close_until(at(minutes=70)).output.read(), [alert])
    job = alerts_after(
        make_log_row(4, "c:CONSUMER:t", at(minutes=7), 5, arrived_at=at(minutes=70))
    )
    assert_same_rows(job.late.read().select("record_id", "reason"), [(4, "late")])
    assert_same_rows(
        job.close_all().close_all().output.read(),
        [alert, ("m", at(hours=1), 7, 0, 7, "outage")],
    )


def test_row_for_closed_window_fails_in_strict_mode_and_is_quarantined_otherwise(
    alerts_after,
):
    alerts_after(make_log_row(1, "c:PRODUCER:t")).close_all()
    with pytest.raises(StreamingQueryException, match=BrokenPromise.__name__):
        alerts_after(make_log_row(2, "c:CONSUMER:t"))
    job = alerts_after(strict=False).close_all()
    assert_same_rows(
        job.late.read().select("record_id", "reason"), [(2, "out_of_order")]
    )
    assert job.output.read().count() == 1


def test_future_dated_row_does_not_suppress_subsequent_alerts(alerts_after):
    alerts_after(make_log_row(1, "c:CONSUMER:t", at(days=30))).close_all()
    job = alerts_after(make_log_row(2, "c:PRODUCER:t", at(days=1), 5)).close_all()
    assert_same_rows(job.output.read(), [("m", at(days=1), 5, 0, 5, "outage")])


def test_files_with_overlapping_time_ranges_produce_same_alerts_as_single_file(
    spark, sample_dir, tmp_path
):
    log = read_input(sample_dir, "monitoring_log")
    for file_rows in (log[::2], log[1::2]):
        path = add_parquet_file(tmp_path / "log", file_rows, LOG_SCHEMA)
        job = LossAlerts(
            path, Inputs(spark, sample_dir).selections, tmp_path / "job"
        ).catch_up()
    assert_same_rows(
        job.close_all().output.read(),
        run_sql(get_reference_sql(live.stream_loss_alerts), sample_dir),
    )


def test_windows_stay_open_within_out_of_order_tolerance(alerts_after):
    tolerance = timedelta(minutes=30)
    alerts_after(
        make_log_row(1, "c:PRODUCER:t", at(0), 100),
        make_log_row(2, "c:PRODUCER:other", at(minutes=90)),
        disorder=tolerance,
    )
    job = alerts_after(
        make_log_row(3, "c:CONSUMER:t", at(1), 100), disorder=tolerance
    ).close_all()
    assert job.output.read().isEmpty() and job.late.read().isEmpty()


@pytest.mark.parametrize("name", ["alerts", "metering"])
def test_unordered_backlog_processed_per_file_matches_single_batch(
    spark, awkward_dir, tmp_path, name
):
    case = CASES[name]
    inputs = Inputs(spark, awkward_dir)
    per_file_job = case.build(inputs, str(tmp_path / "by file")).catch_up(batch_limit=1)
    single_batch_job = case.build(inputs, str(tmp_path / "at once")).catch_up()
    for actual, expected in zip(
        case.results(per_file_job), case.results(single_batch_job), strict=True
    ):
        assert_same_rows(actual, expected)


def test_zero_out_of_order_tolerance_closes_windows_as_input_advances(spark, tmp_path):
    for hour in (0, 2, 4):
        log_path = add_parquet_file(
            tmp_path / "log",
            [make_log_row(hour, "c:PRODUCER:t", at(hours=hour))],
            LOG_SCHEMA,
        )
        os.utime(max((tmp_path / "log").iterdir()), (hour, hour))
    selections = make_df(
        spark, [make_selection("m", "source", "c:PRODUCER:t")], SELECTIONS_SCHEMA
    )
    job = LossAlerts(log_path, selections, tmp_path / "job", disorder=timedelta())
    assert_same_rows(
        job.catch_up(batch_limit=1).output.read().select("window_start"),
        [(at(0),), (at(hours=2),)],
    )


def test_late_record_merges_two_sessions_without_rewriting_older_partitions(
    spark, tmp_path
):
    timestamps = [at(days=-3), at(minutes=-20), at(minutes=40), at(minutes=10)]
    rows = [
        make_log_row(record_id, "c:PRODUCER:t", ts)
        for record_id, ts in enumerate(timestamps)
    ]
    job = ClientActivityJob(
        spark,
        add_parquet_file(tmp_path / "log", rows[:3], LOG_SCHEMA),
        tmp_path / "job",
    )
    assert job.catch_up().table.read().count() == 3
    add_parquet_file(tmp_path / "log", rows[3:], LOG_SCHEMA)
    sessions = job.catch_up().table.read().select("first_ts", "last_ts", "records")
    assert_same_rows(
        sessions, [(timestamps[0], timestamps[0], 1), (timestamps[1], timestamps[2], 3)]
    )
    assert {
        partition[-10:]: version for partition, version in job.table.parts.items()
    } == {"2025-03-10": 1, "2025-03-13": 2}


def test_late_record_rewrites_one_small_session_partition(spark, tmp_path):
    rows = [
        make_log_row(0, f"c:PRODUCER:{client}", at(days=day))
        for client in range(200)
        for day in range(8)
    ]
    job = ClientActivityJob(
        spark, add_parquet_file(tmp_path / "log", rows, LOG_SCHEMA), tmp_path / "job"
    ).catch_up()
    add_parquet_file(
        tmp_path / "log", [make_log_row(1, "c:PRODUCER:7", at(minutes=1))], LOG_SCHEMA
    )
    table = job.catch_up().table
    rewritten_partitions = [
        partition for partition, version in table.parts.items() if version == 2
    ]
    assert len(rewritten_partitions) == 1 and table.read(
        rewritten_partitions
    ).count() < 0.02 * len(rows)
    assert_same_rows(
        table.read().groupBy("records").count(), [(1, len(rows) - 1), (2, 1)]
    )


@pytest.mark.parametrize("name", ["resends", "replica"])
def test_late_record_updates_one_key_in_large_state_store(spark, tmp_path, name):
    case, (table, *other_tables) = CASES[name], CASES[name].streamed

    def make_rows(indices: range) -> list[dict]:
        if name == "resends":
            return [make_log_row(i, "c:PRODUCER:t", at(i)) for i in indices]
        return [make_envelope(i, b"x", ORDERS, ts=at(i)) for i in indices]

    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path,
            {table: make_rows(range(1, 20_000)), **dict.fromkeys(other_tables, [])},
        ),
    )
    job = case.build(inputs, str(tmp_path / "job")).catch_up()
    write_inputs(tmp_path, {table: make_rows(range(1))})
    query = job.start()
    query.awaitTermination()
    assert (
        query.lastProgress.numInputRows,
        query.lastProgress.stateOperators[0].numRowsUpdated,
    ) == (1, 1)
    assert job.output.read().count() == 20_000


def test_monitors_can_be_launched_and_relaunched_while_job_runs(spark, tmp_path):
    def launch_monitor(
        spec_id: int,
        second: int,
        monitor: str,
        sinks: str | None,
        mappings: str | None = None,
    ) -> None:
        add_parquet_file(
            tmp_path / "specs",
            [(spec_id, at(second), monitor, "c:PRODUCER:t", sinks, mappings)],
            SPECS_SCHEMA,
        )

    def write_log_row(second: int) -> None:
        add_parquet_file(
            tmp_path / "log",
            [make_log_row(second, "c:PRODUCER:t", at(second))],
            LOG_SCHEMA,
        )

    launch_monitor(1, 0, "first", "c:CONSUMER:t")
    write_log_row(10)
    job = LiveLaunchJob(
        spark, str(tmp_path / "specs"), str(tmp_path / "log"), tmp_path / "job"
    )
    query = job.start(every=timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
        launch_monitor(2, 20, "second", "c:CONSUMER:t")
        launch_monitor(3, 30, "first", "c:CONSUMER:t", "t=renamed")
        launch_monitor(4, 30, "second", None)
        query.processAllAvailable()
    finally:
        query.stop()
    write_log_row(30)
    assert_same_rows(
        job.catch_up()
        .copies.read()
        .select("spec_id", "record_id", "topic", "is_replayed"),
        [
            (1, 10, "t", False),
            (2, 10, "t", True),
            (2, 30, "t", False),
            (3, 30, "renamed", False),
        ],
    )
    assert_same_rows(job.refused.read().select("spec_id", "reason"), [(4, "no_sink")])


def test_streaming_split_counts_reconcile_in_every_window(spark, sample_dir):
    report = live.stream_split_monitor(spark, sample_dir)
    expected_sql = f"""
        SELECT 'split', topic, time_bucket(INTERVAL 15 SECONDS, ts), count(*) AS expected, count(*) AS actual, 0
        FROM topic_messages WHERE topic = '{READINGS_TOPIC}' GROUP BY ALL
    """
    reconciled_df = report.filter(
        "sent_a = metered_a AND sent_b = metered_b AND sent_a + sent_b = actual"
    )
    assert_same_rows(
        reconciled_df.select(*report.columns[:6]), run_sql(expected_sql, sample_dir)
    )


def test_metered_and_late_counts_sum_to_input_row_count(spark, sample_dir, tmp_path):
    inputs = Inputs(spark, sample_dir)
    job = (
        MeteringJob(spark, inputs.path("client_traffic"), tmp_path)
        .catch_up()
        .close_all()
    )
    metered_count = job.output.read().agg(F.sum("msg_count")).first()[0]
    assert (
        metered_count + job.late.read().count() == inputs.read("client_traffic").count()
    )


@pytest.mark.parametrize("monitors", [200, 1200])
def test_rows_per_task_stay_bounded_as_rolling_window_count_grows(
    spark, tmp_path, monitors
):
    log_path = add_parquet_file(
        tmp_path / "log",
        [make_log_row(hour, "c:PRODUCER:t", at(hours=hour), 3) for hour in range(1, 6)],
        LOG_SCHEMA,
    )
    selections = make_df(
        spark,
        [make_selection(f"m{i}", "source", "c:PRODUCER:t") for i in range(monitors)],
        SELECTIONS_SCHEMA,
    )
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        stored_df = (
            RollingDelivery(log_path, selections, tmp_path / "job")
            .catch_up()
            .table.read()
        )

    window_starts = [at(hours=quarter / 4) for quarter in range(1, 21)]
    assert_same_rows(
        stored_df,
        [
            (f"m{i}", start, 3, 0, 0.0)
            for i in range(monitors)
            for start in window_starts
        ],
    )
    # All windows start on the same day, so each task writes one file.
    assert (
        max(
            row_count
            for _, row_count in stored_df.groupBy(F.input_file_name()).count().collect()
        )
        <= 1600
    )


def test_table_rejects_batches_from_another_checkpoint(spark, tmp_path):
    rows = [make_log_row(1, "c:PRODUCER:t")]
    job = ClientActivityJob(
        spark, add_parquet_file(tmp_path / "log", rows, LOG_SCHEMA), tmp_path / "job"
    ).catch_up()
    with pytest.raises(RuntimeError, match="another checkpoint"):
        job.process(Batch(make_df(spark, rows, LOG_SCHEMA), "another stream", 0))
