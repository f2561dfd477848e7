"""Test report queries on small inputs against hand-computed results, covering ties, boundaries, nulls and duplicates."""

import math
from datetime import date

import pytest

from flowtally.queries import get_all_queries
from flowtally.sources.inputs import INPUT_SCHEMAS
from tests.helpers import (
    assert_same_rows,
    at,
    make_envelope,
    make_log_row,
    make_selection,
    write_inputs,
)

SOURCE = "alder:PRODUCER:checkout.orders"
SINK = "birch:PRODUCER:checkout.orders.replica"
REPLICATION_SELECTIONS = [
    make_selection("m", "source", SOURCE),
    make_selection("m", "sink", SINK),
    make_selection("m", "sink", SINK),
]
THURSDAY, FRIDAY, SATURDAY = (date(2025, 3, day) for day in (13, 14, 15))


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner for ``(client, time, count)`` log records. The default monitor compares a topic with its replica."""

    def run_query(query_name: str, *records: tuple, **table_overrides: list):
        log_rows = [
            make_log_row(record_id, *record) for record_id, record in enumerate(records)
        ]
        input_tables = {
            **dict.fromkeys(INPUT_SCHEMAS, []),
            "monitoring_log": log_rows,
            "selections": REPLICATION_SELECTIONS,
            **table_overrides,
        }
        return get_all_queries()[query_name](
            spark, write_inputs(tmp_path, input_tables)
        )

    return run_query


def test_peak_backlog_picks_earliest_tied_peak_and_nets_simultaneous_records(run):
    tied_peak_records = [
        (SOURCE, at(1), 5),
        (SINK, at(2), 5),
        (SOURCE, at(3), 100),
        (SINK, at(3), 95),
        (SINK, at(4), None),
    ]
    assert_same_rows(
        run("peak_backlog", *tied_peak_records), [("m", 5, at(1), at(2), 5)]
    )


def test_delivery_incident_spans_empty_hours_and_ends_at_balanced_hour(run):
    records = [
        (SOURCE, at(0), 4),
        (SOURCE, at(hours=3), 2),
        (SINK, at(hours=4), None),
        (SOURCE, at(hours=5), 1),
    ]
    assert_same_rows(
        run("delivery_incidents", *records, (SINK, at(hours=4, microseconds=-1), 1)),
        [
            ("m", at(0), at(hours=4), 2, 5, False),
            ("m", at(hours=5), at(hours=6), 1, 1, True),
        ],
    )


def test_delivery_graph_fills_empty_hours_and_uses_24_hour_rolling_rate(run):
    gap_filled_rows = [("m", at(hours=hour), 0, 0, 6, 0.25) for hour in range(2, 24)]
    assert_same_rows(
        run(
            "delivery_graph_series",
            (SOURCE, at(0), 8),
            (SINK, at(hours=1), 2),
            (SINK, at(hours=24), 7),
        ),
        [
            ("m", at(0), 8, 0, 8, 0.0),
            ("m", at(hours=1), 0, 2, 6, 0.25),
            *gap_filled_rows,
            ("m", at(hours=24), 0, 7, -1, None),
        ],
    )


def test_silent_sinks_flags_inactivity_over_one_hour_and_ignores_idle_records(run):
    sinks = [
        make_selection("m", "sink", f"c:CONSUMER:{topic}")
        for topic in ("on time", "stopped", "never")
    ]
    records = [
        (SOURCE, at(0), 1),
        (SOURCE, at(1), 20),
        (SOURCE, at(3601), 300),
        (SOURCE, at(9000), 0),
    ]
    records += [
        ("c:CONSUMER:on time", at(1), 1),
        ("c:CONSUMER:stopped", at(0), 1),
        ("c:CONSUMER:never", at(9), None),
    ]
    assert_same_rows(
        run(
            "silent_sinks", *records, selections=[REPLICATION_SELECTIONS[0], *sinks]
        ).drop("monitor", "cluster_id", "client_type"),
        [("stopped", at(3601), at(0), 320), ("never", at(3601), None, 321)],
    )


def test_consumption_gap_audit_classifies_unread_messages_as_skipped_or_pending(run):
    def make_traffic_row(
        client_type: str, partition: int, offset: int, seen_seconds: int = 0
    ) -> tuple:
        return (
            "c",
            client_type,
            "t",
            partition,
            offset,
            at(0),
            at(seen_seconds),
            None,
            None,
        )

    produced = [
        make_traffic_row("PRODUCER", 0, offset) for offset in (1, 2, 3, 3, 5)
    ] + [make_traffic_row("PRODUCER", 1, 1)]
    consumed = [make_traffic_row("CONSUMER", 0, offset) for offset in (1, 1, 3, 4)] + [
        make_traffic_row("CONSUMER", 0, 3, seen_seconds=9)
    ]
    assert_same_rows(
        run("consumption_gap_audit", client_traffic=produced + consumed),
        [("c", "t", "", 5, 2, 1, 2, 1, 1)],
    )


def test_offset_gap_audit_breaks_gap_ties_by_lowest_offset(run):
    envelopes = [make_envelope(offset, None) for offset in (10, 13, 13, 14, 17, 19)] + [
        make_envelope(7, b"", partition_no=1)
    ]
    assert_same_rows(
        run("offset_gap_audit", monitoring_envelopes=envelopes).drop("topic"),
        [(0, 10, 19, 5, 1, 3, 5, 2, 11), (1, 7, 7, 1, 0, 0, 0, 0, None)],
    )


def test_returning_to_previous_session_counts_as_restart(run):
    sessions = [
        (2, at(0), "b"),
        (1, at(0), "a"),
        (3, at(1), None),
        (4, at(2.0019), "a"),
        (5, at(days=1), "b"),
    ]
    log_rows = [
        make_log_row(record_id, SOURCE, ts, client_id="app", session_id=session_id)
        for record_id, ts, session_id in sessions
    ]
    assert_same_rows(
        run("sender_restarts", monitoring_log=log_rows + log_rows[:2]).select(
            "day", "restarts", "longest_pause_ms"
        ),
        [(THURSDAY, 2, 2001), (FRIDAY, 1, 86_397_998)],
    )


def test_client_churn_counts_new_returning_and_churned_clients(run):
    records = [
        ("c:PRODUCER:a", at(0), None),
        ("c:PRODUCER:a", at(days=2), 0),
        ("c:PRODUCER:A", at(days=2), 1),
    ]
    assert_same_rows(
        run("client_churn", *records, ("d:PRODUCER:a", at(days=1, microseconds=-1), 1)),
        [
            ("c", THURSDAY, 1, 1, 0, 0),
            ("c", FRIDAY, 0, 0, 0, 1),
            ("c", SATURDAY, 2, 1, 1, 0),
            ("d", THURSDAY, 1, 1, 0, 0),
            ("d", FRIDAY, 0, 0, 0, 1),
        ],
    )


def test_weekday_anomaly_model_requires_ten_records_and_scores_only_weekdays(run):
    training_records = [(SOURCE, at(second), 100) for second in range(10)] + [
        (SINK, at(second), 100) for second in range(9)
    ]
    scoring_records = [
        (SOURCE, at(hours=hour), count)
        for hour, count in [(24, 200), (25, 50), (25, 200), (25, 0), (26, 50)]
    ]
    result_df = run(
        "traffic_anomalies",
        *training_records,
        *scoring_records,
        (SOURCE, at(days=2), 1),
        (SINK, at(days=1), 1),
    )
    assert_same_rows(
        result_df.select("window_start", "records", "score", "verdict"),
        [
            (at(hours=24), 1, 10 * math.log(2), "surge"),
            (at(hours=25), 2, 0.0, "normal"),
            (at(hours=26), 1, -10 * math.log(2), "slump"),
        ],
    )


def test_delivery_ratio_is_regression_slope_through_origin(run):
    training_records = [
        (SOURCE, at(0), 10),
        (SINK, at(0), 10),
        (SOURCE, at(hours=1), 20),
        (SINK, at(hours=1), 5),
    ]
    scoring_records = [
        (SOURCE, at(days=1), 100),
        (SINK, at(days=1), 30),
        (SINK, at(days=2), 7),
    ]
    assert_same_rows(
        run(
            "delivery_ratio_model",
            *training_records,
            (SINK, at(hours=2), 999),
            *scoring_records,
        ),
        [
            ("m", FRIDAY, 0.4, 100, 30, 40.0, 0.75),
            ("m", SATURDAY, 0.4, 0, 7, 0.0, None),
        ],
    )


def test_monitor_summary_lists_reporting_clients_and_topic_mappings_in_configured_order(
    run,
):
    clients = ["b:PRODUCER:t", ":PRODUCER:t", "a::"]
    selections = [make_selection("m", "source", client) for client in clients * 2] + [
        make_selection("n", "sink", "x:CONSUMER:never")
    ]
    topic_mappings = [(3, "m", "t", ""), (1, "m", "t", "u"), (2, "m", "", "skipped")]
    result_df = run(
        "monitor_summary",
        *((client, at(0), 1) for client in clients),
        selections=selections,
        topic_mappings=topic_mappings,
    )
    assert_same_rows(
        result_df,
        [("m", "PRODUCER:t,a:,b:PRODUCER:t", "", "t=u,t="), ("n", "", "", "")],
    )
