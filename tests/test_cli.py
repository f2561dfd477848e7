import json

import pytest

from flowtally.cli import COMMANDS, build_parser, main
from flowtally.schemas import ENVELOPE_SCHEMA, LOG_SCHEMA
from flowtally.sources.stored import VersionedTable
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    make_envelope,
    make_df,
    make_log_row,
)

ORDERS = (
    "--name orders --sources alder:PRODUCER:checkout.orders --sinks birch:PRODUCER:checkout.orders.replica "
    "--mappings checkout.orders.replica=checkout.orders"
)
# Maps each command line to the job subdirectory where it must write output.
JOBS = {
    "discover {envelopes} {job} --idle 1": "catalog",
    f"regenerate {{envelopes}} {{job}} {ORDERS} --output {{job}}/elsewhere": "elsewhere",
    "regenerate-all {envelopes} {data} {job} --audit": "audit",
    "follow-launches {data}/monitor_specs.parquet {log} {job}": "copies",
    "watch-split {messages} {job} --topic sensor.readings --into left right --monitoring-topic counts": "totals",
    "split {messages} {job} --topic sensor.readings --into left right --batch-limit 2": "topics",
    "archive {envelopes} {job} --log {job}/monitoring_log.parquet": "monitoring_log.parquet",
    "reconcile {data} {job} --rolling": "delivery",
    "alert {data} {job} --grace 900 --disorder 60 --final": "output",
    "meter {data}/client_traffic.parquet {job} --until 2025-04-01": "output",
    "drop-resends {log} {job}": "clean_log",
    "track-activity {log} {job}": "spells",
    "match-replica {messages} {data}/replica_messages.parquet {job} --topic checkout.orders": "verdicts",
    "decode {envelopes} {job}": "outcome=quarantine",
    f"monitor {{log}} {{job}} {ORDERS} --window 3600": ".",
    "launch {data} {job} --specs": "refused",
    "check-launches {data} {job}": "rejected_rules",
    "check-split {messages} {job} --topic sensor.readings --into left right": "load=split/topic=left",
    "branch {messages} {job} --when contains(body,'ERROR') alerts --otherwise rest": "topic=alerts",
    "encode {log} {job} --load replay": "load=replay",
    f"backfill {{log}} {{job}} {ORDERS} --since 2025-03-14": "version=1",
    "update {data} {job} --until 2025-03-14T12:00": "registry",
    "purge {data} {job}": "version=1",
    "roll-up {log} {job} --before 2025-03-14": "tier=hourly",
    "query monitor_coverage {data} --output {job}": ".",
}


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("line", "written"), JOBS.items(), ids=[line.split()[0] for line in JOBS]
)
def test_each_job_runs_from_the_command_line(awkward_dir, tmp_path, line, written):
    paths = {
        "data": awkward_dir,
        "envelopes": f"{awkward_dir}/monitoring_envelopes.parquet",
        "messages": f"{awkward_dir}/topic_messages.parquet",
        "log": f"{awkward_dir}/monitoring_log.parquet",
        "job": tmp_path / "job",
    }
    assert main([arg.format(**paths) for arg in line.split()]) == 0
    assert list((tmp_path / "job" / written).rglob("*.parquet"))


@pytest.mark.usefixtures("spark")
def test_write_back_reports_appended_count(tmp_path, capsys):
    add_parquet_file(
        tmp_path / "load=archive",
        [make_log_row(1, "alder:PRODUCER:checkout.orders")],
        LOG_SCHEMA,
    )
    for _ in range(2):
        main(["write-back", str(tmp_path), *ORDERS.split()])
    assert capsys.readouterr().out.splitlines() == [
        "appended 1 copies",
        "appended 0 copies",
    ]


def test_reconcile_uses_only_launched_monitors(spark, awkward_dir, tmp_path):
    main(["launch", awkward_dir, str(tmp_path / "launch")])
    main(
        [
            "reconcile",
            awkward_dir,
            str(tmp_path / "live"),
            "--routes",
            str(tmp_path / "launch" / "definitions"),
        ]
    )
    verdicts = spark.read.parquet(str(tmp_path / "launch" / "verdicts"))
    launched = verdicts.filter("verdict = 'launched'").select("monitor")
    assert 0 < launched.count() < verdicts.count()
    delivery = VersionedTable(spark, tmp_path / "live" / "delivery").read()
    assert_same_rows(delivery.select("monitor").distinct(), launched)


def test_find_lost_uses_stored_replica_summary(spark, tmp_path):
    source_path = add_parquet_file(
        tmp_path / "origin",
        [make_envelope(1, b"kept", "t"), make_envelope(2, b"lost", "t")],
        ENVELOPE_SCHEMA,
    )
    replica_path = add_parquet_file(
        tmp_path / "mirror", [make_envelope(7, b"kept", "t.replica")], ENVELOPE_SCHEMA
    )
    main(["summarize-replica", replica_path, str(tmp_path / "summary")])
    main(["find-lost", source_path, str(tmp_path / "summary"), str(tmp_path / "lost")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "lost")).select("topic", "log_offset"),
        [("t", 2)],
    )


def test_shows_table_and_lists_superseded_versions(spark, tmp_path, capsys):
    table = VersionedTable(spark, tmp_path, "status string")
    for rows in ([("earlier",)], [("complete",), ("under",)]):
        table.replace([], make_df(spark, rows, table.schema))
    main(["show", str(tmp_path), "--where", "status != 'complete'"])
    assert [
        line.strip("| ") for line in capsys.readouterr().out.splitlines() if "|" in line
    ] == ["status", "under"]
    main(["superseded", str(tmp_path), "--keep", "1"])
    assert capsys.readouterr().out.splitlines() == [f"{tmp_path}/version=1"]


def test_decode_reads_protobuf_layout_from_file(spark, tmp_path):
    layout_path = tmp_path / "layout.json"
    layout_path.write_text(
        json.dumps(
            {
                "field_numbers": {"topic": 2},
                "client_types": {"PRODUCER": 0},
                "header": "f6",
            }
        )
    )
    input_path = add_parquet_file(
        tmp_path / "in", [make_envelope(1, b"\xf6\x12\x01t")], ENVELOPE_SCHEMA
    )
    main(
        [
            "decode",
            input_path,
            str(tmp_path / "out"),
            "--protobuf",
            str(layout_path),
            "--strict",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("client_type", "topic"),
        [("PRODUCER", "t")],
    )


@pytest.mark.usefixtures("spark")
def test_invalid_monitor_reports_error_and_writes_nothing(tmp_path, capsys):
    arguments = ["--name", "c", "--sources", "c:PRODUCER:t", "--sinks", "c:CONSUMER:t"]
    assert main(["regenerate", str(tmp_path), str(tmp_path / "job"), *arguments]) == 2
    assert "named after a cluster" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "name", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_each_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    assert f"flowtally {name}" in capsys.readouterr().out
