from datetime import date

import pytest
from pyspark.sql import functions as F

from flowtally import Monitor
from flowtally.jobs import maintenance
from flowtally.jobs.purge import ARCHIVE, LIVE, StoredLog
from flowtally.jobs.upserts import ClientCatalog, DailyDelivery, MonitorRegistry
from flowtally.operators import definitions
from flowtally.operators.regeneration import regenerate, regenerate_each
from flowtally.queries import presets, get_reference_sql, upkeep
from flowtally.schemas import LOG_SCHEMA, SPECS_SCHEMA
from flowtally.sources.inputs import Inputs
from flowtally.sources.stored import AppendTable, VersionedTable
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    at,
    make_df,
    make_log_row,
    get_query_plan,
    run_sql,
)

PAIRS_SCHEMA = "name string, amount bigint"
MIN_TS = at(days=-100_000)
# Unevenly spaced cutoffs, including an immediate rerun and a rerun after a later cutoff.
CUTOFFS = [
    at(days=-5),
    at(minutes=70),
    at(minutes=70),
    at(days=1),
    at(minutes=70),
    at(days=30),
]


def test_append_is_idempotent_per_load(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", PAIRS_SCHEMA)
    assert table.read().isEmpty()
    df = make_df(spark, [("a", 1)], PAIRS_SCHEMA)
    assert [table.append(df, load_id) for load_id in ("first", "first", "second")] == [
        1,
        0,
        1,
    ]
    assert_same_rows(
        spark.read.parquet(table.folder.path), [("a", 1, "first"), ("a", 1, "second")]
    )


def test_empty_append_writes_no_files(spark, tmp_path):
    table = AppendTable(spark, tmp_path, PAIRS_SCHEMA)
    assert (
        table.append(
            make_df(spark, [("a", 1)], PAIRS_SCHEMA).filter("amount > 1"), "quiet"
        )
        == 0
    )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]
    assert table.read().isEmpty()


def test_version_is_superseded_when_no_retained_version_references_its_partitions(
    spark, tmp_path
):
    table = VersionedTable(spark, tmp_path, PAIRS_SCHEMA, part=F.col("name"))
    for amount, name in enumerate("abbbb"):
        table.replace([], make_df(spark, [(name, amount)], PAIRS_SCHEMA))
    assert table.superseded(keep=2) == [
        f"{tmp_path}/version={version}" for version in (2, 3)
    ]
    assert_same_rows(VersionedTable(spark, tmp_path).read(), [("a", 0), ("b", 4)])


def test_append_table_rejects_folder_with_unpartitioned_files(spark, tmp_path):
    with pytest.raises(ValueError, match="not written in loads"):
        AppendTable(
            spark, add_parquet_file(tmp_path, [("a", 1)], PAIRS_SCHEMA), PAIRS_SCHEMA
        )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, PAIRS_SCHEMA, part=F.col("name"))
    table.replace([], make_df(spark, [("a", 1), ("b", 0)], PAIRS_SCHEMA), {"step": 1})
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            table.parts,
            table.read().withColumn("amount", F.expr("1 div amount")),
            {"step": 2},
        )

    reopened = VersionedTable(spark, tmp_path, PAIRS_SCHEMA)
    assert reopened.marks == {"step": 1}
    assert_same_rows(reopened.read(), [("a", 1), ("b", 0)])


def test_write_from_stale_version_is_rejected(spark, tmp_path):
    first_writer, stale_writer = (
        VersionedTable(spark, tmp_path, PAIRS_SCHEMA) for _ in range(2)
    )
    first_writer.replace([], make_df(spark, [("a", 1)], PAIRS_SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.replace([], make_df(spark, [("b", 2)], PAIRS_SCHEMA))


def test_catalog_upsert_is_independent_of_cutoffs_and_reruns(
    spark, awkward_dir, tmp_path
):
    for cutoff in CUTOFFS:
        ClientCatalog(spark, tmp_path).merge(
            Inputs(spark, awkward_dir).log, (MIN_TS, cutoff)
        )
    assert_same_rows(
        ClientCatalog(spark, tmp_path).read(),
        run_sql(get_reference_sql(upkeep.client_catalog_upsert), awkward_dir),
    )


def test_late_record_rewrites_only_its_date_partition(spark, tmp_path):
    late_row = make_log_row(3, "c:PRODUCER:t", at(0), arrived_at=at(days=3))
    log = make_df(
        spark,
        [
            make_log_row(1, "c:PRODUCER:t", at(0)),
            make_log_row(2, "c:PRODUCER:t", at(days=1)),
            late_row,
        ],
        LOG_SCHEMA,
    )
    routes = make_df(
        spark, [("m", "source", "c", "PRODUCER", "t", "t")], definitions.ROUTE_SCHEMA
    )
    delivery = DailyDelivery(spark, tmp_path)
    delivery.merge(log, routes, (MIN_TS, at(days=2)))
    delivery.merge(log, routes, (MIN_TS, at(days=4)))
    assert delivery.table.parts == {"2025-03-13": 2, "2025-03-14": 1}
    assert_same_rows(
        delivery.read().select("day", "expected"),
        [(date(2025, 3, 13), 2), (date(2025, 3, 14), 1)],
    )


def test_out_of_order_launch_can_turn_unchanged_relaunch_into_new_version(
    spark, tmp_path
):
    registry = MonitorRegistry(spark, tmp_path)
    registry.merge(
        make_df(
            spark,
            [(1, at(0), "m", "a", None, None), (2, at(20), "m", "a", None, None)],
            SPECS_SCHEMA,
        )
    )
    assert registry.read().count() == 1

    late_spec_df = make_df(spark, [(3, at(10), "m", "b", None, None)], SPECS_SCHEMA)
    registry.merge(late_spec_df)
    registry.merge(late_spec_df)
    assert registry.table.version == 2
    assert_same_rows(
        registry.read().select("version", "spec_id", "valid_from", "valid_to"),
        [(1, 1, at(0), at(10)), (2, 3, at(10), at(20)), (3, 2, at(20), None)],
    )


def test_backfill_is_idempotent_and_overwrites_only_target_monitor_and_dates(
    spark, tmp_path
):
    rows = [make_log_row(day, "c:PRODUCER:old", at(days=day)) for day in range(3)]
    rows.append(make_log_row(9, "c:PRODUCER:new", at(days=1)))
    log = make_df(spark, rows, LOG_SCHEMA)
    store = maintenance.CopyStore(spark, tmp_path)
    store.rebuild(
        log,
        [
            Monitor.parse(name, "c:PRODUCER:old", "c:CONSUMER:old")
            for name in ("a/b", "other")
        ],
    )
    for _ in range(2):
        store.rebuild(
            log,
            [Monitor.parse("a/b", "c:PRODUCER:new", "c:CONSUMER:new")],
            since=date(2025, 3, 14),
        )
    stored_df = store.read().select("cluster_id", "record_id")
    assert_same_rows(
        stored_df, [("a/b", 0), ("a/b", 9), ("other", 0), ("other", 1), ("other", 2)]
    )


def test_multiple_monitors_are_regenerated_from_one_filtered_scan(spark, awkward_dir):
    log = Inputs(spark, awkward_dir).log
    copies = regenerate_each(log, [presets.WATCH_MONITOR, presets.SPLIT_MONITOR])
    assert get_query_plan(copies).count(
        "ReadSchema: struct<record_id"
    ) == 1 and "EqualTo(cluster_id,alder)" in get_query_plan(copies)
    assert_same_rows(
        copies,
        regenerate(log, presets.WATCH_MONITOR).union(
            regenerate(log, presets.SPLIT_MONITOR)
        ),
    )


def test_cluster_is_purged_only_if_all_rows_are_copies_from_undefined_monitor(
    spark, tmp_path
):
    def make_sink_copy(record_id: int, name: str) -> dict:
        return make_log_row(
            record_id,
            f"{name}:CONSUMER:t",
            cluster_name=name,
            client_id=name,
            group_id=name,
        )

    purged_rows = [
        make_sink_copy(1, "old"),
        make_sink_copy(1, "old"),
        make_log_row(2, "old:PRODUCER:t", at(days=1), client_id="app"),
    ]
    retained_rows = [
        *(
            make_sink_copy(record_id, name)
            for record_id, name in enumerate(["defined", "", "mixed", "typed"], 10)
        ),
        make_log_row(20, "mixed:CONSUMER:t", at(days=2), group_id="app"),
        make_log_row(21, "typed:BROKER:t"),
        make_log_row(22, "unlabelled:CONSUMER:t", cluster_name="unlabelled"),
    ]
    for _ in range(2):
        stored_log = StoredLog(spark, tmp_path)
        stored_log.start_with(make_df(spark, purged_rows + retained_rows, LOG_SCHEMA))
        stored_log.purge(make_df(spark, [("defined",), ("Old",)], "monitor string"))
    assert_same_rows(
        stored_log.read(ARCHIVE).drop("store"), make_df(spark, purged_rows, LOG_SCHEMA)
    )
    assert_same_rows(
        stored_log.read(LIVE).drop("store"), make_df(spark, retained_rows, LOG_SCHEMA)
    )
    assert (stored_log.table.version, stored_log.table.parts["log_2025-03-15"]) == (
        2,
        1,
    )


def test_repeated_and_incremental_rollups_match_single_pass(
    spark, awkward_dir, tmp_path
):
    log = Inputs(spark, awkward_dir).log
    rollup_df = maintenance.roll_up_log(log, at(days=1), tmp_path / "once")
    assert_same_rows(
        maintenance.roll_up_log(rollup_df, at(days=1), tmp_path / "twice"), rollup_df
    )
    partial_rollup_df = maintenance.roll_up_log(
        log, at(minutes=20), tmp_path / "halfway"
    )
    assert_same_rows(
        maintenance.roll_up_log(partial_rollup_df, at(days=1), tmp_path / "rest"),
        rollup_df,
    )
    assert_same_rows(
        rollup_df.filter("tier = 'raw'").select(*log.columns),
        log.filter(F.col("ts") >= at(days=1)),
    )


def test_rollup_with_mismatched_totals_is_not_published(spark, tmp_path, monkeypatch):
    write_table = maintenance.write_table
    monkeypatch.setattr(
        maintenance, "write_table", lambda df, *args: write_table(df.limit(1), *args)
    )
    log = make_df(
        spark,
        [make_log_row(1, "c:PRODUCER:a"), make_log_row(2, "c:PRODUCER:b")],
        LOG_SCHEMA,
    )
    with pytest.raises(maintenance.TotalsMismatchError):
        maintenance.roll_up_log(log, at(days=1), tmp_path / "log")
    assert not (tmp_path / "log").exists()
