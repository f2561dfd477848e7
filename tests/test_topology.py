"""Scalability tests for monitor graphs with far more paths or monitor pairs than result rows."""

from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from flowtally.operators import definitions, topology
from flowtally.schemas import LOG_SCHEMA, MAPPINGS_SCHEMA, SELECTIONS_SCHEMA
from flowtally.sources.scratch import SHARED_FOLDER_SETTING
from tests.helpers import assert_same_rows, make_df, make_log_row, make_selection

LONG_CHAIN_LENGTH = 20_000


@pytest.fixture
def stored_rows(spark):
    """Return a function that lists the row count of each intermediate table materialized during the test."""
    scratch_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_paths = set(scratch_dir.glob("flowtally-*/step-*"))
    return lambda: [
        ds.dataset(path).count_rows()
        for path in set(scratch_dir.glob("flowtally-*/step-*")) - existing_paths
    ]


def test_copies_in_branching_chains_are_counted_without_enumerating_paths(spark):
    depth, width = 14, 4
    selections = [
        make_selection(f"0.{node}", "source", "c:PRODUCER:t") for node in range(width)
    ]
    selections += [
        make_selection(
            f"{level}.{node}", "source", f"{level - 1}.{upstream_node}:PRODUCER:t"
        )
        for level in range(1, depth)
        for node in range(width)
        for upstream_node in range(width)
    ]
    routes = definitions.routes(
        make_df(spark, selections, SELECTIONS_SCHEMA),
        make_df(spark, [], MAPPINGS_SCHEMA),
    )
    copies = topology.count_chained_copies(
        make_df(spark, [make_log_row(1, "c:PRODUCER:t")], LOG_SCHEMA), routes
    )
    expected = [
        (f"{level}.{node}", level + 1, width**level)
        for level in range(depth)
        for node in range(width)
    ]
    assert_same_rows(copies.select("monitor", "generation", "copies"), expected)


def test_root_causes_avoid_pairwise_join_on_shared_client(spark):
    monitors_per_side = 20_000
    selection_templates = [
        ("in", "source", "c", "PRODUCER", "origin"),
        ("in", "sink", "c", "PRODUCER", "hub"),
        ("out", "source", "c", "PRODUCER", "hub"),
    ]
    numbered_df = make_df(spark, selection_templates, SELECTIONS_SCHEMA).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(monitors_per_side)))
    )
    selections = numbered_df.withColumn(
        "monitor", F.concat_ws("-", "monitor", "number")
    ).drop("number")
    log = make_df(
        spark,
        [
            make_log_row(1, "c:PRODUCER:origin", msg_count=9),
            make_log_row(2, "c:PRODUCER:hub", msg_count=2),
        ],
        LOG_SCHEMA,
    )
    cause_counts = (
        topology.find_root_causes(log, selections)
        .groupBy("missing", "failing_upstream", "downstream_monitors")
        .count()
    )
    assert_same_rows(
        cause_counts,
        [
            (7, 0, monitors_per_side, monitors_per_side),
            (2, monitors_per_side, 0, monitors_per_side),
        ],
    )


def test_root_causes_avoid_pairwise_join_through_hub_monitor(spark):
    monitors_per_side = 10_000
    selections = [
        selection
        for i in range(monitors_per_side)
        for selection in [
            make_selection(f"in-{i}", "source", "c:PRODUCER:origin"),
            make_selection(f"in-{i}", "sink", f"c:PRODUCER:in-{i}"),
            make_selection("everything", "source", f"c:PRODUCER:in-{i}"),
            make_selection("everything", "sink", f"c:PRODUCER:out-{i}"),
            make_selection(f"out-{i}", "source", f"c:PRODUCER:out-{i}"),
        ]
    ]
    log = make_df(
        spark,
        [make_log_row(1, "c:PRODUCER:origin"), make_log_row(2, "c:PRODUCER:out-7")],
        LOG_SCHEMA,
    )
    causes = topology.find_root_causes(
        log, make_df(spark, selections, SELECTIONS_SCHEMA)
    )
    cause_counts = causes.groupBy("failing_upstream", "downstream_monitors").count()
    assert_same_rows(
        cause_counts,
        [(0, monitors_per_side + 1, monitors_per_side), (monitors_per_side, 0, 1)],
    )


def test_loop_detection_bounds_intermediate_rows_on_long_chain_and_cycle(
    spark, stored_rows
):
    selections = [
        make_selection(f"chain{i}", "source", f"chain{i - 1}:PRODUCER:t")
        for i in range(LONG_CHAIN_LENGTH)
    ]
    selections += [
        make_selection(
            f"ring{i}", "source", f"ring{(i - 1) % LONG_CHAIN_LENGTH}:PRODUCER:t"
        )
        for i in range(LONG_CHAIN_LENGTH)
    ]
    loops = topology.find_feedback_loops(
        definitions.routes(
            make_df(spark, selections, SELECTIONS_SCHEMA),
            make_df(spark, [], MAPPINGS_SCHEMA),
        )
    )
    assert_same_rows(
        loops.select("monitor", "loop_length"),
        [(f"ring{i}", LONG_CHAIN_LENGTH) for i in range(LONG_CHAIN_LENGTH)],
    )
    assert sum(stored_rows()) < 15 * len(selections)


def test_root_cause_analysis_bounds_intermediate_rows_on_long_chain_and_cycle(
    spark, stored_rows
):
    selections, rows, expected = [], [], []
    for i in range(LONG_CHAIN_LENGTH):
        for graph_type, next_index in (
            ("chain", i + 1),
            ("ring", (i + 1) % LONG_CHAIN_LENGTH),
        ):
            name = f"{graph_type}{i}"
            selections += [make_selection(name, "source", f"c:PRODUCER:{name}")]
            selections += [
                make_selection(name, "sink", f"c:PRODUCER:{graph_type}{next_index}")
            ]
            rows.append(
                make_log_row(0, f"c:PRODUCER:{name}", msg_count=LONG_CHAIN_LENGTH - i)
            )
        expected += [
            (f"chain{i}", i, LONG_CHAIN_LENGTH - 1 - i),
            (f"ring{i}", LONG_CHAIN_LENGTH - 2, LONG_CHAIN_LENGTH - 1),
        ]
    causes = topology.find_root_causes(
        make_df(spark, rows, LOG_SCHEMA), make_df(spark, selections, SELECTIONS_SCHEMA)
    )
    assert_same_rows(
        causes.select("monitor", "failing_upstream", "downstream_monitors"),
        expected[:-1],
    )
    assert max(stored_rows()) < 2 * len(selections) and sum(stored_rows()) < 35 * len(
        selections
    )


def test_chained_cycles_do_not_cause_path_explosion(spark, stored_rows):
    num_cycles, selections = 30, []
    for cycle in range(num_cycles):
        for node, peer in ("ab", "ba"):
            upstream_names = [
                f"{cycle}{peer}",
                *([f"{cycle - 1}a"] if cycle else ["c"]),
            ]
            selections += [
                make_selection(f"{cycle}{node}", "source", f"{name}:PRODUCER:t")
                for name in upstream_names
            ]
    routes = definitions.routes(
        make_df(spark, selections, SELECTIONS_SCHEMA),
        make_df(spark, [], MAPPINGS_SCHEMA),
    )
    copies = topology.count_chained_copies(
        make_df(spark, [make_log_row(1, "c:PRODUCER:t")], LOG_SCHEMA), routes
    )
    expected = [
        (f"{cycle}{node}", 2 ** (cycle + 1))
        for cycle in range(num_cycles)
        for node in "ab"
    ]
    assert_same_rows(copies.groupBy("monitor").sum("copies"), expected)
    assert max(stored_rows()) < 3 * len(selections)
