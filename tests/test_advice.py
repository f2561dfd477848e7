"""Test monitor definition suggestions on handwritten cases and verify the effect of applying them."""

from pyspark.sql import functions as F

from flowtally.operators import advice, definitions
from flowtally.schemas import (
    CLIENT_COLUMNS,
    LOG_SCHEMA,
    MAPPINGS_SCHEMA,
    SELECTIONS_SCHEMA,
    SPECS_SCHEMA,
)
from flowtally.sources.inputs import Inputs
from tests.helpers import assert_same_rows, at, make_df, make_log_row, make_selection


def make_log_df(spark, *clients: str):
    return make_df(
        spark, [make_log_row(i, client) for i, client in enumerate(clients)], LOG_SCHEMA
    )


def test_suggests_source_topic_for_unmatched_sink(spark):
    topics = {
        ("several", "source"): ["orders", "orders.eu", "renamed"],
        ("several", "sink"): [
            "orders",
            "orders.eu.replica",
            "mirror.orders",
            "renamed.a",
            "ordersX",
        ],
        ("single", "source"): ["orders"],
        ("single", "sink"): ["ordersX"],
    }
    selections = [
        make_selection(*monitor_side, f"c:PRODUCER:{topic}")
        for monitor_side, names in topics.items()
        for topic in names
    ]
    mappings = make_df(spark, [(1, "several", "renamed", "r")], MAPPINGS_SCHEMA)
    routes = definitions.routes(make_df(spark, selections, SELECTIONS_SCHEMA), mappings)
    suggestions = advice.suggest_mappings(
        make_log_df(spark, *{":".join(selection[2:]) for selection in selections}),
        routes,
    )
    assert_same_rows(
        suggestions.drop("messages"),
        [
            ("several", "orders.eu.replica", "orders.eu", "name"),
            ("several", "mirror.orders", "orders", "name"),
            ("several", "renamed.a", "r", "name"),
            ("single", "ordersX", "orders", "only_source"),
        ],
    )


def test_no_suggestions_remain_after_applying_suggested_mappings(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    suggestions = advice.suggest_mappings(
        inputs.log, definitions.routes(inputs.selections, inputs.mappings)
    )
    assert not suggestions.isEmpty()
    updated_mappings = inputs.mappings.union(
        suggestions.select(F.lit(2**62), "monitor", "from_topic", "to_topic")
    )
    assert advice.suggest_mappings(
        inputs.log, definitions.routes(inputs.selections, updated_mappings)
    ).isEmpty()


def test_suggests_most_active_similar_client_for_misspelled_selection(spark):
    log = make_log_df(
        spark, "c:PRODUCER:Orders", "c:PRODUCER:orders", "c:PRODUCER:orders"
    )
    selections = [
        make_selection("m", "source", key)
        for key in ("C:producer:ORDERS ", "c:PRODUCER:Orders", "c:PRODUCER:gone")
    ]
    corrections = advice.client_corrections(
        log, make_df(spark, selections, SELECTIONS_SCHEMA)
    )
    assert_same_rows(
        corrections.select(
            *CLIENT_COLUMNS, *advice.SUGGESTED_CLIENT_COLUMNS, "lookalikes"
        ),
        [("C", "producer", "ORDERS ", "c", "PRODUCER", "orders", 2)],
    )
