"""Check that every query with a reference SQL implementation returns the same rows as that SQL."""

import pytest

from flowtally.queries import get_all_queries, get_reference_sql
from tests.helpers import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if get_reference_sql(query)
)
# Queries that switch plans when a table is too large to broadcast or a key has too many rows for one task.
SIZE_DEPENDENT_QUERIES = [
    "consumption_gap_audit",
    "delivery_by_spec_version",
    "delivery_scorecard",
    "discover_clients_bounded",
    "match_audit",
    "monitor_registry_history",
    "offset_gap_audit",
    "peak_backlog",
    "replica_message_audit",
    "sender_restarts",
    "silent_sinks",
    "stream_multi_monitor",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_data_plans(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"stream_discover_until_idle"}))
def test_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()
