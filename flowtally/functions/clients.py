"""Expressions for formatting and parsing client keys, parsing mapping rules and filtering by client."""

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.model import CONSUMER, PRODUCER, SINK, SOURCE, Client
from flowtally.schemas import CLIENT_COLUMNS


def client_key() -> Column:
    """Build the ``cluster:TYPE:topic`` key, omitting an empty cluster or type along with its colon.

    Colons in the values are not escaped, so the key is for display only and is never used as a join key.
    """
    return F.concat_ws(
        ":",
        F.nullif("cluster_id", F.lit("")),
        F.nullif("client_type", F.lit("")),
        "topic",
    )


def parse_client_key(key: Column) -> Column:
    """Parse a two- or three-part key into a client struct. Return null for any other key."""
    parts = F.split(key, ":")
    cluster_id = F.when(F.size(parts) == 3, F.get(parts, 0)).otherwise("")
    values = [
        cluster_id,
        F.try_element_at(parts, F.lit(-2)),
        F.try_element_at(parts, F.lit(-1)),
    ]
    client = F.struct(
        *(value.alias(name) for name, value in zip(CLIENT_COLUMNS, values))
    )
    return F.when(F.size(parts).isin(2, 3), client)


def split_comma_list(column: str) -> Column:
    """Split a comma-separated column into its non-empty entries, without trimming. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(column, F.lit("")), ","), "")


def rule_topic(rule: Column) -> Column:
    """Return the left side of a ``from=to`` rule."""
    return F.substring_index(rule, "=", 1)


def rule_target(rule: Column) -> Column:
    """Return the right side of a ``from=to`` rule, up to any second ``=``, or an empty string if it is missing."""
    return F.split_part(rule, F.lit("="), F.lit(2))


def lacks_target(rule: Column) -> Column:
    return (rule_topic(rule) != "") & (rule_target(rule) == "")


def matches_any_client(clients: Iterable[Client]) -> Column:
    """Build a predicate that matches rows from any of ``clients`` and can be pushed down to a Parquet scan."""
    topics_by_cluster_and_type = defaultdict(set)
    for client in clients:
        topics_by_cluster_and_type[client.cluster_id, client.client_type].add(
            client.topic
        )
    conditions = (
        (F.col("cluster_id") == cluster_id)
        & (F.col("client_type") == client_type)
        & F.col("topic").isin(sorted(topics))
        for (cluster_id, client_type), topics in topics_by_cluster_and_type.items()
    )
    return reduce(or_, conditions, F.lit(False))


def is_source() -> Column:
    return F.col("client_role") == SOURCE


def is_sink() -> Column:
    return F.col("client_role") == SINK


def role_sign() -> Column:
    """Return the sign of a client's contribution to the missing count: 1 for a source, -1 for a sink, 0 if both."""
    return F.col("is_source").cast("int") - F.col("is_sink").cast("int")


def client_type_for_role() -> Column:
    """Return the client type within a monitor's virtual cluster: producer for sources, consumer for sinks."""
    return F.when(is_source(), PRODUCER).otherwise(CONSUMER)
