"""Route text messages to output topics, by condition or at random. All functions also support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.messages import decode_utf8, draw
from flowtally.schemas import POSITION_COLUMNS


def with_body(envelopes: DataFrame) -> DataFrame:
    """Add ``body``, the payload decoded as UTF-8."""
    return envelopes.withColumn("body", decode_utf8("payload"))


def branch(
    messages: DataFrame, conditions: Sequence[tuple[str, Column]], otherwise: str
) -> DataFrame:
    """Assign each message exactly one ``route``: the name of the first matching condition, or ``otherwise``."""
    return messages.withColumn(
        "route",
        F.coalesce(
            *(F.when(condition, name) for name, condition in conditions),
            F.lit(otherwise),
        ),
    )


def split_at_random(
    messages: DataFrame, first_topic: str, second_topic: str, seed: int = 0
) -> DataFrame:
    """Route each message to ``first_topic`` or ``second_topic`` with equal probability.

    For a given seed, the route depends only on the partition and offset, so task retries and rereads can't
    send a message to both outputs, and hot keys don't skew the split.
    """
    if first_topic == second_topic:
        raise ValueError(
            f"a split needs two different outputs, not {first_topic!r} twice"
        )
    return branch(
        messages,
        [(first_topic, draw(seed, *POSITION_COLUMNS) > 0.5)],
        otherwise=second_topic,
    )


def to_routed_envelopes(routed: DataFrame) -> DataFrame:
    """Build envelopes for each ``route`` topic, with ``body`` as the UTF-8 payload and the input topic in ``from_topic``."""
    envelope_columns = {
        "topic": F.col("route"),
        "from_topic": F.col("topic"),
        "payload": F.col("body").cast("binary"),
    }
    return routed.withColumns(envelope_columns).drop("route", "body")


def split_into_topics(
    envelopes: DataFrame, first_topic: str, second_topic: str
) -> DataFrame:
    """Decode text envelopes, randomly route each to ``first_topic`` or ``second_topic``, and re-encode them."""
    return to_routed_envelopes(
        split_at_random(with_body(envelopes), first_topic, second_topic)
    )
