"""Verify replication message by message, since equal counts don't prove that the same messages arrived.

Replication preserves partition, timestamp, key and payload but not the offset, so those four fields identify a message.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.delivery import total
from flowtally.functions.messages import fingerprint
from flowtally.functions.times import HOUR, window_start
from flowtally.model import REPLICA_SUFFIX
from flowtally.plans.lookup import LookupTable
from flowtally.plans.skew import splittable_join
from flowtally.schemas import POSITION_COLUMNS

MESSAGE_KEY_COLUMNS = ["partition_no", "ts", "content"]

# 32 messages per block of eight 64-bit words is two bytes each. False positives mask about 9 in 10,000 losses.
MESSAGES_PER_BLOCK = 32
BLOCK_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
SUMMARY_TOPIC_SCHEMA = "topic string, block_count bigint"
SUMMARY_BLOCK_SCHEMA = ", ".join(
    f"{name} bigint" for name in ["block", *BLOCK_WORD_COLUMNS]
)


def union_fingerprinted_envelopes(origin: DataFrame, replica: DataFrame) -> DataFrame:
    """Union origin and replica envelopes, batch or streaming, replacing key and payload with a ``content`` fingerprint."""
    combined = origin.withColumn("is_replica", F.lit(False)).unionByName(
        replica.withColumn("is_replica", F.lit(True))
    )
    content = fingerprint("msg_key", "payload").alias("content")
    return combined.select(
        "topic", "partition_no", "ts", content, "log_offset", "is_replica"
    )


def build_replica_audit(
    origin: DataFrame, replica: DataFrame, suffix: str = REPLICA_SUFFIX
) -> DataFrame:
    """Count sent, replicated, lost, duplicated and unknown messages per mirrored topic and UTC hour."""
    replica_messages = _with_origin_topic(replica, suffix)
    mirrored_topics = LookupTable(
        replica_messages.select("topic").distinct(), ["topic"]
    )
    positions = mirrored_topics.join(
        union_fingerprinted_envelopes(origin, replica_messages), "left_semi"
    ).distinct()
    message_counts = positions.groupBy("topic", *MESSAGE_KEY_COLUMNS).agg(
        F.count_if(~F.col("is_replica")).alias("sent"),
        F.count_if("is_replica").alias("replicated"),
    )
    sent = F.col("sent")
    replicated = F.col("replicated")
    return message_counts.groupBy(
        "topic", window_start("ts", HOUR).alias("window_start")
    ).agg(
        total(sent).alias("sent"),
        total(replicated).alias("replicated"),
        total(sent - replicated, sent > replicated).alias("lost"),
        total(replicated - sent, (replicated > sent) & (sent > 0)).alias("doubled"),
        total(replicated, sent == 0).alias("unknown"),
    )


def match_replica_messages(fingerprinted: DataFrame) -> DataFrame:
    """Find the replica matches of each origin position in one topic's :func:`union_fingerprinted_envelopes` output.

    Uses a single aggregation, so it also works on streams. It collects the offsets of messages with the same
    partition, microsecond timestamp, key and payload, which are retries of the same send.
    """
    offset = F.col("log_offset")
    is_replica = F.col("is_replica")
    messages = fingerprinted.groupBy(*MESSAGE_KEY_COLUMNS).agg(
        F.collect_set(F.when(~is_replica, offset)).alias("sent_at"),
        F.collect_set(F.when(is_replica, offset)).alias("copied_at"),
    )
    match_columns = {
        "matches": F.size("copied_at").cast("long"),
        "replica_offset": F.array_min("copied_at"),
    }
    positions = messages.withColumns(match_columns).withColumn(
        "log_offset", F.explode("sent_at")
    )
    return positions.select(*POSITION_COLUMNS, "ts", *match_columns)


@dataclass(frozen=True)
class ReplicaSummary:
    """A split block Bloom filter of a mirror cluster's messages, stored as a table so that it scales to any size.

    ``blocks`` holds the non-empty blocks. Each message sets one bit per word of a single block, so a membership test
    takes one join. ``topics`` holds the origin names of the mirrored topics, along with the block count.
    """

    topics: DataFrame
    blocks: DataFrame


def summarize_replica(
    replica: DataFrame, suffix: str = REPLICA_SUFFIX
) -> ReplicaSummary:
    """Build a Bloom filter of the replica that takes about two bytes per message and holds no keys or payloads."""
    replica_messages = _with_origin_topic(replica, suffix)
    block_count = F.lit(replica_messages.count() // MESSAGES_PER_BLOCK + 1).cast("long")
    hashed = replica_messages.select(
        "topic", _message_hash().alias("hash"), block_count.alias("block_count")
    )
    blocks = (
        _with_bloom_block(hashed)
        .groupBy("block")
        .agg(
            *(
                F.bit_or(_bloom_bit_mask(word)).alias(word)
                for word in BLOCK_WORD_COLUMNS
            )
        )
    )
    return ReplicaSummary(hashed.select("topic", "block_count").distinct(), blocks)


def find_missing_from_summary(origin: DataFrame, summary: ReplicaSummary) -> DataFrame:
    """Return origin positions absent from the Bloom filter. May miss a loss, but never reports a false one."""
    hashed = origin.select(
        "topic", *POSITION_COLUMNS, "ts", "msg_key", _message_hash().alias("hash")
    )
    mirrored = LookupTable(summary.topics, ["topic"]).join(hashed)
    with_blocks = splittable_join(
        _with_bloom_block(mirrored), summary.blocks, ["block"], "left"
    )
    might_contain = reduce(
        and_,
        (
            F.coalesce(word, F.lit(0)).bitwiseAND(_bloom_bit_mask(word)) != 0
            for word in BLOCK_WORD_COLUMNS
        ),
    )
    return (
        with_blocks.filter(~might_contain)
        .select("topic", *POSITION_COLUMNS, "ts", "msg_key")
        .distinct()
    )


def _with_origin_topic(replica: DataFrame, suffix: str) -> DataFrame:
    origin_topic = F.left("topic", F.length("topic") - len(suffix))
    return replica.filter(F.col("topic").endswith(suffix)).withColumn(
        "topic", origin_topic
    )


def _message_hash() -> Column:
    """Hash a message. ``xxhash64`` skips nulls, so null flags distinguish a null key from a null payload."""
    return F.xxhash64(
        "topic",
        "partition_no",
        "ts",
        F.isnull("msg_key"),
        "msg_key",
        F.isnull("payload"),
        "payload",
    )


def _with_bloom_block(hashed: DataFrame) -> DataFrame:
    """Add ``block``, the index of the Bloom filter block that a message's ``hash`` maps to."""
    return hashed.withColumn("block", F.pmod("hash", "block_count"))


def _bloom_bit_mask(word: str) -> Column:
    """Return the mask of the bit that a message's ``hash`` sets in the given word of its block."""
    bit_index = F.pmod(F.xxhash64(F.lit(word), "hash"), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
