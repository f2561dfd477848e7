"""Removing lines that many documents share, such as licences and menus, with built-in functions only.

Only hashes of lines are shuffled to decide what goes. They are range-partitioned, sorted by document and position,
and streamed: the first document of a hash keeps its lines. The outcome is one run-length bitmap per document.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.arrays import let
from flowtally.llm.columns import (
    PASSTHROUGH_PREFIX,
    WHITE_SPACE,
    fingerprint,
    restore_columns,
    stash_columns,
    clean_text,
)
from flowtally.plans.reuse import materialize, with_column_no_pushdown
from flowtally.plans.skew import get_shuffle_partitions

# Salt for the final ranking, which combines the top-ranked documents from all of a line's salt buckets.
FINAL_SALT = -1


def dedup_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Remove shared lines from ``docs`` by passing the result of :func:`build_keep_bitmaps` to :func:`apply_bitmaps`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_docs))


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``keep_runs`` for each document with at least one line to drop.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least
    ``min_chars`` code points and appears in at least ``min_docs`` documents, only the document with the largest id
    keeps it, including any repeats. ``keep_runs`` holds the lengths of alternating kept and dropped runs, and all
    lines after the last run are kept: ``[0, 1, 5, 2]`` drops the first, seventh and eighth lines.

    Rows that share an id count as one document, and ``text_hash`` distinguishes their bitmaps. Null is treated as
    a regular id that sorts lowest.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    # Salt to avoid skew: a line found in a third of all documents must not land in one task. A document ranked after
    # ``min_docs`` others in its salt bucket always drops the line. Only the rest go on to the final ranking.
    partial_ranks = _rank_documents(
        lines.withColumn(
            "lane", F.pmod(F.hash("doc_id"), get_shuffle_partitions(docs.sparkSession))
        )
    )
    salt = F.when(F.col("rank") <= min_docs, FINAL_SALT).otherwise(F.col("lane"))
    final_ranks = _rank_documents(partial_ranks.withColumn("lane", salt).drop("rank"))
    doc_count = F.max("rank").over(Window.partitionBy("line_hash", "lane"))
    is_dropped = (F.col("lane") != FINAL_SALT) | (
        (F.col("rank") > 1) & (doc_count >= min_docs)
    )
    return (
        final_ranks.withColumn("is_dropped", is_dropped)
        .filter("is_dropped")
        .groupBy("doc_id", "text_hash")
        .agg(
            let(F.sort_array(F.collect_set("position")), _run_length_encode).alias(
                "keep_runs"
            )
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's ``text`` to its kept lines, and add ``n_lines`` (before filtering) and ``n_dropped``.

    Null or empty text counts as one empty line and is returned as an empty string, as is text with every line dropped.
    """
    df = stash_columns(docs, id=F.col("doc_id"), hash=F.xxhash64("text"))
    df = df.join(
        bitmaps,
        F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")),
        "left",
    )
    lines, kept_lines = F.col("lines"), F.col("kept")
    keep_mask = F.flatten(
        F.transform("keep_runs", lambda length, i: F.array_repeat(i % 2 == 0, length))
    )
    filtered_lines = let(
        keep_mask,
        lambda mask: F.filter(
            lines, lambda _, i: F.coalesce(F.get(mask, i), F.lit(True))
        ),
    )
    df = with_column_no_pushdown(
        df, "lines", F.split(clean_text(f"{PASSTHROUGH_PREFIX}text"), "\n")
    ).withColumn("kept", filtered_lines)
    return restore_columns(
        df,
        text=F.array_join(kept_lines, "\n"),
        n_lines=F.size(lines).cast("long"),
        n_dropped=(F.size(lines) - F.size(kept_lines)).cast("long"),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split(clean_text(), "\n")).alias("position", "line"),
    )
    lines = with_column_no_pushdown(
        lines, "bare", F.btrim("line", F.lit(WHITE_SPACE))
    ).filter(F.length("bare") >= min_chars)
    dedup_key = F.translate("bare", ascii_uppercase, ascii_lowercase)
    return lines.select(
        fingerprint(dedup_key).alias("line_hash"), "doc_id", "position", "text_hash"
    )


def _rank_documents(lines: DataFrame) -> DataFrame:
    """Rank documents by descending id within each line hash and salt, in one pass over sorted range partitions."""
    partitioned_df = lines.repartitionByRange("line_hash", "lane")
    sorted_df = partitioned_df.sortWithinPartitions(
        "line_hash", "lane", F.desc("doc_id"), "position"
    )
    window = Window.partitionBy("line_hash", "lane").orderBy(F.desc("doc_id"))
    return sorted_df.withColumn("rank", F.dense_rank().over(window))


def _run_length_encode(dropped: Column) -> Column:
    """Convert the sorted positions of dropped lines to the lengths of alternating kept and dropped runs."""

    def get_run_boundaries(position: Column, i: Column) -> Column:
        run_start = F.when(~F.get(dropped, i - 1).eqNullSafe(position - 1), position)
        run_end = F.when(~F.get(dropped, i + 1).eqNullSafe(position + 1), position + 1)
        return F.array(run_start, run_end)

    return let(
        F.filter(F.flatten(F.transform(dropped, get_run_boundaries)), F.isnotnull),
        lambda bounds: F.transform(
            bounds, lambda bound, i: bound - F.coalesce(F.get(bounds, i - 1), F.lit(0))
        ),
    )
