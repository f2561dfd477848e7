"""Judging documents by simple counts and by how much they resemble trusted ones, with built-in functions only.

Unigrams and bigrams are hashed into buckets, and one multinomial over the buckets is fitted to trusted documents
and one to the whole raw corpus (Xie and others, 2023). A document's score is the mean log ratio of the two over
its n-grams. Ordinary prose scores about 0, and text made of what trusted documents avoid scores far below.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.arrays import array_sum, let
from flowtally.llm.columns import (
    WORD_PATTERN,
    find_all,
    restore_columns,
    stash_columns,
    clean_text,
)
from flowtally.plans.reuse import array_literal, with_column_no_pushdown

# Runs of letters and digits, and runs of other visible characters, so that "word!!!" shows its "!!!".
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FILTER_COLUMNS = ["n_words", "n_repeat_words", "score"]


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """The ``doc_id`` of documents that are labelled good, and by no label poor or toxic. Null labels say nothing."""
    worst = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return worst.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 16_384,
    max_trusted: int = 50_000,
    smoothing: float = 2.0,
) -> list[float]:
    """For each bucket, the log of its probability in the ``trusted`` documents over that in all of ``docs``.

    The raw counts cover every document. The target is fitted on at most ``max_trusted`` of the ids in ``trusted``,
    chosen by hash, which bounds their broadcast. Raw counts are scaled to the target's total before ``smoothing``
    is added to both, so a bucket too rare to tell has a ratio near 0, as all have if nothing is trusted.
    """
    sample = (
        trusted.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    marked = docs.select("doc_id", "text").join(
        F.broadcast(sample.withColumn("trust", F.lit(1))), "doc_id", "left"
    )
    tokens = with_column_no_pushdown(
        marked, "tokens", find_all(clean_text(), TOKEN_PATTERN)
    )
    places = tokens.select(
        "trust", "tokens", F.posexplode("tokens").alias("at", "token")
    )
    grams = F.array(
        *_ngram_buckets(F.col("tokens"), F.col("token"), F.col("at"), buckets)
    )
    counts = places.select("trust", F.explode(grams).alias("bucket")).groupBy("bucket")
    found = counts.agg(
        F.count("trust").alias("target"), F.count("*").alias("raw")
    ).collect()

    scale = sum(row.target for row in found) / max(1, sum(row.raw for row in found))
    ratios = {
        row.bucket: math.log((row.target + smoothing) / (row.raw * scale + smoothing))
        for row in found
    }
    return [round(ratios.get(bucket, 0.0), 4) for bucket in range(buckets)]


def score_documents(
    docs: DataFrame,
    log_ratios: list[float],
    min_score: float = -0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed``, ``kept`` and ``score``. Nothing is shuffled.

    Words are runs between ASCII white space. The counts are ``n_words``, ``word_chars`` (their code points),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words`` (words
    within any three-word window that occurs twice or more). The base rules fail a text with under ``min_words``
    words or over ``max_repeat_percent`` of them repeated. Any other is kept if it scores at least ``min_score``.

    A null or empty text has no words, scores 0 and fails. A verdict depends on the whole text and nothing else,
    so repeated rows get the same one.
    """
    text = F.col("text")
    words = F.col("words")
    tokens = F.col("tokens")
    rows = stash_columns(docs, text=clean_text())
    rows = rows.withColumns(
        {"words": find_all(text, WORD_PATTERN), "tokens": find_all(text, TOKEN_PATTERN)}
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(text)
        - F.length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
        "n_dup_lines": let(
            lines, lambda worded: F.size(worded) - F.size(F.array_distinct(worded))
        ),
        "n_repeat_words": _count_repeated_words(words, F.col("windows")),
        "score": _mean_log_ratio(tokens, log_ratios),
    }
    rows = rows.withColumn("windows", _sorted_window_hashes(words)).withColumns(
        measures
    )
    # The other measures stay plain columns, so that they aren't computed for a caller who wants only the verdict.
    rows = (
        with_column_no_pushdown(rows, "found", F.struct(*FILTER_COLUMNS))
        .drop(*FILTER_COLUMNS)
        .select("*", "found.*")
    )
    counts = {name: F.col(name).cast("long") for name in COUNT_COLUMNS}
    score = F.col("score")
    failed = (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    return restore_columns(
        rows,
        **counts,
        base_failed=failed,
        kept=~failed & (score >= min_score),
        score=score,
    )


def drop_poor_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows that :func:`judge` keeps under ratios fitted to ``docs`` themselves, with their columns unchanged."""
    verdicts = score_documents(
        stash_columns(docs, text=F.col("text")), fit_log_ratios(docs, trusted)
    )
    return restore_columns(verdicts.filter("kept"))


def _ngram_buckets(
    tokens: Column, token: Column, at: Column, buckets: int
) -> tuple[Column, Column]:
    """The buckets of a token and of the bigram that it begins. The last token pairs with the end of the text."""
    following = F.coalesce(F.get(tokens, at + 1), F.lit(""))
    return F.pmod(F.hash(token), buckets), F.pmod(F.hash(token, following), buckets)


def _mean_log_ratio(tokens: Column, log_ratios: list[float]) -> Column:
    table = array_literal(log_ratios, "array<double>")

    def both_ratios(token: Column, at: Column) -> Column:
        unigram, bigram = _ngram_buckets(tokens, token, at, len(log_ratios))
        return table[unigram] + table[bigram]

    return array_sum(F.transform(tokens, both_ratios), "double") / F.greatest(
        2 * F.size(tokens), F.lit(1)
    )


def _sorted_window_hashes(words: Column) -> Column:
    """One number per window, its hash above its position, since numbers sort far faster than strings."""

    def number(word: Column, at: Column) -> Column:
        others = (F.get(words, at + step) for step in range(1, WINDOW_WORDS))
        return F.shiftleft(F.hash(word, *others).cast("long"), 32) + at

    return F.sort_array(F.transform(words, number))


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """How many words lie in a repeated window. Windows with equal hashes are compared by their words."""

    def spelled_out(number: Column) -> Column:
        at = number.bitwiseAND(2**32 - 1).cast("int")
        window = F.concat_ws(
            " ", *(F.get(words, at + step) for step in range(WINDOW_WORDS))
        )
        return F.struct(window.alias("words"), at.alias("at"))

    def covered(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda at, nth: F.least(
                    at - F.get(starts, nth - 1), F.lit(WINDOW_WORDS)
                ),
            )
        )

    suspects = F.transform(
        _keep_adjacent_duplicates(windows, lambda number: F.shiftright(number, 32)),
        spelled_out,
    )
    repeats = let(
        F.sort_array(suspects),
        lambda ordered: _keep_adjacent_duplicates(ordered, lambda one: one["words"]),
    )
    return let(F.sort_array(repeats["at"]), covered)


def _keep_adjacent_duplicates(
    ordered: Column, key: Callable[[Column], Column]
) -> Column:
    def has_twin(value: Column, at: Column) -> Column:
        return (key(value) == key(F.get(ordered, at - 1))) | (
            key(value) == key(F.get(ordered, at + 1))
        )

    return F.filter(ordered, has_twin)
