"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores. The weights are learned from labelled pages: if ``p`` is the
fraction of similar tokens inside the content, a word scores ``-log(1 - p)`` and a tag ``log(p)``. Menu words therefore
score near zero and menu tags are heavily penalized, while tags between paragraphs carry almost no penalty.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.columns import (
    hash_sample,
    restore_columns,
    stash_columns,
    clean_text,
)
from flowtally.llm.html_tokens import TEXT, Token, tokenize
from flowtally.plans.reuse import materialize

# A token's attributes, ordered from general to specific. There are fewer than a thousand distinct features.
Feature = tuple[str, ...]
# Maps each feature and each of its prefixes to (content token count, total token count).
FeatureCounts = Mapping[Feature, tuple[int, int]]
# Prior content probabilities, chosen so that one tag's penalty cancels the score of three words.
PRIOR_SHARES = {"word": 0.5, "tag": 0.125}


def label_by_markup(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Sample up to ``max_pages`` pages by hash, and label those with an ``<article>`` or ``<main>`` element.

    Returns the columns ``html``, ``content_start`` and ``content_end``; the last two are code point offsets.
    """

    @F.arrow_udf("content_start bigint, content_end bigint")
    def find_regions(htmls: pa.Array) -> pa.Array:
        regions = [_find_marked_region(tokenize(html.as_py())) for html in htmls]
        return pa.array(
            regions, pa.struct({"content_start": pa.int64(), "content_end": pa.int64()})
        )

    sample = hash_sample(pages.select(clean_text("html").alias("html")), max_pages)
    return materialize(
        sample.select("html", F.inline(F.array(find_regions("html"))))
    ).dropna()


def fit_weights(labelled_pages: DataFrame) -> FeatureCounts:
    """Count content and total tokens per feature, from pages in the format returned by :func:`label_by_markup`.

    Each page is also counted as if it had no article markup, so the weights generalize to pages without it.
    Rows containing nulls are ignored.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        total_counts = Counter()
        for batch in batches:
            for html, start, end in zip(*batch.to_pydict().values()):
                tokens = tokenize(html)
                for has_sections in {_has_sections(tokens), False}:
                    for token in tokens:
                        feature = _get_token_feature(token, has_sections)
                        total_counts[feature] += token.size
                        content_counts[feature] += token.size * (
                            start <= token.offset < end
                        )
        if total_counts:
            yield pa.record_batch(
                {
                    "feature": list(total_counts),
                    "content": [*content_counts.values()],
                    "seen": [*total_counts.values()],
                }
            )

    pages = labelled_pages.select("html", "content_start", "content_end").dropna()
    counts = pages.mapInArrow(
        count_features, "feature array<string>, content bigint, seen bigint"
    )
    prefixes = F.explode(
        F.transform("feature", lambda _, i: F.slice("feature", 1, i + 1))
    )
    totals = (
        counts.withColumn("feature", prefixes)
        .groupBy("feature")
        .sum("content", "seen")
        .collect()
    )
    return {
        tuple(feature): (content_count, total_count)
        for feature, content_count, total_count in totals
    }


def extract_text(pages: DataFrame, evidence: FeatureCounts) -> DataFrame:
    """Add a ``text`` column with the main content extracted from each page's full ``html``. Requires no shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed and joined
    with newlines. Boilerplate inside the content, such as ads and forms, is removed. Ties go to the earliest
    span. The text is empty if the page is null or has no visible words outside boilerplate.
    """

    @F.arrow_udf("string")
    def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_weight = cache(partial(token_weight, evidence))

        def extract_page(html: str) -> str:
            tokens = tokenize(html)
            has_sections = _has_sections(tokens)
            scores = (
                token.size * get_weight(_get_token_feature(token, has_sections))
                for token in tokens
            )
            return _render_text(tokens[find_max_subarray(scores)])

        for htmls in batches:
            yield pa.array(
                (extract_page(html.as_py()) for html in htmls),
                pa.string(),
                size=len(htmls),
            )

    return restore_columns(
        stash_columns(pages, text=extract_main_text(clean_text("html"))),
        text=F.col("text"),
    )


def token_weight(evidence: FeatureCounts, feature: Feature) -> float:
    """Return the score of one word or tag. Rare or unseen features back off to their more general prefixes."""
    probability = PRIOR_SHARES[feature[0]]
    for length in range(1, len(feature) + 1):
        content_count, total_count = evidence.get(feature[:length], (0, 0))
        probability = (content_count + probability) / (total_count + 1)
    probability = min(max(probability, 1e-4), 1 - 1e-4)
    return -math.log(1 - probability) if feature[0] == "word" else math.log(probability)


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice with the maximum sum (Kadane's algorithm), or an empty slice if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_slice = slice(start, i + 1)
            best_sum = current_sum
    return best_slice


def _get_token_feature(token: Token, has_sections: bool) -> Feature:
    """Build a token's feature. All sections are treated alike, so the subarray search decides how many to include."""
    context = token.context
    zone = (
        "unmarked" if not has_sections else "marked" if context.section else "outside"
    )
    link = "link" if context.in_link else "no link"
    role = "furniture" if context.furniture else "body"
    return "word" if token.kind == TEXT else "tag", zone, link, role, token.kind


def _iter_content_tokens(tokens: list[Token]) -> Iterator[Token]:
    return (
        token
        for token in tokens
        if token.kind == TEXT and token.size and not token.context.furniture
    )


def _has_sections(tokens: list[Token]) -> bool:
    return any(token.context.section for token in _iter_content_tokens(tokens))


def _find_marked_region(tokens: list[Token]) -> tuple[int | None, int | None]:
    """Return the offsets of the run of marked sections with the most words. Only words outside sections end a run."""
    runs = groupby(
        _iter_content_tokens(tokens), lambda token: bool(token.context.section)
    )
    marked_runs = (list(run) for is_marked, run in runs if is_marked)
    longest_run = max(
        marked_runs, key=lambda run: sum(token.size for token in run), default=None
    )
    return (
        (longest_run[0].offset, longest_run[-1].offset + 1)
        if longest_run
        else (None, None)
    )


def _render_text(tokens: list[Token]) -> str:
    blocks = [[]]
    for token in tokens:
        if token.ends_line:
            blocks.append([])
        elif not token.context.furniture:
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
