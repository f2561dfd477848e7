import math
import re
from collections import Counter
from random import Random

import pytest

from flowtally.llm import quality, queries
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    make_df,
    get_query_plan,
    read_input,
)
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    generate_text,
    with_edge_case_rows,
    split_words,
)

IDS_SCHEMA = "doc_id bigint"
BASE_METRIC_COLUMNS = ["doc_id", *quality.COUNT_COLUMNS, "base_failed"]


def reference_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_metrics_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "b\t",
        "ab ",
        "A\n",
        "#<\U0001f600> ",
        "\n",
        " \n",
        "c\r\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    texts += [
        generate_text(0, 49),
        generate_text(0, 50),
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}",
        f"{generate_text(3, 90_000)} " * 2,
    ]
    rows = with_edge_case_rows(texts)
    scored = quality.score_documents(
        documents(spark, rows, "row words tokens found score"), [0.0]
    )
    assert scored.columns[:7] == [
        "doc_id",
        "text",
        "row",
        "words",
        "tokens",
        "found",
        "score",
    ]
    assert_same_rows(
        scored.select(*BASE_METRIC_COLUMNS),
        [reference_base_metrics(*row) for row in rows],
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, [*tokens[1:], ""])]

    texts = ["the cat sat on the mat.", "the dog sat.", "buy!!! buy!!! the cat!!!"]
    target, raw = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    log_ratios = {
        ngram: math.log(
            (target[ngram] + 2) / (raw[ngram] * target.total() / raw.total() + 2)
        )
        for ngram in raw
    }
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]

    docs = documents(spark, list(enumerate(texts)))
    fitted_ratios = quality.fit_log_ratios(
        docs, make_df(spark, [(0,), (1,), (1,), (None,), (99,)], IDS_SCHEMA)
    )
    scored = collect_dicts(
        quality.score_documents(docs, fitted_ratios, min_score=0, min_words=1).orderBy(
            "doc_id"
        )
    )
    assert [row["score"] for row in scored] == pytest.approx(expected, abs=1e-4)
    assert [row["kept"] for row in scored] == [True, True, False]


def test_predictions_match_held_out_labels(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored = quality.score_documents(
        docs,
        quality.fit_log_ratios(
            docs, quality.get_trusted_ids(labels.filter("doc_id % 2 = 0"))
        ),
    )
    assert_no_python_udfs(scored)
    assert "Exchange" not in get_query_plan(scored)
    held_out = scored.filter("NOT base_failed").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert_same_rows(
        held_out.select("quality", "kept").distinct(), [(0, False), (1, True)]
    )


def test_query_computes_base_metrics_for_every_document(spark, sample_dir):
    expected = [
        reference_base_metrics(doc["doc_id"], doc["text"])
        for doc in read_input(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.quality_verdicts(spark, sample_dir).select(*BASE_METRIC_COLUMNS),
        expected,
    )


def test_filter_plan_prunes_unused_metrics(spark, sample_dir):
    scored = quality.score_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), [0.0]
    )
    assert quality.SYMBOL_PATTERN in get_query_plan(scored)
    filter_plan = get_query_plan(scored.filter("kept").select("doc_id", "text"))
    assert (
        quality.SYMBOL_PATTERN not in filter_plan
        and filter_plan.count("regexp_extract_all") == 2
    )


def test_trusted_ids_exclude_documents_with_any_low_quality_or_toxic_label(spark):
    labels = [
        (1, 1, 0),
        (2, 1, None),
        (3, None, 0),
        (4, 1, 1),
        (5, 1, 0),
        (5, 0, 0),
        (1, None, None),
    ]
    assert_same_rows(
        quality.get_trusted_ids(
            make_df(spark, labels, "doc_id bigint, quality int, toxic int")
        ),
        [(1,), (2,)],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(0, 60)), (2, None)]],
    ids=["no documents", "two documents"],
)
def test_only_base_rules_apply_without_trusted_ids(spark, rows):
    filtered = quality.drop_poor_documents(
        documents(spark, rows, "kept score"), make_df(spark, [], IDS_SCHEMA)
    )
    assert filtered.collect() == [
        (*row, {"extra": "kept"}, {"extra": "score"}) for row in rows[:1]
    ]
