import math
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from flowtally.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    tempered_weights,
)
from tests.helpers import settings
from tests.llm.corpus import documents, generate_text, with_edge_case_rows


@pytest.fixture
def corpus(spark):
    """Return 9,000 long web documents, 500 short books and 500 short documents with a null source."""
    source = F.when(F.col("id") < 9000, "web").when(F.col("id") < 9500, "books")
    return spark.range(10_000).select(
        F.col("id").alias("doc_id"),
        F.lit("same text").alias("text"),
        source.alias("source"),
        F.when(source == "web", 100).otherwise(20).alias("tokens"),
    )


def poisson_pmf(count: int, mean: float) -> float:
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    cases = [
        (probability, mean)
        for mean in (1e-6, 0.3, 1.0, 7.5, 2000.0)
        for probability in (1e-9, 0.1, 0.5, 0.9, 1 - 1e-7)
    ]
    df = spark.createDataFrame(cases, "chance double, mean double")
    for probability, mean, count in df.select(
        "*", poisson_quantile(df.chance, df["mean"])
    ).collect():
        assert count == bisect_left(
            list(accumulate(poisson_pmf(count, mean) for count in range(3000))),
            probability,
        )


def test_poisson_sampling_matches_source_weights(corpus):
    mixed = mix_sources(
        corpus, fixed_weights({"web": 2, "books": 1, None: 1, "absent": 9}), epochs=2
    ).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 10_000, "books": 5000, None: 5000}, rel=0.05
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert {(row.doc_id, row.copy) for row in mixed} == {
        (doc, copy) for doc in copy_counts for copy in range(copy_counts[doc])
    }
    empirical_pmf = [
        sum(copy_counts[doc_id] == count for doc_id in range(9000)) / 9000
        for count in range(5)
    ]
    assert empirical_pmf == pytest.approx(
        [poisson_pmf(count, 10 / 9) for count in range(5)], abs=0.02
    )


def test_supports_tempered_weights_by_token_count(corpus):
    mixed = mix_sources(corpus, tempered_weights(0), size=F.col("tokens"))
    assert [
        tokens for _, tokens in mixed.groupBy("source").sum("tokens").collect()
    ] == pytest.approx([920_000 / 3] * 3, rel=0.06)


def test_shuffle_order_is_global_and_depends_only_on_seed(spark, corpus):
    mixed = mix_sources(corpus, tempered_weights()).collect()
    assert mixed == sorted(mixed, key=lambda row: row.shuffle_key)
    assert len({row.source for row in mixed[:100]}) == 3
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert mix_sources(corpus.repartition(7), tempered_weights()).collect() == mixed
    assert mix_sources(corpus, tempered_weights(), seed=1).collect() != mixed


def test_upsamples_single_document_source_to_target_weight(corpus):
    docs = corpus.withColumn(
        "source", F.when(F.col("doc_id") == 0, "rare").otherwise(F.col("source"))
    )
    mixed = mix_sources(docs, fixed_weights({"rare": 1, "web": 1, "books": -1}))
    source_counts = dict(mixed.groupBy("source").count().collect())
    assert source_counts == pytest.approx({"rare": 5000, "web": 5000}, rel=0.06)


@pytest.mark.usefixtures("as_if_huge")
def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = with_edge_case_rows(["first", generate_text(0, 20_000)])
    docs = documents(spark, rows, "rate draw size weight first copy aside_text a.b")
    mixed = mix_sources(
        docs.withColumn("source", F.lit(None).cast("string")),
        tempered_weights(),
        epochs=20,
    ).collect()
    assert {(row.doc_id, row.text) for row in mixed} == set(rows)
    assert set(Counter(row.copy for row in mixed if row.doc_id == 0).values()) == {2}
    assert all(row.rate == {"extra": "rate"} for row in mixed)


def test_empty_input_or_weights_return_no_rows(corpus):
    assert mix_sources(corpus.limit(0), tempered_weights()).collect() == []
    assert mix_sources(corpus, fixed_weights({})).collect() == []
