"""Queries that run each corpus operator on a full table in a data directory. All take ``(spark, data_dir)``.

They return digests and counts instead of long texts and token ids, so results are cheap to store and compare.
Where a query can be expressed in plain SQL, the SQL is stored next to this file and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm import (
    html_text,
    language,
    mixing,
    packing,
    privacy,
    quality,
    token_records,
    vector_search,
)
from flowtally.llm.inputs import read_table
from flowtally.llm.line_dedup import dedup_lines
from flowtally.llm.near_dedup import find_near_duplicate_groups
from flowtally.llm.tokens import get_tokenizer_path
from flowtally.sources.scratch import new_scratch_path

VOCABULARY_FILE = "word_bpe_49k.json"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a digest of the remaining text."""
    docs = dedup_lines(
        read_table(spark, data_dir, "documents"), min_chars=20, min_docs=3
    )
    return docs.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, return the top 10 other embeddings by fixed-point inner product."""
    vector = vector_search.to_fixed_point(F.col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return vector_search.top_k(
        vector_search.build_index(vectors),
        vectors.filter(F.col("vec_id") % 100 == 0),
        k=10,
    )


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back and return each one's token offset, length and checksum."""
    path = new_scratch_path(spark, "records")
    token_records.write_records(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(VOCABULARY_FILE),
        end_id=2,
    )
    records = token_records.read_records(spark, path)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality score and filter result, using documents labelled good as the target."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored_docs = quality.score_documents(
        docs, quality.fit_log_ratios(docs, quality.get_trusted_ids(labels))
    )
    return scored_docs.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2048 tokens and return the position of each chunk."""
    chunks = packing.chunk_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(VOCABULARY_FILE),
        end_id=0,
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus. ``rejected`` flags low margins."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return language.identify_language(
        docs, language.fit_dictionaries(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% Jaccard threshold on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), min_percent=85
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of its PII spans, and all PII and disclosing-term spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return privacy.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in privacy.DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*privacy.DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of about the same size, with each source weighted by the square root of its size."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), mixing.tempered_weights(0.5)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights fitted on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    texts = html_text.extract_text(
        pages, html_text.fit_weights(html_text.label_by_markup(pages))
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
