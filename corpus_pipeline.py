"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All stages but the last return the columns of ``docs``. Each result is materialized to shared storage, so
losing an executor only triggers recomputation within one stage. See each operator for how it handles nulls, duplicate
rows and empty tables. Extra columns pass through unchanged until packing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm import line_dedup, mixing, near_dedup, packing, quality
from flowtally.llm.columns import WORD_PATTERN, restore_columns, stash_columns
from flowtally.llm.inputs import read_table
from flowtally.llm.queries import VOCABULARY_FILE
from flowtally.llm.tokens import get_tokenizer_path
from flowtally.plans.reuse import materialize
from flowtally.session import build_session
from flowtally.sources.scratch import new_scratch_path, scratch_scope


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to those marked good in the ``labels`` table."""
    return quality.drop_poor_documents(
        docs, quality.get_trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, keeping each in one, and recompute ``n_chars``.

    A document is dropped only if this removes all of its words, as happens to copies of a heavily duplicated text.
    """
    deduped_df = line_dedup.dedup_lines(
        stash_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_emptied = (F.col("n_dropped") > 0) & ~F.col("text").rlike(WORD_PATTERN)
    return restore_columns(
        deduped_df.filter(~is_emptied),
        text=F.col("text"),
        n_chars=F.length("text").cast("long"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates (80% overlap of five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs, min_percent=80, words_per_shingle=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so that each source's share is proportional to the square root of its size. Copies keep their id."""
    return mixing.mix_sources(docs, mixing.tempered_weights(0.5)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences. Return one row per chunk, with its ``ids``."""
    return packing.pack_chunks(
        packing.chunk_documents(docs, get_tokenizer_path(VOCABULARY_FILE), end_id=0)
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        # Clean up each stage's intermediate tables as soon as its output is written.
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), output_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack the documents of a data folder."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)
