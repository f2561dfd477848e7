"""Small synthetic corpora with edge-case rows, and reference implementations of shared operator logic."""

import re
from functools import cache
from random import Random
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowtally.llm.inputs import SCHEMAS
from flowtally.llm.queries import VOCABULARY_FILE
from flowtally.llm.tokens import get_tokenizer_path
from flowtally.queries import Query, get_reference_sql
from tests.helpers import assert_same_rows, make_df, get_query_plan

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "É é \U0001f600 İ ΣΑΣ é",
    "a\x00b\x1cc",
    "12 34 !?",
]
ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int, alphabet: str = "aeinorstlh") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def with_edge_case_rows(texts: list[str | None]) -> list[tuple[int | None, str | None]]:
    """Assign sequential IDs to the texts and append edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under an id that is taken"),
        (None, texts[0]),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], conflicting_columns: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with a map column for each name in ``conflicting_columns``."""
    extra_columns = {
        name: F.create_map(F.lit("extra"), F.lit(name))
        for name in conflicting_columns.split()
    }
    return make_df(spark, rows, DOCS_SCHEMA).withColumns(extra_columns).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_token_ids(
    text: str | None, eos_token_id: int, vocabulary: str = VOCABULARY_FILE
) -> list[int]:
    return [
        *_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def assert_matches_sql(spark: SparkSession, query: Query, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(get_reference_sql(query)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert expected.num_rows > 0
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_query_plan(df))
