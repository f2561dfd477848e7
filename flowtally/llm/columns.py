"""Column expressions shared by the operators, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.schemas import quote_identifier

PASSTHROUGH_PREFIX = "aside_"
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def clean_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def fingerprint(text: Column) -> Column:
    """Return a 128-bit hash of ``text``. A 64-bit hash would have collisions in a corpus of billions of texts."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def stash_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add ``temp_cols``, and prefix all input columns to avoid name collisions."""
    return rows.select("*", *temp_cols.values()).toDF(
        *(PASSTHROUGH_PREFIX + name for name in rows.columns), *temp_cols
    )


def restore_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Select the stashed columns, unprefixed. Each of ``result_cols`` replaces a same-named column or is appended."""
    stashed = {
        name.removeprefix(PASSTHROUGH_PREFIX): F.col(quote_identifier(name))
        for name in rows.columns
        if name.startswith(PASSTHROUGH_PREFIX)
    }
    columns = {
        name.lower(): column.alias(name)
        for name, column in [*stashed.items(), *result_cols.items()]
    }
    return rows.select(*columns.values())


def hash_sample(rows: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the smallest hashes. Only hashes are shuffled to find them."""
    row_hash = F.xxhash64(*rows.columns)
    smallest_hashes = (
        rows.select(row_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
    )
    return rows.filter(
        row_hash <= F.lit(smallest_hashes.agg(F.max("draw")).first()[0]).cast("long")
    ).distinct()
