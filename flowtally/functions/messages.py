"""Expressions over the raw bytes and positions of topic messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, replacing each invalid sequence with U+FFFD. Nulls are preserved."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 digest of binary columns, so that payloads can be compared without shuffling them.

    The hash input is length-prefixed, with -1 for null, so different column values never produce the same input.
    """
    lengths = F.concat_ws(
        ":", *(F.coalesce(F.length(name), F.lit(-1)) for name in columns), F.lit("")
    )
    values = (F.coalesce(name, F.lit(b"")) for name in columns)
    return F.unhex(F.sha2(F.concat(lengths.cast("binary"), *values), 256))


def draw(seed: int, *key_columns: str) -> Column:
    """Return a uniform pseudorandom number in [0, 1), derived deterministically from ``seed`` and ``key_columns``.

    Unlike ``rand``, the result is stable across task retries and changes in batching, and any system that
    supports MD5 can reproduce it.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *key_columns))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / 2**32
