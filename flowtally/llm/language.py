"""Compression-based language identification.

Each language gets a raw-content Zstandard dictionary of sampled passages. A text compresses well against a
dictionary that shares its words and syllables, so the language with the smallest compressed size is predicted.
"""

from collections.abc import Iterator, Mapping
from operator import itemgetter

import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.columns import restore_columns, stash_columns, clean_text
from flowtally.plans.reuse import with_column_no_pushdown

UNDETERMINED = "und"
LETTER_PATTERN = regex.compile(r"\p{L}")
PASSAGE_BYTES = 512
# Texts are compressed in chunks of this size. Larger chunks would act as their own dictionary and shrink the margins.
CHUNK_BYTES = 2048
# Negative levels skip entropy coding, so compressed sizes differ only by dictionary matches.
COMPRESSION_LEVEL = -1
ZSTD_MATCH_PARAMS = {"min_match": 4, "hash_log": 17, "window_log": 20}
# Maps ASCII digits, punctuation and symbols to spaces, since they are not language-specific.
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
PREDICTION_SCHEMA = "best_lang string, margin double"


def fit_dictionaries(
    labelled_df: DataFrame, passages: int = 1024, max_languages: int = 256
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from at most ``passages`` 512-byte passages sampled from all of its texts.

    Each passage is hashed to one of ``passages`` slots, and each slot keeps the passage with the smallest hash. The
    sample is therefore independent of partitioning and unaffected by duplicate texts. Rows with a null ``lang`` or
    no letters are ignored. Raises ``ValueError`` if there are more than ``max_languages`` languages, which bounds
    the total dictionary size. Languages are ordered by amount of text, descending.
    """

    def sample_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[tuple[str, int], tuple[int, bytes]] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for passage in _chunk_text(text.as_py(), PASSAGE_BYTES):
                    passage_hash, slot = divmod(
                        xxhash.xxh3_64_intdigest(passage) >> 1, passages
                    )
                    if (lang, slot) not in slots or passage_hash < slots[lang, slot][0]:
                        slots[lang, slot] = passage_hash, passage
        if slots:
            columns = zip(*(key + value for key, value in slots.items()))
            yield pa.record_batch(
                dict(zip(["lang", "slot", "ticket", "passage"], columns))
            )

    texts = labelled_df.filter(F.isnotnull("lang")).select(
        "lang", clean_text().alias("text")
    )
    candidates = texts.mapInArrow(
        sample_passages, "lang string, slot bigint, ticket bigint, passage binary"
    )
    sample = (
        candidates.groupBy("lang", "slot")
        .agg(F.min("ticket"), F.min_by("passage", "ticket"))
        .toDF(*candidates.columns)
    )
    # A language with more passages fills more slots and has smaller minimum hashes.
    content = F.sort_array(F.collect_list(F.struct("slot", "passage")))["passage"]
    by_language = sample.groupBy("lang").agg(
        content, -F.count("*"), F.sum(F.col("ticket").cast("decimal(19,0)"))
    )
    language_rows = by_language.take(max_languages + 1)
    if len(language_rows) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return {
        lang: b"".join(chunks)
        for lang, chunks, *_ in sorted(
            language_rows, key=lambda row: (row[2:], row.lang)
        )
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``best_lang``, ``margin`` and ``language`` to each row of ``docs``, based only on that row's full text.

    ``margin`` (0 to 1) is the fraction by which the best language's compressed size beats the next smallest,
    including a baseline with no dictionary. ``language`` is ``best_lang`` if the margin is at least ``min_margin``,
    and ``und`` otherwise. Ties go to the language listed first, with margin 0. Both language columns are ``und`` if
    the text is null or has no letters, or if ``dictionaries`` is empty.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in dictionaries_bc.value.items()
        }
        baseline = _build_compressor(None)
        for texts in batches:
            predictions = [
                _predict_language(text.as_py(), compressors, baseline) for text in texts
            ]
            yield pa.array(
                predictions,
                pa.struct({"best_lang": pa.string(), "margin": pa.float64()}),
            )

    df = with_column_no_pushdown(
        stash_columns(docs, result=predict(clean_text())), "guess", F.col("result")
    )
    best_lang = F.col("guess.best_lang")
    margin = F.col("guess.margin")
    language = F.when(margin >= min_margin, best_lang).otherwise(UNDETERMINED)
    return restore_columns(df, best_lang=best_lang, margin=margin, language=language)


def _chunk_text(text: str, chunk_bytes: int) -> list[bytes]:
    """Return the text's lowercased words as UTF-8 chunks of ``chunk_bytes`` bytes, or ``[]`` if it has no letters."""
    if not LETTER_PATTERN.search(text):
        return []
    content = b" ".join(
        [b"", *text.lower().encode().translate(LETTERS_ONLY_TABLE).split(), b""]
    )
    return [
        content[start : start + chunk_bytes]
        for start in range(0, len(content), chunk_bytes)
    ]


def _build_compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, **ZSTD_MATCH_PARAMS
    )
    dictionary = None
    if content:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: str,
    compressors: Mapping[str, zstandard.ZstdCompressor],
    baseline: zstandard.ZstdCompressor,
) -> tuple[str, float]:
    chunks = _chunk_text(text, CHUNK_BYTES)
    if not chunks or not compressors:
        return UNDETERMINED, 0.0

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(chunk)) for chunk in chunks)

    (best_size, best_lang), *others = sorted(
        zip(map(compressed_size, compressors.values()), compressors), key=itemgetter(0)
    )
    second_best_size = min([compressed_size(baseline), *(size for size, _ in others)])
    return best_lang, max(0.0, 1 - best_size / second_best_size)
