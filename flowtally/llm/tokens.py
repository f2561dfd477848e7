"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Throughout this package, token id columns are binary: little-endian uint32 values, readable with ``np.frombuffer``.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flowtally.llm.batches import sizes_to_offsets, split_words, slice_text_batches

TOKEN_ID_DTYPE = np.dtype("<u4")
# Tuples of (batch slice, flattened token ids, per-text offsets into those ids).
EncodedBatches = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]
# Per-task size limits for the text encoded at once and for the word-to-token-ids cache.
SLICE_BYTES = 8 * 2**20
MEMO_BYTES = 40 * 2**20
WORDS_PER_CALL = 256
# A tokenizer is whitespace-insensitive if encoding this text whole and word by word yields the same ids.
WHITE_SPACE_PROBE = " New  York,\tit's 4 2\n\nof the\r\nend . "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def make_batch_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], EncodedBatches]:
    """Return a function that tokenizes the ``text`` column on executors, which don't need the vocabulary file."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> EncodedBatches:
        # A worker keeps the broadcast value while it runs this job's tasks, so those tasks share one word cache.
        state = broadcast_state.value
        for batch in slice_text_batches(batches, SLICE_BYTES):
            if "encoder" not in state:
                state["encoder"] = Encoder(state["definition"], end_id)
            yield batch, *state["encoder"].encode(batch["text"])
        pa.default_memory_pool().release_unused()

    return encode_batches


class Encoder:
    """Encodes texts without truncation or special tokens, appending ``end_id`` to each.

    If the tokenizer ignores whitespace, a text's ids are the concatenation of its words' ids. Each distinct word is
    then encoded once and cached, which produces the same ids much faster.
    """

    def __init__(self, definition: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.is_wordwise = np.array_equal(
            self._plainly([WHITE_SPACE_PROBE])[0],
            self._plainly(WHITE_SPACE_PROBE.split())[0],
        )
        if self.is_wordwise:
            # Words never contain a newline, so a newline token can delimit the words in one tokenizer call.
            self._tokenizer.add_special_tokens(["\n"])
            self._words = pa.array([], pa.string())
            self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and the per-text offsets into them."""
        ids, offsets = (
            self._word_by_word(texts)
            if self.is_wordwise
            else self._plainly(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _plainly(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        id_arrays = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *id_arrays]
        ), sizes_to_offsets([len(ids) for ids in id_arrays])

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        words, word_offsets = split_words(texts.cast(pa.string()))
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and cache any new words in ``distinct_words``, and return every word's cache index."""
        # Build the hash table on the input words, since one built on the cache would be many times the cache's size.
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses], new_words = len(self._words) + np.arange(
            len(misses)
        ), distinct_words.take(misses)
        new_ids = self._ids_of_words(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        return cache_indices

    def _ids_of_words(self, words: list[str]) -> pa.Array:
        chunk_starts = range(0, len(words), WORDS_PER_CALL)
        ids, _ = self._plainly(
            [
                "\n".join(words[start : start + WORDS_PER_CALL]) + "\n"
                for start in chunk_starts
            ]
        )
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.concatenate([[0], end_offsets]), ids[~is_delimiter]
        )
