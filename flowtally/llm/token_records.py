"""Read and write tokenized documents as length-delimited binary records, with an offset index for random access.

A directory contains shards in ascending ``doc_id`` order. Each shard has a ``.records`` file and an ``.index`` file::

    record   uint64 length | uint32 masked CRC of length | payload | uint32 masked CRC of payload
    payload  int64 doc_id | bool has_id | uint8 bytes per token id (2 or 4) | token ids
    index    per record: uint64 offset | uint64 size | uint64 token offset within the shard

Numbers are little-endian. The checksum is zlib's CRC-32, rotated and offset so that it stays reliable for data with
an embedded CRC. The Parquet table ``manifest`` lists the shards. Each task attempt writes to a unique file name and
only committed attempts are listed, so orphaned files from a lost executor are never read.
"""

import math
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.llm.batches import SMALL_BATCH_CONF
from flowtally.llm.columns import clean_text
from flowtally.llm.tokens import TOKEN_ID_DTYPE, EncodedBatches, make_batch_encoder
from flowtally.session import unless_set
from flowtally.sources.folders import Folder
from flowtally.sources.tables import read_parquet, write_table

LENGTH = "<Q"
CHECKSUM = "<I"
HEADER = "<q?B"
INDEX_ENTRY = "<QQQ"
MASK_DELTA = 0xA282EAD8
BUFFER_BYTES = 4 * 2**20

SHARD_SCHEMA = "shard int, name string, n_records bigint, n_tokens bigint"
MANIFEST_SCHEMA = f"{SHARD_SCHEMA}, start bigint"
INDEX_SCHEMA = "name string, offset bigint, size bigint, start bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write it as one record under a new ``path``. Return the manifest.

    Each shard covers about ``shard_bytes`` of text. ``path`` must be on a file system shared by the executors and
    supported by Arrow. Null or empty text produces a record with only ``end_id``. Null ids sort first, ties on id
    are broken by text hash, and duplicate rows are all written. An empty table produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    uri = folder.uri
    encode = make_batch_encoder(spark, tokenizer_path, end_id)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_count = max(
        math.ceil(text_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _iter_sequences(encode(batches))
        if first := next(sequences, None):
            yield _write_shard(uri, chain([first], sequences))

    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("tie"), "text"
    )
    sorted_texts = texts.repartitionByRange(
        shard_count, "doc_id", "tie"
    ).sortWithinPartitions("doc_id", "tie")
    shards = sorted_texts.select("doc_id", clean_text().alias("text")).mapInArrow(
        write_partition, SHARD_SCHEMA
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    with unless_set(spark, SMALL_BATCH_CONF):
        return write_table(
            shards.withColumn("start", token_offset), f"{folder.path}/manifest"
        )


def read_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read every record under ``path`` as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``shuffle_seed`` is set, rows are returned in a random order determined only by the seed. Only the index is
    shuffled, and each record is then read at its offset. A corrupt record raises :class:`CorruptRecordError`.
    """
    uri = Folder(spark, path).uri
    manifest = read_parquet(spark, f"{path}/manifest", MANIFEST_SCHEMA)
    shards = manifest.repartitionById(max(1, manifest.count()), "shard")
    if shuffle_seed is None:
        return shards.mapInArrow(
            lambda batches: _batch_documents(
                _fetch_documents(uri, _read_index_entries(uri, batches))
            ),
            DOCUMENT_SCHEMA,
        )
    index = shards.mapInArrow(
        lambda batches: _read_index_entries(uri, batches), INDEX_SCHEMA
    )
    shuffled = index.orderBy(F.xxhash64(F.lit(shuffle_seed), "start"), "start")
    return shuffled.mapInArrow(
        lambda batches: _batch_documents(_fetch_documents(uri, batches)),
        DOCUMENT_SCHEMA,
    )


def frame_record(payload: bytes) -> bytes:
    length = struct.pack(LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    payload = record[
        struct.calcsize(LENGTH) + struct.calcsize(CHECKSUM) : -struct.calcsize(CHECKSUM)
    ]
    if frame_record(payload) != record:
        raise CorruptRecordError(
            "a record's length or checksums don't match its content"
        )
    return payload


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(CHECKSUM, ((crc >> 15 | crc << 17) + MASK_DELTA) % 2**32)


def _iter_sequences(
    encoded_batches: EncodedBatches,
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch, token_ids, offsets in encoded_batches:
        yield from zip(
            batch["doc_id"].to_pylist(),
            (token_ids[start:end] for start, end in pairwise(offsets)),
        )


def _write_shard(
    uri: str, sequences: Iterable[tuple[int | None, np.ndarray]]
) -> pa.RecordBatch:
    """Write this task's ``.records`` and ``.index`` files and return the shard's manifest row."""
    shard_id = TaskContext.get().partitionId()
    name, (fs, root) = f"shard-{shard_id:06d}-{uuid.uuid4().hex}", FileSystem.from_uri(
        uri
    )
    fs.create_dir(root)
    offset = n_records = n_tokens = 0
    with (
        fs.open_output_stream(
            f"{root}/{name}.records", buffer_size=BUFFER_BYTES
        ) as records_file,
        fs.open_output_stream(
            f"{root}/{name}.index", buffer_size=BUFFER_BYTES
        ) as index_file,
    ):
        for doc_id, token_ids in sequences:
            byte_width = 2 if token_ids.max() < 2**16 else 4
            header = struct.pack(HEADER, doc_id or 0, doc_id is not None, byte_width)
            record = frame_record(
                header + token_ids.astype(f"<u{byte_width}").tobytes()
            )
            records_file.write(record)
            index_file.write(struct.pack(INDEX_ENTRY, offset, len(record), n_tokens))
            offset, n_records, n_tokens = (
                offset + len(record),
                n_records + 1,
                n_tokens + len(token_ids),
            )
    totals = {"n_records": [n_records], "n_tokens": [n_tokens]}
    return pa.record_batch(
        {"shard": pa.array([shard_id], pa.int32()), "name": [name], **totals}
    )


def _read_index_entries(
    uri: str, manifest_batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each record's shard ``name``, its ``offset`` and ``size`` in bytes, and its token offset (``start``)."""
    fs, root = FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest_batches):
        with fs.open_input_stream(f"{root}/{shard['name']}.index") as index_file:
            index_bytes = index_file.read()
        if len(index_bytes) != shard["n_records"] * struct.calcsize(INDEX_ENTRY):
            raise CorruptRecordError(
                f"the index of {shard['name']} doesn't list {shard['n_records']} records"
            )
        offsets, sizes, token_offsets = (
            np.frombuffer(index_bytes, "<i8").reshape(-1, 3).T
        )
        names = pa.repeat(shard["name"], len(offsets))
        yield pa.record_batch(
            {
                "name": names,
                "offset": offsets,
                "size": sizes,
                "start": token_offsets + shard["start"],
            }
        )


def _fetch_documents(
    uri: str, index_batches: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(uri)
    for name, entries in groupby(
        chain.from_iterable(batch.to_pylist() for batch in index_batches),
        itemgetter("name"),
    ):
        with fs.open_input_file(f"{root}/{name}.records") as records_file:
            for entry in entries:
                payload = unframe_record(
                    records_file.read_at(entry["size"], entry["offset"])
                )
                doc_id, has_id, byte_width = struct.unpack_from(HEADER, payload)
                token_ids = np.frombuffer(
                    payload, f"<u{byte_width}", offset=struct.calcsize(HEADER)
                ).astype(TOKEN_ID_DTYPE)
                yield {
                    "doc_id": doc_id if has_id else None,
                    "start": entry["start"],
                    "n_tokens": len(token_ids),
                    "ids": token_ids.tobytes(),
                }


def _batch_documents(documents: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )
    buffer, buffered_bytes = [], 0
    for document in documents:
        buffer.append(document)
        buffered_bytes += len(document["ids"])
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
