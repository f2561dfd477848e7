import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowtally.llm import queries, tokens
from flowtally.llm.token_records import (
    CorruptRecordError,
    frame_record,
    read_records,
    unframe_record,
    write_records,
)
from flowtally.llm.tokens import TOKEN_ID_DTYPE, Encoder, get_tokenizer_path
from tests.helpers import assert_same_rows, read_input
from tests.llm.corpus import (
    documents,
    encode_token_ids,
    generate_text,
    with_edge_case_rows,
)

FRAGMENTS = (
    st.sampled_from(
        [" ", "\n", " ", "\x1c", "'s", "It", "Σ", "́", "<|endoftext|>", "42"]
    )
    | st.text()
)


@pytest.fixture(scope="module", params=[queries.VOCABULARY_FILE, "byte_bpe_50k.json"])
def encoder(request) -> tuple[Encoder, str]:
    with open(get_tokenizer_path(request.param), encoding="utf-8") as tokenizer_file:
        return Encoder(tokenizer_file.read(), 2), request.param


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.lists(FRAGMENTS).map("".join), min_size=1, max_size=5))
def test_encoder_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder[0].encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(text, 2, encoder[1]) for text in texts
    ]


def test_word_cache_is_enabled_only_when_safe_and_tolerates_eviction(
    encoder, monkeypatch
):
    assert encoder[0].is_wordwise == (encoder[1] == queries.VOCABULARY_FILE)
    monkeypatch.setattr(tokens, "MEMO_BYTES", 0)
    for text in (generate_text(0, 600), generate_text(0, 900)):
        assert encoder[0].encode(pa.array([text]))[0].tolist() == encode_token_ids(
            text, 2, encoder[1]
        )


def test_record_frame_has_length_prefix_and_two_masked_checksums():
    def compute_masked_crc(data: bytes) -> bytes:
        bits = f"{zlib.crc32(data):032b}"
        return struct.pack(
            "<I", (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) & 0xFFFFFFFF
        )

    length = b"\x03" + bytes(7)
    record = frame_record(b"abc")
    assert record == length + compute_masked_crc(length) + b"abc" + compute_masked_crc(
        b"abc"
    )
    assert unframe_record(record) == b"abc"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unframe_record(corrupted)


def test_edge_case_rows_round_trip_in_sorted_or_shuffled_order(spark, tmp_path):
    rows = with_edge_case_rows(
        [*(generate_text(seed, 30) for seed in range(40)), generate_text(0, 100_000)]
    )
    path = f"{tmp_path}/a b"
    write_records(
        documents(spark, rows, "tie start ids"),
        path,
        get_tokenizer_path(queries.VOCABULARY_FILE),
        70_000,
        50_000,
    )
    records = sorted(
        read_records(spark, path).collect(), key=lambda record: record.start
    )
    assert_same_rows(
        [
            (record.doc_id, np.frombuffer(record.ids, TOKEN_ID_DTYPE).tolist())
            for record in records
        ],
        [(doc_id, encode_token_ids(text, 70_000)) for doc_id, text in rows],
    )
    assert [record.doc_id for record in records] == [
        None,
        *sorted(doc_id for doc_id, _ in rows[:-1]),
    ]
    assert [record.start for record in records] == [
        0,
        *accumulate(record.n_tokens for record in records[:-1]),
    ]

    shuffled = read_records(spark, path, shuffle_seed=1).collect()
    assert records != shuffled == read_records(spark, path, shuffle_seed=1).collect()
    assert sorted(shuffled, key=lambda record: record.start) == records


def test_rejects_overwrite_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    docs = documents(spark, [(1, "a text")])
    output_dir = tmp_path / "out"
    tokenizer_path = get_tokenizer_path(queries.VOCABULARY_FILE)
    write_records(docs, str(output_dir), tokenizer_path, 2)
    with pytest.raises(FileExistsError):
        write_records(docs, str(output_dir), tokenizer_path, 2)
    (shard,) = output_dir.glob("*.records")
    # Simulate a partial file left by a failed task attempt, then a truncated shard.
    (output_dir / "shard-000000-lost.records").write_bytes(shard.read_bytes()[:9])
    assert len(read_records(spark, str(output_dir)).collect()) == 1
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="checksums don't match"):
        read_records(spark, str(output_dir)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_records(
        documents(spark, []),
        f"{tmp_path}/out",
        get_tokenizer_path(queries.VOCABULARY_FILE),
        2,
    ).isEmpty()
    assert read_records(spark, f"{tmp_path}/out").collect() == []


def test_query_matches_reference_tokenizer_for_every_document(spark, sample_dir):
    expected, start = [], 0
    for doc in sorted(
        read_input(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = encode_token_ids(doc["text"], 2)
        expected.append(
            (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, TOKEN_ID_DTYPE)))
        )
        start += len(ids)
    assert_same_rows(queries.token_record_files(spark, sample_dir), expected)
