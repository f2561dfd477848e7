"""Test payload formats against Python's built-in parsers. All payloads, including corrupted ones, are synthetic."""

import json
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowtally import Monitor
from flowtally.functions.json_payloads import JSON
from flowtally.functions.protobuf_payloads import ProtobufFormat
from flowtally.jobs.ingest import decode_topic
from flowtally.operators import records
from flowtally.operators.definitions import ROUTE_SCHEMA
from flowtally.queries.topics import encode_records
from flowtally.schemas import (
    CLIENT_COLUMNS,
    ENVELOPE_SCHEMA,
    LOG_SCHEMA,
    RECORD_FIELDS,
    TEXT_FIELDS,
)
from flowtally.sources.topics import FileTopics
from flowtally.streaming.regeneration import (
    MonitorRegenerationJob,
    SharedRegenerationJob,
)
from tests.awkward_tables import INVALID_PAYLOADS
from tests.helpers import (
    add_parquet_file,
    assert_same_rows,
    collect_dicts,
    make_envelope,
    make_df,
    make_log_row,
    get_query_plan,
    read_input,
)

LAYOUT = ProtobufFormat(
    {name: number for number, name in enumerate(RECORD_FIELDS, start=1)},
    {"PRODUCER": 0, "CONSUMER": 1},
    b"\xf6",
)
EDGE_CASE_JSON = [
    "{}",
    ' \t{"topic":"a"}\r\n',
    "﻿{}",
    "{},{}",
    "{}]}",
    '{}],"objects":[{},{}',
    "{'topic':'a'}",
    '{"topic":"a",}',
    '{"x":NaN}',
    '{"x":01}',
    '{"x":"\\q"}',
    '{"topic":"a\t,"x":1}',
    '{"topic":"a"/**/}',
    '{"\\u0074opic":"escaped name"}',
    '{"Topic":5,"error":"x","objects":1,"_seal":{"a":[]}}',
    '{"topic":"first","topic":"last"}',
    '{"topic":5,"topic":"last"}',
    '{"x":{"a":1,"a":2}}',
    '{"topic":{"a":1,"a":2}}',
    '{"msg_count":{"a":1,"a":2}}',
    '{"topic":"17","client_id":"true","group_id":"[1]","session_id":"a\\n{"}',
    '{"topic":1e999}',
    '{"topic":-0.5E-3}',
    '{"topic":false}',
    '{"msg_count":""}',
    '{"msg_count":true}',
    '{"msg_count":2.0}',
    '{"msg_count":1e2}',
    '{"msg_count":-0}',
    '{"msg_count":-9223372036854775808}',
    '{"msg_count":-9223372036854775809}',
    '{"msg_count":"many","x":[1,}',
]


def reference_decode(payload: bytes | None) -> tuple[str | None, dict]:
    """Decode with Python's JSON parser, returning ``(None, fields)`` if valid or ``(reason, {})`` if invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    if not payload:
        return "empty", {}
    try:
        fields = json.loads(payload.decode(), parse_constant=reject_constant)
    except UnicodeDecodeError:
        return "not_utf8", {}
    except ValueError:
        return "not_object", {}
    if not isinstance(fields, dict):
        return "not_object", {}
    count = fields.get("msg_count")
    has_valid_count = count is None or (
        type(count) is int and -(2**63) <= count < 2**63
    )
    has_valid_text_fields = all(
        isinstance(fields.get(name), str | None) for name in TEXT_FIELDS
    )
    return (
        (None, fields)
        if has_valid_count and has_valid_text_fields
        else ("bad_field", {})
    )


def decoded(spark, payloads, payload_format=JSON):
    return records.decode(
        make_df(
            spark,
            [make_envelope(*pair) for pair in enumerate(payloads)],
            ENVELOPE_SCHEMA,
        ),
        payload_format,
    )


def generate_mutated_payloads(count: int) -> list[bytes]:
    """Return ``count`` variants of a valid payload, each with one to three replacements, insertions or deletions."""
    rng = Random(0)
    tokens = [b"", *(bytes([byte]) for byte in b'"\\{}[],:1.-e \n'), b"null", b"\xc3"]
    results = []
    for _ in range(count):
        payload = b'{"topic":"12","tags":{"a":[1,"\\n"]},"group_id":null,"client_id":"\xc3\xa9","msg_count":34}'
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.choice([0, 1, 1, 4]) :]
            )
        results.append(payload)
    return results


def test_json_decoding_matches_python_reference(spark):
    payloads = [
        *INVALID_PAYLOADS,
        *(text.encode() for text in EDGE_CASE_JSON),
        *generate_mutated_payloads(20_000),
    ]
    rows = collect_dicts(decoded(spark, payloads))
    assert len(rows) == len(payloads)
    for row in rows:
        reason, fields = reference_decode(row["payload"])
        assert row["reason"] == reason, row["payload"]
        if reason is None:
            expected = {name: fields.get(name) for name in RECORD_FIELDS}
            expected |= {name: expected[name] or "" for name in CLIENT_COLUMNS}
            assert {name: row[name] for name in RECORD_FIELDS} == expected


def test_reencoding_preserves_unknown_json_fields(spark):
    unknown_fields = {
        "note": 'a "b"\n\U0001f600',
        "n": None,
        "big": 10**30,
        "text": "17",
        "tags": {"topic": [1.5, True, {}]},
    }
    payloads = [
        json.dumps({"topic": "t", **unknown_fields}).encode(),
        b"{}",
        b'{"x":1,"x":2}',
    ]
    encoded = collect_dicts(
        records.encode(records.accepted(decoded(spark, payloads))).orderBy("log_offset")
    )
    client_defaults = dict.fromkeys(CLIENT_COLUMNS, "")
    expected = [
        {**client_defaults, "topic": "t", **unknown_fields},
        client_defaults,
        {**client_defaults, "x": 2},
    ]
    assert [json.loads(row["payload"]) for row in encoded] == expected


def test_all_valid_payloads_preserve_unknown_fields(spark):
    def extract_unknown_fields(payload: bytes) -> list:
        fields = json.loads(
            payload, object_pairs_hook=list, parse_float=str, parse_int=str
        )
        return [field for field in fields if field[0] not in RECORD_FIELDS]

    payloads = [
        *(text.encode() for text in [*EDGE_CASE_JSON, "{ }"]),
        *generate_mutated_payloads(5000),
    ]
    encoded = collect_dicts(records.encode(records.accepted(decoded(spark, payloads))))
    assert len(encoded) > 500
    assert all(
        extract_unknown_fields(row["payload"])
        == extract_unknown_fields(payloads[row["log_offset"]])
        for row in encoded
    )


@pytest.mark.parametrize(
    "is_shared", [False, True], ids=["one monitor", "all monitors"]
)
def test_regeneration_preserves_unknown_fields_byte_for_byte(
    spark, tmp_path, is_shared
):
    leading_fields = (
        b'"tags":{"a":1,"a":[2,{"topic":"},"}], "topic":"\\u00e9\\\\"},"n":5'
    )
    trailing_fields = (
        b'"huge":1e400,"one":1.0,"yes":true,"long":'
        + b"9" * 43
        + b',"many":['
        + b"0," * 30_000
        + b"0]"
    )
    payload = b'{%b,"cluster_id":"c","client_type":"PRODUCER","topic":"t",%b}' % (
        leading_fields,
        trailing_fields,
    )
    topics = FileTopics(
        spark,
        add_parquet_file(tmp_path / "in", [make_envelope(1, payload)], ENVELOPE_SCHEMA),
    )
    job_dir = tmp_path / "job"
    if is_shared:
        job = SharedRegenerationJob(
            topics,
            make_df(spark, [("m", "source", "c", "PRODUCER", "t", "t")], ROUTE_SCHEMA),
            job_dir,
        )
    else:
        job = MonitorRegenerationJob(
            topics, Monitor.parse("m", "c:PRODUCER:t", "c:CONSUMER:t"), job_dir
        )
    known_fields = b'"cluster_id":"m","cluster_name":"m","client_type":"PRODUCER","topic":"t","session_id":"m:source:0:1"'
    assert_same_rows(
        job.catch_up().written().select("payload"),
        [(b"{%b,%b,%b}" % (leading_fields, trailing_fields, known_fields),)],
    )


def test_protobuf_regeneration_produces_expected_bytes(spark, tmp_path):
    original = (
        b"\xf6"
        + b"\x0a\x01c"
        + b"\x22\x01x"
        + b"\x48\x07"
        + b"\x22\x01u"
        + b"\x40\x96\x01"
    )
    topics = FileTopics(
        spark,
        add_parquet_file(
            tmp_path / "in",
            [make_envelope(1, original), make_envelope(2, original[:-1])],
            ENVELOPE_SCHEMA,
        ),
    )
    monitor = Monitor.parse("m", "c:PRODUCER:t", "c:PRODUCER:u", "u=t")
    job = MonitorRegenerationJob(
        topics, monitor, tmp_path / "job", payload_format=LAYOUT
    ).catch_up()
    labels = (
        b"\x0a\x01m"
        + b"\x12\x01m"
        + b"\x18\x01"
        + b"\x22\x01t"
        + b"\x2a\x01m"
        + b"\x32\x01m"
    )
    expected_payload = (
        b"\xf6" + labels + b"\x3a\x0am:sink:0:1" + b"\x40\x96\x01" + b"\x48\x07"
    )
    assert_same_rows(
        job.written().select("payload", "msg_count"), [(expected_payload, 150)]
    )
    assert_same_rows(
        job.quarantine.read().select("log_offset", "reason"), [(2, "malformed")]
    )
    assert "BatchEvalPython" not in get_query_plan(job.written())


def test_record_ids_are_unique_per_partition_and_offset(spark):
    def get_record_ids(*positions: tuple[int, int]) -> set[int]:
        envelopes = make_df(
            spark,
            [
                make_envelope(offset, b"{}", partition_no=partition)
                for partition, offset in positions
            ],
            ENVELOPE_SCHEMA,
        )
        return {
            row.record_id
            for row in records.to_log_rows(
                records.decode(envelopes), F.col("ts")
            ).collect()
        }

    assert (
        len(get_record_ids((0, 0), (0, 2**44 - 1), (1, 0), (2**20 - 1, 2**44 - 1))) == 4
    )
    for position in [(0, 2**44), (0, -1), (2**20, 0)]:
        with pytest.raises(Exception, match="doesn't fit into a record id"):
            get_record_ids(position)


RECORD_STRATEGY = st.fixed_dictionaries(
    {
        **{
            name: st.text() if name in CLIENT_COLUMNS else st.none() | st.text()
            for name in TEXT_FIELDS
        },
        "client_type": st.sampled_from(["PRODUCER", "CONSUMER"]),
        "msg_count": st.none() | st.integers(-(2**63), 2**63 - 1),
    }
)


@pytest.mark.parametrize("payload_format", [JSON, LAYOUT], ids=["json", "protobuf"])
@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(originals=st.lists(RECORD_STRATEGY, min_size=10, max_size=30))
def test_encode_decode_round_trip(spark, payload_format, originals):
    log = make_df(
        spark,
        [
            {**make_log_row(record_id, "::"), **record}
            for record_id, record in enumerate(originals)
        ],
        LOG_SCHEMA,
    )
    envelopes = records.encode(
        records.with_envelope_columns(log), payload_format=payload_format
    )
    round_tripped = records.decode(envelopes, payload_format).orderBy("log_offset")
    assert (
        collect_dicts(records.accepted(round_tripped).select(*RECORD_FIELDS))
        == originals
    )


def test_unknown_protobuf_fields_pass_through_unchanged(spark):
    known_fields = b"\x18\x01" + b"\x22\x01t" + b"\x40\x96\x01"
    unknown_fields = (
        b"\x48\x07" + b"\x51" + bytes(8) + b"\x82\x01\x02\xff\xfe" + b"\x5d" + bytes(4)
    )
    accepted = records.accepted(
        decoded(spark, [b"\xf6" + unknown_fields + known_fields], LAYOUT)
    )
    assert_same_rows(
        accepted.select(*CLIENT_COLUMNS, "client_id", "msg_count"),
        [("", "CONSUMER", "t", None, 150)],
    )
    encoded = records.encode(accepted, payload_format=LAYOUT)
    assert_same_rows(
        encoded.select("payload"),
        [(b"\xf6" + b"\x0a\x00" + known_fields + unknown_fields,)],
    )


def test_invalid_protobuf_payloads_have_rejection_reason(spark):
    reasons = {
        None: "empty",
        b"\x22\x01t": "malformed",
        b"\xf6\x22\x05t": "malformed",
        b"\xf6\x40\x96": "malformed",
        b"\xf6\x20\x01": "malformed",
        b"\xf6\x00\x01": "malformed",
        b"\xf6\x22\x01\xff": "not_utf8",
        b"\xf6": None,
    }
    assert_same_rows(
        decoded(spark, reasons, LAYOUT).select("payload", "reason"), reasons.items()
    )


def test_decode_topic_accepts_or_quarantines_every_envelope(spark, tmp_path):
    rows = [
        make_envelope(1, b'{"topic":"t"}'),
        make_envelope(2, b"{bad"),
        make_envelope(2, b"{bad"),
        make_envelope(3, b"{bad", "other"),
    ]
    result = decode_topic(
        FileTopics(spark, add_parquet_file(tmp_path / "in", rows, ENVELOPE_SCHEMA)),
        str(tmp_path / "out"),
    )
    assert_same_rows(result.records.select("log_offset", "topic"), [(1, "t")])
    quarantined = result.quarantine.select(
        "log_offset", "payload", "reason", "times_read"
    )
    assert_same_rows(quarantined, [(2, b"{bad", "not_object", 2)])


def test_strict_decoding_fails_on_invalid_payload_and_writes_no_table(spark, tmp_path):
    topics = FileTopics(
        spark,
        add_parquet_file(tmp_path / "in", [make_envelope(1, b"{}")], ENVELOPE_SCHEMA),
    )
    assert (
        decode_topic(topics, str(tmp_path / "good"), strict=True).records.count() == 1
    )
    add_parquet_file(tmp_path / "in", [make_envelope(2, b"[]")], ENVELOPE_SCHEMA)
    with pytest.raises(Exception, match="partition 0, offset 2 is unfit: not_object"):
        decode_topic(topics, str(tmp_path / "bad"), strict=True)
    assert not list((tmp_path / "bad").glob("outcome=*"))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_encoded_log_preserves_all_values(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_dicts(encode_records(spark, data_dir))
    for row in rows:
        assert json.loads(row["payload"]) == {
            name: row[name] for name in RECORD_FIELDS if row[name] is not None
        }
        row["record_key"] = None if row["msg_key"] is None else row["msg_key"].decode()
    columns = ["record_id", "ts", "record_key", *RECORD_FIELDS]
    actual = [tuple(map(row.get, columns)) for row in rows]
    assert_same_rows(
        actual,
        [
            tuple(map(row.get, columns))
            for row in read_input(data_dir, "monitoring_log")
        ],
    )
