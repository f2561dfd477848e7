from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowtally.plans.reuse import materialize
from flowtally.schemas import ENVELOPE_SCHEMA
from flowtally.sources.folders import Folder
from flowtally.sources.scratch import (
    SHARED_FOLDER_SETTING,
    new_scratch_path,
    scratch_scope,
)
from flowtally.sources.stored import AppendTable
from flowtally.sources.tables import TIMESTAMP_SETTING, stream_parquet, write_parquet
from flowtally.sources.topics import (
    FileTopics,
    KafkaTopics,
    from_kafka,
    open_topics,
    to_kafka,
    deduplicate_replays,
)
from flowtally.streaming.archive import Archive
from tests.helpers import (
    START_TS,
    add_parquet_file,
    assert_same_rows,
    collect_dicts,
    make_envelope,
    make_df,
)

KAFKA_ROW_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key:string,value:binary>>"
)


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first, second = (new_scratch_path(spark, "step") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get(SHARED_FOLDER_SETTING))


def test_scratch_scope_cleans_up_only_its_own_tables_on_failure(spark):
    before_scope_df = materialize(spark.range(1))
    with pytest.raises(ConnectionError), scratch_scope():
        files = materialize(spark.range(1)).inputFiles()
        raise ConnectionError("made-up failure")
    after_scope_df = materialize(spark.range(1))
    assert files and not any(Folder(spark, file).exists() for file in files)
    assert before_scope_df.union(after_scope_df).count() == 2


def test_scratch_path_requires_shared_folder_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="application", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_local_scratch_fallback_leaves_session_config_unchanged(spark):
    context = SimpleNamespace(
        master="local[2]", applicationId="application", getCheckpointDir=lambda: None
    )
    stub_session = SimpleNamespace(
        sparkContext=context, conf={}, _jvm=spark._jvm, _jsc=spark._jsc
    )
    first, second = (
        Folder(spark, new_scratch_path(stub_session, "step")) for _ in range(2)
    )
    assert first.parent.path == second.parent.path
    assert materialize(spark.range(3), first.path).count() == 3
    assert stub_session.conf == {}


def test_write_parquet_records_timestamp_statistics_and_restores_session_config(
    spark, tmp_path
):
    write_parquet(
        make_df(spark, [(START_TS,)], "ts timestamp").coalesce(1), tmp_path / "times"
    )
    (file,) = tmp_path.glob("times/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).statistics.min == START_TS
    assert spark.conf.get(TIMESTAMP_SETTING, None) is None


def test_file_output_is_partitioned_by_topic(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path))
    topics.append(
        make_df(
            spark,
            [make_envelope(1, b"x", "007"), make_envelope(2, b"y", "a/b")],
            ENVELOPE_SCHEMA,
        ),
        "first",
    )
    assert len(list(tmp_path.glob("load=first/topic=*"))) == 2
    assert_same_rows(topics.read("007").select("topic", "payload"), [("007", b"x")])


@pytest.mark.parametrize("layout", ["loads by topic", "plain loads", "loose files"])
def test_stream_can_start_on_empty_source_folder(spark, tmp_path, layout):
    folder = tmp_path / "table"
    row = make_envelope(1, b"x", "t", msg_key=None)
    received_rows = []
    folder.mkdir()
    topics = FileTopics(spark, str(folder))
    stream = (
        stream_parquet(spark, folder, ENVELOPE_SCHEMA)
        if layout == "plain loads"
        else topics.stream("t")
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: received_rows.extend(collect_dicts(batch_df))
    )
    query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    try:
        query.processAllAvailable()
        if layout == "loose files":
            add_parquet_file(folder, [row], ENVELOPE_SCHEMA)
        else:
            table = (
                topics
                if layout == "loads by topic"
                else AppendTable(spark, folder, ENVELOPE_SCHEMA)
            )
            table.append(make_df(spark, [row], ENVELOPE_SCHEMA), "first")
        query.processAllAvailable()
    finally:
        query.stop()
    assert received_rows == [row]


def test_kafka_is_read_from_earliest_offset(spark):
    assert open_topics(
        spark, "kafka://one:9092,two:9092?security.protocol=SSL"
    ).read_options("a", "b") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }


def test_envelopes_convert_to_and_from_kafka_rows(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    envelopes = from_kafka(make_df(spark, [(b"k", b"v", "t", 3, 7, START_TS)], schema))
    assert collect_dicts(envelopes) == [
        make_envelope(7, b"v", "t", partition_no=3, msg_key=b"k")
    ]
    (kafka_row,) = collect_dicts(to_kafka(envelopes, "first"))
    assert [
        (header["key"], len(header["value"])) for header in kafka_row.pop("headers")
    ] == [("send_id", 16)]
    assert kafka_row == {
        "topic": "t",
        "timestamp": START_TS,
        "key": b"k",
        "value": b"v",
    }


@pytest.fixture
def replayed_messages(spark) -> list[dict]:
    """Return a partial load, two full retries, the same payload in another load, and two messages from another producer."""
    envelopes = make_df(
        spark,
        [make_envelope(offset, b'{"msg_count": 1}') for offset in range(3)],
        ENVELOPE_SCHEMA,
    )
    first_load, second_load = (
        collect_dicts(to_kafka(envelopes, load_id)) for load_id in ("first", "second")
    )
    external_message = {
        "topic": "_monitoring",
        "timestamp": START_TS,
        "value": b'{"msg_count": 10}',
    }
    messages = [
        *first_load[:2],
        external_message,
        *first_load,
        *first_load,
        second_load[0],
        external_message | {"headers": [{"key": "trace", "value": b"1"}]},
    ]
    return [
        message | {"partition": 0, "offset": offset}
        for offset, message in enumerate(messages)
    ]


def test_replayed_load_is_deduplicated(spark, replayed_messages):
    deduplicated_df = from_kafka(
        deduplicate_replays(spark.createDataFrame(replayed_messages, KAFKA_ROW_SCHEMA))
    )
    assert_same_rows(
        deduplicated_df.groupBy("payload").count(),
        [(b'{"msg_count": 1}', 4), (b'{"msg_count": 10}', 2)],
    )


def test_replayed_load_is_archived_exactly_once_after_job_failure(
    spark, replayed_messages, tmp_path
):
    class FakeKafkaTopics(KafkaTopics):
        def connector_stream(self, topic, batch_limit):
            return spark.readStream.schema(KAFKA_ROW_SCHEMA).parquet(self.servers)

    class FailingArchiveJob(Archive):
        def process(self, batch):
            super().process(batch)
            raise ConnectionError("made-up failure")

    topics = FakeKafkaTopics(spark, str(tmp_path / "messages"))
    folder = str(tmp_path / "job")
    spark.createDataFrame(replayed_messages[:3], KAFKA_ROW_SCHEMA).coalesce(
        1
    ).write.parquet(topics.servers)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        FailingArchiveJob(topics, folder).catch_up()
    spark.createDataFrame(replayed_messages[3:], KAFKA_ROW_SCHEMA).coalesce(
        1
    ).write.parquet(topics.servers, "append")
    log = Archive(topics, folder).catch_up().log.read()
    assert_same_rows(log.groupBy("msg_count").count(), [(1, 4), (10, 2)])
