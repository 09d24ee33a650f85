"""Tests for publishing and subscribing to topics. Broker names are placeholders; no broker is contacted."""

import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tastewire.jobs.live import publish_events, publish_stream, run_jobs
from tastewire.operators.events import filter_complete_events
from tastewire.operators.topic_health import compute_partition_balance
from tastewire.operators.wire import decode_records, encode_events
from tastewire.schemas import EVENT_FIELDS
from tastewire.sources.replay import read_unordered_stream
from tastewire.sources.topics import FolderTopic, KafkaTopic, open_topic
from tastewire.storage.tables import read_table, table_path
from tastewire.streaming.alerting import AlertLog
from tastewire.streaming.archive import TopicArchive, TopicProgress
from tastewire.streaming.job import AVAILABLE_NOW
from tastewire.streaming.run import running
from tastewire.streaming.windows import HighRatedWindows
from tests.compare import assert_same_rows, at, clock, collect_rows
from tests.tables import to_arrow_table, make_event, payload


def make_events_df(spark, *user_ids):
    return spark.createDataFrame(
        to_arrow_table(
            "interactions", [make_event(user_id, 10, 4.0, 0) for user_id in user_ids]
        )
    )


def test_subscriber_starts_at_latest_offsets_and_resumes_from_checkpoint(
    spark, tmp_path
):
    topic = str(tmp_path / "topic")

    def archive_and_get_user_ids(job_name, starting_offsets):
        job = TopicArchive(spark, str(tmp_path / job_name))
        run_jobs([job], topic, AVAILABLE_NOW, starting_offsets)
        return [
            user_id for (user_id,) in collect_rows(job.events.read().select("user_id"))
        ]

    publish_events(make_events_df(spark, 1), topic)
    assert archive_and_get_user_ids("new", "latest") == []
    publish_events(make_events_df(spark, 1, 2, 3, 4, 5, 6), topic)
    assert archive_and_get_user_ids("new", "latest") == [1, 2, 3, 4, 5, 6]
    publish_events(make_events_df(spark, 7), topic)
    assert archive_and_get_user_ids("new", "latest") == [1, 2, 3, 4, 5, 6, 7]
    assert archive_and_get_user_ids("all", "earliest") == [1, 1, 2, 3, 4, 5, 6, 7]


def test_publisher_reads_topic_once_and_assigns_increasing_offsets(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, str(tmp_path))
    for user_ids in ([1], [], [2], [3]):
        topic.publish(encode_events(make_events_df(spark, *user_ids)))
        monkeypatch.setattr(topic, "read", None)
    keys_by_offset = dict(
        collect_rows(
            FolderTopic(spark, str(tmp_path))
            .read()
            .select("record_offset", "record_key")
        )
    )
    assert list(keys_by_offset.values()) == [b"1", b"2", b"3"]


def test_jobs_trigger_every_ten_seconds_by_default(spark, tmp_path, monkeypatch):
    trigger_options = {}
    monkeypatch.setattr(
        DataStreamWriter,
        "trigger",
        lambda writer, **kwargs: trigger_options.update(kwargs) or writer,
    )
    stream = FolderTopic(spark, str(tmp_path / "topic")).subscribe(
        str(tmp_path / "job"), "earliest"
    )
    with running([TopicProgress(spark, str(tmp_path / "job"))], stream) as (query,):
        query.processAllAvailable()
    assert trigger_options == {"processingTime": "10 seconds"}


def write_quiet_topic(spark, path):
    single_record = to_arrow_table(
        "topic_records", [(0, 0, at(9), payload(1, 10, 5.0, clock(0)))]
    )
    spark.createDataFrame(single_record).write.parquet(str(path))
    return str(path)


def test_last_batch_of_idle_topic_is_logged_by_default(spark, tmp_path):
    topic = write_quiet_topic(spark, tmp_path / "topic")
    job = AlertLog(spark, str(tmp_path / "job"))
    run_jobs([job], topic, AVAILABLE_NOW, "earliest", delay=1)
    assert job.result().isEmpty()
    time.sleep(2)
    run_jobs([job], topic, AVAILABLE_NOW, "earliest", delay=1)
    assert collect_rows(job.result().select("stamp", "alert_type")) == [
        (clock(10), "TRENDING_ITEM")
    ]


def test_heartbeats_close_last_windows_of_idle_topic(spark, tmp_path):
    topic = write_quiet_topic(spark, tmp_path / "topic")
    job = HighRatedWindows(spark, str(tmp_path / "job"))
    deadline = time.monotonic() + 120
    while job.result().isEmpty() and time.monotonic() < deadline:
        run_jobs([job], topic, AVAILABLE_NOW, "earliest", heartbeats=True)
    assert collect_rows(job.result().select("window_end")) == [(10,), (20,), (30,)]


def test_rejects_topic_without_log_append_time(spark):
    fields = (
        "0 AS partition",
        "id AS offset",
        "now() AS timestamp",
        "int(id) AS timestampType",
        "'' key",
        "'' value",
    )
    with pytest.raises(PySparkException, match="LogAppendTime"):
        KafkaTopic.from_kafka(spark.range(1).selectExpr(*fields)).collect()


def test_publish_writes_each_user_to_one_partition(spark, awkward, tmp_path):
    publish_events(read_table(spark, awkward, "interactions"), str(tmp_path))
    balance_df = compute_partition_balance(
        decode_records(FolderTopic(spark, str(tmp_path)).read())
    )
    assert collect_rows(balance_df.select("partition_no", "split_users")) == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_publish_stream_repartitions_events_by_user(spark, awkward, tmp_path):
    unkeyed_stream = decode_records(
        read_unordered_stream(spark, table_path(awkward, "topic_records"))
    )
    query = publish_stream(
        unkeyed_stream, str(tmp_path / "keyed"), str(tmp_path / "checkpoint")
    )
    query.processAllAvailable()
    query.stop()
    source_df = filter_complete_events(
        decode_records(read_table(spark, awkward, "topic_records"))
    )
    keyed_df = decode_records(FolderTopic(spark, str(tmp_path / "keyed")).read())
    assert_same_rows(keyed_df.select(*EVENT_FIELDS), source_df.select(*EVENT_FIELDS))
    assert [
        compute_partition_balance(df).filter("split_users > 0").count()
        for df in (source_df, keyed_df)
    ] == [4, 0]


def test_kafka_round_trip_uses_connector_columns_and_options(spark, monkeypatch):
    calls, written_dfs = [], []
    for builder in (DataFrameWriter, DataStreamReader):
        monkeypatch.setattr(
            builder, "format", lambda self, name: calls.append(name) or self
        )
        monkeypatch.setattr(
            builder, "options", lambda self, **options: calls.append(options) or self
        )
    broker_columns = {
        "offset": F.lit(5),
        "timestamp": F.current_timestamp(),
        "timestampType": F.lit(1),
    }
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: written_dfs.append(writer._df)
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda _: written_dfs[0].withColumns(broker_columns)
    )

    publish_events(make_events_df(spark, 1), "kafka://one:9092,two:9092")
    records_df = open_topic(
        spark, "kafka://one:9092/ratings?kafka.security.protocol=SSL"
    ).subscribe("unused")
    assert calls == [
        "kafka",
        {"kafka.bootstrap.servers": "one:9092,two:9092", "topic": "user-interactions"},
        "kafka",
        {
            "kafka.bootstrap.servers": "one:9092",
            "kafka.security.protocol": "SSL",
            "subscribe": "ratings",
            "startingOffsets": "latest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            "maxOffsetsPerTrigger": str(
                spark.sparkContext.defaultParallelism * 1_000_000
            ),
        },
    ]
    assert written_dfs[0].dtypes == [
        ("key", "binary"),
        ("value", "binary"),
        ("partition", "int"),
    ]
    decoded_df = decode_records(records_df).select(
        "record_offset", "record_key", "user_id", "item_id", "rating", "sent_at"
    )
    assert collect_rows(decoded_df) == [(5, b"1", 1, 10, 4.0, clock(0))]
