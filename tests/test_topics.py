"""Tests for topics, subscriptions and the custom streaming data source."""

from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.reconnecting import ParquetFeedReader, ParquetFeedSource
from ledgerloom.sources.topics import (
    RECORD_SCHEMA,
    FolderTopic,
    Subscription,
    from_kafka_columns,
    to_kafka_columns,
)
from ledgerloom.streaming.sinks import append_batches
from tests.builders import make_df
from tests.comparison import collect_sorted_rows


@pytest.mark.parametrize(
    ("subscription", "taken", "options"),
    [
        (
            Subscription("assign", {"a.x": [1]}),
            [("a.x", 1)],
            {"assign": '{"a.x": [1]}'},
        ),
        (Subscription("subscribe", ["a_x", "c"]), [("a_x", 0)], {"subscribe": "a_x,c"}),
        (
            Subscription("pattern", r"a\..*|b"),
            [("a.x", 0), ("a.x", 1)],
            {"subscribePattern": r"a\..*|b"},
        ),
    ],
)
def test_subscription_builds_filter_and_kafka_options(
    spark, subscription, taken, options
):
    partitions = [("a.x", 0), ("a.x", 1), ("a_x", 0), ("ba.x", 0)]
    records_df = make_df(spark, "topic string, partition_no int", partitions)
    assert collect_sorted_rows(records_df.filter(subscription.condition())) == taken
    assert subscription.kafka_options() == options


@pytest.mark.parametrize(
    ("kind", "topics"), [("all", "a"), ("subscribe", "a"), ("assign", {})]
)
def test_invalid_subscriptions_are_rejected(kind, topics):
    with pytest.raises(ValueError):
        Subscription(kind, topics)


def test_folder_topic_offsets_increase_across_batches_and_restarts(spark, folder):
    def publish_batch(topic, batch_id):
        rows = [(key, str(batch_id)) for key in "abcabc"]
        topic.publish(
            make_df(spark, "record_key string, payload string", rows),
            Batch("s", batch_id),
        )

    topic = FolderTopic(spark, folder, "letters")
    for batch_id in (0, 1, 1):
        publish_batch(topic, batch_id)
    publish_batch(FolderTopic(spark, folder, "letters"), 2)

    payload_by_offset = dict(
        collect_sorted_rows(topic.read(), "record_offset", "payload")
    )
    assert "".join(payload_by_offset.values()) == "000000111111222222"
    assert topic.read().select("record_key", "partition_no").distinct().count() == 3


def test_records_convert_to_and_from_kafka_columns(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, headers array<struct<key string, value binary>>"
    )
    noon = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)
    rows = [(b"k", "é".encode(), "t", 2, 5, noon, [("h", b"1"), ("h", b"2")])]
    records_df = from_kafka_columns(
        make_df(spark, schema, [*rows, (None, None, "t", 3, 0, noon, None)])
    )

    assert records_df.dtypes == make_df(spark, RECORD_SCHEMA, []).dtypes
    assert collect_sorted_rows(records_df) == [
        ("t", 2, 5, "k", "é", datetime(2024, 3, 1, 12), {"h": "1"}),
        ("t", 3, 0, None, None, datetime(2024, 3, 1, 12), None),
    ]
    kafka_df = to_kafka_columns(records_df)
    assert kafka_df.columns == ["key", "value", "partition", "headers"]
    assert collect_sorted_rows(kafka_df) == [
        (None, None, 3, None),
        ("k", "é", 2, [("h", b"1")]),
    ]


class FlakyReader(ParquetFeedReader):
    """Reader that drops each connection after at most ``rows_per_connection`` rows."""

    rows_per_connection = 3

    def connect(self, feed, offset):
        yield next(super().connect(feed, offset)).slice(0, self.rows_per_connection)
        raise ConnectionResetError


@pytest.fixture
def unsteady(spark, folder):
    pq.write_table(pa.table({"n": range(50)}), f"{folder}/a.parquet", row_group_size=7)
    options = {
        "path": folder,
        "rowsPerTask": "20",
        "maxRetries": "2",
        "retryWaitSeconds": "0",
    }
    options["listings"] = f"{folder}/_listings"
    return FlakyReader(StructType.fromDDL("n bigint"), options)


def test_reader_resumes_from_last_offset_after_each_disconnect(unsteady):
    partitions = unsteady.partitions(unsteady.initialOffset(), unsteady.latestOffset())
    received = [
        n
        for part in partitions
        for batch in unsteady.read(part)
        for n in batch["n"].to_pylist()
    ]
    assert (len(partitions), received) == (3, list(range(50)))


def test_reader_raises_when_retries_make_no_progress(unsteady):
    unsteady.rows_per_connection = 0
    partitions = unsteady.partitions(unsteady.initialOffset(), unsteady.latestOffset())
    with pytest.raises(ConnectionResetError):
        list(unsteady.read(partitions[0]))


def test_offset_is_single_counter_and_maps_to_same_files_after_restart(spark, tmp_path):
    options = {"path": str(tmp_path), "listings": f"file:{tmp_path}/_file listings"}

    def write_files_and_create_reader(file_names):
        for name in file_names:
            pq.write_table(pa.table({"n": [1]}), tmp_path / name)
        return ParquetFeedReader(StructType.fromDDL("n bigint"), options)

    reader = write_files_and_create_reader(f"b{i}" for i in range(40))
    first_offset = reader.latestOffset()
    assert first_offset == reader.latestOffset() == {"listings": 1}

    restarted_reader = write_files_and_create_reader(["a"])
    assert (
        len(restarted_reader.partitions(restarted_reader.initialOffset(), first_offset))
        == 40
    )
    [partition] = restarted_reader.partitions(
        first_offset, restarted_reader.latestOffset()
    )
    assert partition.feed == str(tmp_path / "a")


def test_feed_source_resumes_from_checkpoint(spark, tmp_path, checkpoint):
    spark.dataSource.register(ParquetFeedSource)
    feed_dir = tmp_path / "feeds"
    log = BatchLog(spark, f"{tmp_path}/log")
    feed_dir.mkdir()
    for name, numbers in (("b", [1, 2]), ("a", [3])):
        pq.write_table(pa.table({"n": numbers}), feed_dir / f"{name}.parquet")
        stream = spark.readStream.load(
            str(feed_dir), "parquet_feed", listings=f"{tmp_path}/listings"
        )
        append_batches(stream, log, checkpoint).awaitTermination()
    assert collect_sorted_rows(log.read(), "batch_no", "n") == [(0, 1), (0, 2), (1, 3)]
