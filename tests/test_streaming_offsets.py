"""Tests for offset tracking, stored offsets and exactly-once archiving."""

import pytest

from ledgerloom.sources import topics
from tests.builders import Inbox

RECORDS_SCHEMA = "topic string, partition_no int, record_offset bigint, line string"


def sent(partition: int, *offsets: int) -> list[tuple]:
    return [("t", partition, offset, "same line") for offset in offsets]


@pytest.fixture
def inbox(spark, folder):
    return Inbox(spark, f"{folder}/inbox", RECORDS_SCHEMA)


def test_stream_from_sets_kafka_starting_offsets(spark, monkeypatch):
    monkeypatch.setattr(
        topics, "stream_kafka", lambda _spark, _subscription, options: options
    )
    topic = topics.KafkaTopic(spark, "t", {"maxOffsetsPerTrigger": "9"})
    assert topic.stream_from({("t", 1): 2**40, ("other", 0): 5}, partitions=3) == {
        "maxOffsetsPerTrigger": "9",
        "startingOffsets": '{"t": {"0": -2, "1": 1099511627776, "2": -2}}',
    }
