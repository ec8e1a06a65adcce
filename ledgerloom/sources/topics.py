"""Message topics backed by a Kafka broker or by a directory that emulates one.

Both return records with the columns ``topic, partition_no, record_offset, record_key, payload,
sent_at, headers``. Both accept messages with ``record_key`` and ``payload``, and optionally
``partition_no`` and ``headers``. Without ``partition_no``, messages are partitioned by key.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
)

from ledgerloom.functions.hashing import partition_of
from ledgerloom.functions.text import full_match
from ledgerloom.functions.times import from_instant
from ledgerloom.sources.batch_log import Batch, BatchLog

RECORD_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, record_key string, payload string, "
    "sent_at timestamp_ntz, headers map<string,string>"
)
PARTITION = ["topic", "partition_no"]
POSITION = [*PARTITION, "record_offset"]
# The next offset to read, by topic and partition.
Offsets = Mapping[tuple[str, int], int]
# Kafka's sentinel value for the earliest offset of a partition.
_EARLIEST = -2


@dataclass(frozen=True)
class Subscription:
    """The topics and partitions a consumer reads.

    ``assign`` takes a mapping of topic names to partition numbers, ``subscribe`` a list of
    names, and ``pattern`` a regular expression that must match the full topic name.
    """

    kind: str
    topics: Mapping[str, Sequence[int]] | Sequence[str] | str

    def __post_init__(self):
        expected_types = {"assign": Mapping, "subscribe": (list, tuple), "pattern": str}
        if self.kind not in expected_types:
            raise ValueError(
                f"unknown subscription {self.kind!r}; choose from {list(expected_types)}"
            )
        if not self.topics or not isinstance(self.topics, expected_types[self.kind]):
            raise ValueError(f"{self.topics!r} does not name topics for {self.kind!r}")

    def condition(self) -> Column:
        """Return a filter predicate that matches the subscribed records."""
        topic = col("topic")
        if self.kind == "pattern":
            return full_match(topic, self.topics)
        if self.kind == "subscribe":
            return topic.isin(*self.topics)
        is_assigned = lit(False)
        for name, partitions in self.topics.items():
            is_assigned |= (topic == name) & col("partition_no").isin(*partitions)
        return is_assigned

    def kafka_options(self) -> dict[str, str]:
        """Return the subscription as options for Spark's Kafka source."""
        if self.kind == "pattern":
            return {"subscribePattern": self.topics}
        if self.kind == "subscribe":
            return {"subscribe": ",".join(self.topics)}
        return {"assign": json.dumps(dict(self.topics))}


class Topic(Protocol):
    """Topic interface. ``may_repeat`` is true if retrying a failed batch can duplicate messages."""

    may_repeat: bool

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Send a batch of messages."""

    def stream(self) -> DataFrame:
        """Stream the topic's records from the earliest offset."""


class FolderTopic:
    """A single-producer topic stored as Parquet files. Publishing is idempotent per batch."""

    may_repeat = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        partitions: int = 6,
        bytes_per_batch: int | None = None,
    ):
        self.name = name
        self.partitions = partitions
        self._bytes_per_batch = bytes_per_batch
        self._log = BatchLog(spark, path, RECORD_SCHEMA)
        self._next_offset = 0
        self._last_published: Batch | None = None

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Append messages with monotonically increasing offsets, which may have gaps."""
        if self._log.contains(batch):
            return
        self._advance_offset()
        defaults = {
            "partition_no": partition_of(F.hash("record_key"), self.partitions),
            "headers": lit(None).cast("map<string,string>"),
        }
        missing = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        records = messages.withColumns(missing).select(
            lit(self.name).alias("topic"),
            "partition_no",
            (monotonically_increasing_id() + self._next_offset).alias("record_offset"),
            "record_key",
            "payload",
            from_instant(current_timestamp()).alias("sent_at"),
            "headers",
        )
        self._log.append(records, batch)
        self._last_published = batch

    def stream(self) -> DataFrame:
        return self._log.follow(self._bytes_per_batch)

    def read(self) -> DataFrame:
        """Return all records published so far."""
        return self._log.read().drop("stream", "batch_no")

    def _advance_offset(self) -> None:
        """Advance the offset past the last published batch, or the whole topic after a restart."""
        if self._last_published:
            records = self._log.read([self._last_published])
        elif self._log.is_empty():
            return
        else:
            records = self._log.read()
        max_offset = records.agg(F.max("record_offset")).first()[0]
        if max_offset is not None:
            self._next_offset = max_offset + 1


class KafkaTopic:
    """A topic on a Kafka broker; requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector and must include ``kafka.bootstrap.servers``;
    ``maxOffsetsPerTrigger`` limits a consumer's batch size. Delivery is at-least-once: a
    batch that fails midway is resent in full.
    """

    may_repeat = True

    def __init__(self, spark: SparkSession, name: str, options: Mapping[str, str]):
        self.spark = spark
        self.name = name
        self._options = dict(options)

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        writer = to_kafka_columns(messages).write.format("kafka")
        writer.options(**self._options, topic=self.name).save()

    def stream(self) -> DataFrame:
        return stream_kafka(
            self.spark, Subscription("subscribe", [self.name]), self._options
        )

    def stream_from(self, offsets: Offsets, partitions: int) -> DataFrame:
        """Stream records from ``offsets``; unlisted partitions start at the earliest offset.

        ``partitions`` is the topic's partition count, as the connector needs an offset for each.
        """
        starting_offsets = {
            p: offsets.get((self.name, p), _EARLIEST) for p in range(partitions)
        }
        options = {
            **self._options,
            "startingOffsets": json.dumps({self.name: starting_offsets}),
        }
        return KafkaTopic(self.spark, self.name, options).stream()


def stream_kafka(
    spark: SparkSession, subscription: Subscription, options: Mapping[str, str]
) -> DataFrame:
    """Stream the subscribed records from the earliest offset, unless ``options`` override it."""
    read_options = {
        "startingOffsets": "earliest",
        **options,
        **subscription.kafka_options(),
    }
    reader = (
        spark.readStream.format("kafka")
        .options(**read_options)
        .option("includeHeaders", "true")
    )
    return from_kafka_columns(reader.load())


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``RECORD_SCHEMA``."""
    # Kafka allows duplicate header keys; keep the first occurrence of each.
    headers = expr("""
        map_from_entries(transform(
            filter(headers, (header, i) -> array_position(headers.key, header.key) = i + 1),
            header -> (header.key, CAST(header.value AS STRING))))
    """)
    return records.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
        from_instant("timestamp").alias("sent_at"),
        headers.alias("headers"),
    )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    columns = ["record_key AS key", "payload AS value"]
    if "partition_no" in messages.columns:
        columns.append("partition_no AS `partition`")
    if "headers" in messages.columns:
        entries = (
            "CAST(map_entries(headers) AS ARRAY<STRUCT<key: STRING, value: BINARY>>)"
        )
        columns.append(f"{entries} AS headers")
    return messages.selectExpr(*columns)
