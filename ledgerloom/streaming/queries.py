"""Entry points that run the text streaming jobs on a directory of tables.

Each streams its source table until all input is processed, then returns the job's output.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.lineage import create_scratch_folder
from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.sources.lines import stream_lines
from ledgerloom.sources.tables import read_table, stream_table, table_path
from ledgerloom.sources.topics import Subscription
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming import word_counts
from ledgerloom.streaming.replay import replay_in_time_order
from ledgerloom.streaming.runner import run_until_stopped
from ledgerloom.streaming.sessions import (
    expire_sessions,
    start_session_updates,
    start_sessions,
)
from ledgerloom.streaming.sinks import create_scratch_log, create_scratch_table
from ledgerloom.streaming.windows import (
    Windows,
    start_long_window_counts,
    with_event_time,
)

SUBSCRIPTIONS = [
    Subscription("assign", {"chat.east": [0], "alerts": [1]}),
    Subscription("subscribe", ["alerts", "chat_old", "meters"]),
    Subscription("pattern", r"chat\..*"),
]


def stream_running_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the final running count of each word."""
    counts, checkpoint = create_scratch_table(spark, "running-count")
    lines = stream_lines(
        spark, "parquet", {"path": table_path(sf_dir, "text_messages")}
    )
    word_counts.start_running_count(lines, counts, checkpoint).awaitTermination()
    return counts.read()


def stream_topic_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words for each subscription type, using three concurrent consumers."""
    records = _stream_messages(spark, sf_dir)
    outputs = {sub.kind: create_scratch_table(spark, sub.kind) for sub in SUBSCRIPTIONS}
    run_until_stopped(
        [
            word_counts.start_topic_count(records, sub, *outputs[sub.kind])
            for sub in SUBSCRIPTIONS
        ]
    )
    labeled_counts = (
        counts.read().select(lit(kind).alias("subscription"), "*")
        for kind, (counts, _) in outputs.items()
    )
    return reduce(DataFrame.unionByName, labeled_counts)


def stream_batch_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words per topic by running SQL on each micro-batch and summing the results."""
    results, checkpoint = create_scratch_log(spark, "batch-sql")
    statement = "SELECT topic, word, count(*) AS total FROM words GROUP BY topic, word"
    records = _stream_messages(spark, sf_dir)
    word_counts.start_batch_sql(
        records, statement, results, checkpoint
    ).awaitTermination()
    return word_counts.sum_across_batches(results.read(), ["topic", "word"], "total")


def stream_interval_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words in one-second tumbling windows."""
    counts, checkpoint = create_scratch_table(spark, "interval-count")
    lines = _stream_messages(spark, sf_dir)
    word_counts.start_interval_count(lines, counts, checkpoint).awaitTermination()
    return counts.read()


def stream_sliding_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words in ten-second windows that slide every five seconds."""
    counts, checkpoint = create_scratch_table(spark, "sliding-count")
    word_counts.start_sliding_count(
        _stream_messages(spark, sf_dir),
        counts,
        checkpoint,
        length_seconds=10,
        slide_seconds=5,
    ).awaitTermination()
    return counts.read()


def stream_long_window_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count meter readings in ten-minute windows that slide every two seconds."""
    counts, checkpoint = create_scratch_table(spark, "long-window")
    meters = _stream_messages(spark, sf_dir).filter(
        Subscription("subscribe", ["meters"]).condition()
    )
    events = with_event_time(word_counts.split_words(meters, "sent_at"), "sent_at")
    start_long_window_counts(
        events, Windows(600, 2), "word", counts, checkpoint
    ).awaitTermination()
    return counts.read()


def stream_word_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each word's occurrences with a ten-second inactivity gap."""
    sessions, checkpoint = create_scratch_table(spark, "word-sessions")
    events = word_counts.split_words(_stream_messages(spark, sf_dir), "sent_at")
    measures = [count("*").alias("num_events")]
    start_sessions(
        events, "word", "sent_at", measures, sessions, checkpoint
    ).awaitTermination()
    return sessions.read().withColumnRenamed("word", "session_id")


def stream_session_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the messages and return the intermediate and final updates of each word's sessions."""
    folder = create_scratch_folder(spark, "session-updates")
    state = VersionedTable(spark, f"{folder}/open")
    updates = BatchLog(spark, f"{folder}/updates")
    checkpoint = f"{folder}/checkpoint"

    def start_query(lines: DataFrame) -> StreamingQuery:
        events = word_counts.split_words(lines, "sent_at")
        return start_session_updates(
            events, "word", "sent_at", state, updates, checkpoint
        )

    messages = read_table(spark, sf_dir, "text_messages").select("line", "sent_at")
    replay_in_time_order(messages, "sent_at", start_query)
    expire_sessions(state, updates)
    return updates.read().drop("stream")


def _stream_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stream_table(spark, sf_dir, "text_messages")
