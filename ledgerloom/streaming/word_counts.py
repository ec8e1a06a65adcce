"""Streaming word count jobs.

Input streams have a ``line`` column, plus ``sent_at`` for event-time jobs. Words are the
non-empty, space-separated tokens, compared exactly.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode_outer,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import sum_or_zero
from ledgerloom.functions.text import words
from ledgerloom.operators.joins import build_key_filter
from ledgerloom.plans.lineage import cached, create_scratch_folder
from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.topics import Subscription
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming.runner import start_batches
from ledgerloom.streaming.sinks import append_batches, upsert_batches, publish_complete
from ledgerloom.streaming.windows import Windows, aggregate_by_window, with_event_time

log = logging.getLogger(__name__)

# Default stop words.
STOP_WORDS = ("a", "b", "c")
COUNTS_SCHEMA = "word string, occurrences bigint"
# Maximum rows per chunk when one word's running counts are generated across tasks.
_RUN_LENGTH = 10_000


def split_words(lines: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode lines into one row per occurrence, with ``keep_columns`` and ``word``."""
    return lines.select(*keep_columns, explode(words("line")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each word."""
    return split_words(lines).groupBy("word").agg(count("*").alias("occurrences"))


def start_running_count(
    lines: DataFrame, table: VersionedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish the complete cumulative word counts after each batch."""
    return publish_complete(count_words(lines), table, checkpoint, every)


def start_topic_count(
    records: DataFrame,
    subscription: Subscription,
    table: VersionedTable,
    checkpoint: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain word counts for the subscribed records; without a checkpoint, runs start over."""
    checkpoint = checkpoint or create_scratch_folder(records.sparkSession, "checkpoint")
    totals = count_words(records.filter(subscription.condition()))
    return upsert_batches(totals, ["word"], table, checkpoint, every)


def start_batch_counts(
    lines: DataFrame, output_log: BatchLog, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append non-cumulative word counts for each batch."""
    return append_batches(lines, output_log, checkpoint, every, per_batch=count_words)


def start_batch_sql(
    records: DataFrame,
    statement: str,
    output_log: BatchLog,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the result of a SQL statement over each batch, exposed as ``words(topic, word)``."""

    def run_statement(batch_df: DataFrame) -> DataFrame:
        # Each streaming query has its own session, so the view is private to this job.
        batch_df.createOrReplaceTempView("words")
        return batch_df.sparkSession.sql(statement)

    return append_batches(
        split_words(records, "topic"), output_log, checkpoint, every, run_statement
    )


def start_interval_count(
    lines: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    interval_seconds: int = 1,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain word counts per tumbling window over ``sent_at``."""
    totals = count_words_by_window(lines, Windows(interval_seconds), lateness)
    return upsert_batches(totals, ["window_start", "word"], table, checkpoint, every)


def start_sliding_count(
    lines: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    length_seconds: int,
    slide_seconds: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the complete counts of all sliding windows, ordered by window, after each batch."""
    totals = count_words_by_window(lines, Windows(length_seconds, slide_seconds))
    return publish_complete(
        totals, table, checkpoint, every, order_by=["window_start", "word"]
    )


def start_grep_count(
    streams: Sequence[DataFrame],
    substring: str,
    table: VersionedTable,
    checkpoint: str,
    interval_seconds: int = 10,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Union the streams and count, per interval, all lines and those containing ``substring``."""
    lines = reduce(
        DataFrame.union, (stream.select("line", "sent_at") for stream in streams)
    )
    totals = aggregate_by_window(
        with_event_time(lines, "sent_at", lateness),
        Windows(interval_seconds),
        [],
        count("*").alias("line_count"),
        count_if(col("line").contains(substring)).alias("matches"),
    )
    return upsert_batches(totals, ["window_start"], table, checkpoint, every)


def start_topic_stats(
    records: DataFrame, table: VersionedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain, per topic and word, its occurrences and the number of lines starting with it.

    Lines without words are counted under a null word. See :func:`compute_topic_totals`.
    """
    occurrences = records.select(
        "topic", posexplode_outer(words("line")).alias("place", "word")
    )
    totals = occurrences.groupBy("topic", "word").agg(
        count("word").alias("occurrences"),
        expr("count_if(coalesce(place, 0) = 0) AS lines_opened"),
    )
    return upsert_batches(totals, ["topic", "word"], table, checkpoint, every)


def compute_topic_totals(topic_stats: DataFrame) -> DataFrame:
    """Return the line, word and distinct word counts per topic."""
    return topic_stats.groupBy("topic").agg(
        F.sum("lines_opened").alias("line_count"),
        F.sum("occurrences").alias("word_count"),
        count("word").alias("distinct_words"),
    )


def start_seeded_count(
    lines: DataFrame,
    initial_counts: DataFrame,
    state: VersionedTable,
    output_log: BatchLog,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Emit a word's updated ``running_count`` for each of its occurrences.

    ``initial_counts`` has ``word`` and ``running_count`` and is only used to seed ``state``. A
    word that occurs n times in a batch emits the next n counts, so occurrences are aggregated
    rather than shuffled, and the rows for a frequent word are generated by many tasks.
    """
    state.create(
        initial_counts.selectExpr("word", "CAST(running_count AS BIGINT)"), ["word"]
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if state.has_applied(batch):
            return
        with cached(count_words(batch_df)) as counts:
            previous_counts = state.read(build_key_filter(counts, ["word"]))
            count_ranges = counts.join(previous_counts, "word", "left").selectExpr(
                "word",
                "coalesce(running_count, 0) + 1 AS first",
                "coalesce(running_count, 0) + occurrences AS last",
            )
            output_log.append(_explode_count_ranges(count_ranges), batch)
            state.upsert(
                count_ranges.selectExpr("word", "last AS running_count"), batch
            )

    return start_batches(lines, process_batch, checkpoint, every)


class FilteredCounts:
    """The output of :func:`start_recoverable_count`, tracked separately per checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.kept = BatchLog(spark, f"{path}/kept", COUNTS_SCHEMA)
        self.dropped = BatchLog(spark, f"{path}/dropped", "dropped_total bigint")

    def dropped_through(self, batch: Batch) -> int:
        """Return the number of words dropped up to and including ``batch``."""
        if not self.dropped.contains(batch):
            return 0
        return self.dropped.read([batch]).first().dropped_total

    def totals(self, query_id: str) -> DataFrame:
        """Return one query's counts summed across batches, with its final ``dropped_total``."""
        query_filter = col("stream") == str(query_id)
        dropped_total = (
            self.dropped.read().filter(query_filter).agg(F.max("dropped_total"))
        )
        totals = sum_across_batches(
            self.kept.read().filter(query_filter), ["word"], "occurrences"
        )
        return totals.withColumn("dropped_total", dropped_total.scalar())


def start_recoverable_count(
    lines: DataFrame,
    output: FilteredCounts,
    checkpoint: str,
    stop_words: Sequence[str] = STOP_WORDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch's word counts, excluding stop words, and track how many were dropped.

    The counter is stored with each batch rather than held in an accumulator, so it survives a
    restart and a retried task cannot inflate it. A new checkpoint starts a fresh output.
    """
    is_stop_word = col("word").isin(*stop_words)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        previous_total = output.dropped_through(Batch(batch.stream, batch.number - 1))
        with cached(count_words(batch_df)) as counts:
            output.kept.append(counts.filter(~is_stop_word), batch)
            total = (
                previous_total
                + counts.filter(is_stop_word).agg(sum_or_zero("occurrences")).first()[0]
            )
        total_df = batch_df.sparkSession.sql(
            f"SELECT CAST({total} AS BIGINT) AS dropped_total"
        )
        output.dropped.append(total_df, batch)
        log.info("%d words dropped through batch %d", total, batch.number)

    return start_batches(lines, process_batch, checkpoint, every)


def sum_across_batches(
    batch_results: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Sum ``measure`` by key across per-batch results."""
    return batch_results.groupBy(*keys).agg(F.sum(measure).alias(measure))


def count_words_by_window(
    lines: DataFrame, windows: Windows, lateness: str | None = None
) -> DataFrame:
    events = split_words(with_event_time(lines, "sent_at", lateness), "event_time")
    return aggregate_by_window(
        events, windows, ["word"], count("*").alias("occurrences")
    )


def _explode_count_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each word's range into one row per count from ``first`` to ``last``, inclusive."""
    chunks = ranges.withColumn(
        "first", explode(sequence("first", "last", lit(_RUN_LENGTH)))
    )
    num_partitions = ranges.sparkSession.sparkContext.defaultParallelism
    running_counts = sequence("first", least(col("first") + _RUN_LENGTH - 1, "last"))
    return chunks.repartition(num_partitions, "word", "first").select(
        "word", explode(running_counts).alias("running_count")
    )
