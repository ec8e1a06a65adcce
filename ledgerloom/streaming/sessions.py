"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    pmod,
    session_window,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.functions.columns import quoted, integer_divide
from ledgerloom.functions.times import from_epoch_micros, to_instant
from ledgerloom.operators.joins import build_key_filter
from ledgerloom.plans.lineage import cached
from ledgerloom.session import session_settings
from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming.runner import BatchHandler, start_batches
from ledgerloom.streaming.sinks import upsert_batches
from ledgerloom.streaming.windows import EVENT_TIME, with_event_time

# Merges sessions within each partition first, so a hot key shuffles partial sessions
# rather than individual events.
_MERGE_BEFORE_SHUFFLE = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
_OPEN_SESSIONS_SCHEMA = (
    "session_id string, first bigint, last bigint, num_events bigint"
)
_MICROS_PER_SECOND = 1_000_000


def start_sessions(
    stream: DataFrame,
    key: str,
    time: str,
    measures: Sequence[Column],
    sessions: VersionedTable,
    checkpoint: str,
    gap_seconds: int = 10,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a session table: ``key``, start and end time, ``duration_ms`` and ``measures``.

    Measures must be counts or sums. Rows with a null key or time are dropped. Without ``lateness``,
    the table holds all sessions, including open ones, and a late event can still merge two existing
    sessions; each batch writes only the sessions it changes. With ``lateness``, a session is
    appended once the watermark has closed it.
    """
    events = with_event_time(stream.dropna(subset=[key, time]), time, lateness)
    if lateness is None:
        handler = _build_merge_handler(
            events, key, measures, sessions, gap_seconds * _MICROS_PER_SECOND
        )
        return start_batches(events, handler, checkpoint, every)

    micros = unix_micros(EVENT_TIME)
    agg_df = events.groupBy(
        key, session_window(EVENT_TIME, f"{gap_seconds} seconds")
    ).agg(F.min(micros).alias("first"), F.max(micros).alias("last"), *measures)
    output_df = _with_session_times(agg_df.drop("session_window"), key)
    with session_settings(stream.sparkSession, {_MERGE_BEFORE_SHUFFLE: "true"}):
        return upsert_batches(
            output_df, [key, "session_start"], sessions, checkpoint, every, "append"
        )


def start_session_updates(
    stream: DataFrame,
    key: str,
    time: str,
    open_sessions: VersionedTable,
    updates: BatchLog,
    checkpoint: str,
    gap_seconds: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Append an update for each session with new events, and a final ``expired`` one on timeout.

    ``time`` is the arrival time, from :func:`with_processing_time` or a time-ordered replay, so one
    producer's clock skew cannot expire other sessions. A session expires when the latest arrival is
    more than ``gap_seconds`` past its last event; rows with a null key only advance that clock. An
    event after expiry opens a new session. Only open sessions are kept in state.
    """
    gap = gap_seconds * _MICROS_PER_SECOND
    open_sessions.create(StructType.fromDDL(_OPEN_SESSIONS_SCHEMA))

    def update_sessions(batch_df: DataFrame, batch: Batch) -> None:
        if open_sessions.has_applied(batch):
            return
        partials = _pieces(
            batch_df, "session_id", [count("*").alias("num_events")], gap
        )
        with cached(
            _merge_sessions(open_sessions.read(), partials, "session_id", gap)
        ) as sessions:
            latest_arrival = sessions.agg(F.max("last")).first()[0]
            is_expired = col("last") + gap < lit(latest_arrival)
            updated_df = sessions.filter("has_grown").withColumn("expired", lit(False))
            changes = updated_df.union(
                sessions.filter(is_expired).withColumn("expired", lit(True))
            )
            output_df = changes.filter("session_id IS NOT NULL").drop("has_grown")
            updates.append(_with_session_times(output_df, "session_id"), batch)
            open_sessions.replace(sessions.filter(~is_expired).drop("has_grown"), batch)

    events = with_event_time(stream, time).select(
        col(key).cast("string").alias("session_id"), EVENT_TIME
    )
    return start_batches(events, update_sessions, checkpoint, every)


def expire_sessions(open_sessions: VersionedTable, updates: BatchLog) -> None:
    """Expire all open sessions at the end of the input, emitting a final update for each."""
    batch = Batch("end-of-input", open_sessions.version())
    remaining = open_sessions.read().filter("session_id IS NOT NULL")
    updates.append(
        _with_session_times(remaining.withColumn("expired", lit(True)), "session_id"),
        batch,
    )
    open_sessions.replace(remaining.limit(0), batch)


def with_processing_time(stream: DataFrame, time: str) -> DataFrame:
    """Set the ``time`` column to the processing time, and add a heartbeat row every second.

    Heartbeats are null in all other columns, and let sessions expire while the source is idle.
    """
    heartbeats = stream.sparkSession.readStream.format("rate").load().select()
    return stream.unionByName(heartbeats, allowMissingColumns=True).withColumn(
        time, current_timestamp()
    )


def _build_merge_handler(
    events: DataFrame,
    key: str,
    measures: Sequence[Column],
    sessions: VersionedTable,
    gap: int,
) -> BatchHandler:
    """Create the table and return a handler that merges a batch into its keys' stored sessions."""
    merge_keys = [key, "session_start"]
    sessions.create(
        _with_session_times(_pieces(events, key, measures, gap), key).schema, merge_keys
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        if sessions.has_applied(batch):
            return
        with cached(_pieces(batch_df, key, measures, gap)) as partials:
            stored_df = sessions.read(build_key_filter(partials, [key])).withColumns(
                {
                    "first": unix_micros(to_instant("session_start")),
                    "last": unix_micros(to_instant("session_end")),
                }
            )
            merged_df = _merge_sessions(
                stored_df.select(*map(quoted, partials.columns)), partials, key, gap
            )
            with cached(_with_session_times(merged_df, key)) as output_df:
                superseded_df = stored_df.join(output_df, merge_keys, "left_anti")
                sessions.upsert(output_df.filter("has_grown"), batch, superseded_df)

    return merge_batch


def _pieces(
    events: DataFrame, key: str, measures: Sequence[Column], gap: int
) -> DataFrame:
    """Pre-aggregate events into partial sessions, one per key and ``gap``-microsecond bucket.

    Events in a bucket always share a session, so they can be combined before the shuffle. Even a
    hot key then contributes only one row per bucket to the window in :func:`_merge_sessions`.
    """
    micros = unix_micros(EVENT_TIME)
    buckets = events.groupBy(key, (micros - pmod(micros, lit(gap))).alias("slot"))
    time_bounds = F.min(micros).alias("first"), F.max(micros).alias("last")
    return buckets.agg(*time_bounds, *measures).drop("slot")


def _merge_sessions(
    sessions: DataFrame, partials: DataFrame, key: str, gap: int
) -> DataFrame:
    """Merge partial sessions into ``sessions``, setting ``has_grown`` on those with new events."""
    window = Window.partitionBy(key).orderBy("first")
    previous_expiry = (
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap
    )
    measure_cols = partials.drop(key, "first", "last").columns
    return (
        partials.withColumn("has_grown", lit(True))
        .unionByName(sessions.withColumn("has_grown", lit(False)))
        .withColumn("opens", col("first") > previous_expiry)
        .withColumn("number", count_if("opens").over(window))
        .groupBy(key, "number")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(quoted(name)).alias(name) for name in measure_cols),
            bool_or("has_grown").alias("has_grown"),
        )
        .drop("number")
    )


def _with_session_times(sessions: DataFrame, key: str) -> DataFrame:
    """Convert ``first`` and ``last`` (epoch microseconds) to session start, end and duration."""
    return sessions.select(
        key,
        from_epoch_micros("first").alias("session_start"),
        from_epoch_micros("last").alias("session_end"),
        integer_divide(col("last") - col("first"), 1000).alias("duration_ms"),
        *sessions.drop(key, "first", "last").columns,
    )
