"""Tests for sessionization and streaming session updates."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming.queries import stream_session_updates
from ledgerloom.streaming.runner import stop_gracefully
from ledgerloom.streaming.sessions import (
    with_processing_time,
    start_session_updates,
    start_sessions,
)
from ledgerloom.streaming.sql import STREAM_WORD_SESSIONS
from tests.builders import Inbox, at, delete_last_commit
from tests.comparison import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def inbox(spark, folder):
    return Inbox(spark, f"{folder}/inbox", "id string, time timestamp_ntz")


@pytest.fixture
def table(spark, folder):
    return VersionedTable(spark, f"{folder}/table")


@pytest.fixture
def updates(spark, folder):
    return BatchLog(spark, f"{folder}/updates")


def run_sessions(inbox, table, checkpoint, **options):
    events_df = inbox.stream()
    query = start_sessions(
        events_df, "id", "time", [count("*")], table, checkpoint, **options
    )
    query.awaitTermination()
    return collect_sorted_rows(table.read())


def test_late_event_merges_two_sessions_after_restart(inbox, table, checkpoint):
    inbox.deliver([("a", at(0)), ("a", at(20)), ("a", at(30.000001))])
    assert len(run_sessions(inbox, table, checkpoint)) == 3
    assert run_sessions(inbox.deliver([("a", at(10))]), table, checkpoint) == [
        ("a", at(0), at(20), 20_000, 3),
        ("a", at(30.000001), at(30.000001), 0, 1),
    ]


def test_batch_writes_only_changed_sessions(inbox, table, checkpoint):
    inbox.deliver([(str(i), at(i)) for i in range(100)] + [("5", at(50))])
    sessions = run_sessions(inbox.deliver([("5", at(49))]), table, checkpoint)
    assert len(sessions) == 101 and ("5", at(49), at(50), 1000, 2) in sessions
    latest_dir = max(Path(table.path, "data").iterdir())
    assert (
        sum(pq.read_metadata(file).num_rows for file in latest_dir.glob("*.parquet"))
        == 2
    )


def test_only_closed_sessions_are_appended_with_watermark(inbox, table, checkpoint):
    inbox.deliver([("a", at(0))], [("a", at(1.0019)), ("b", at(100))])
    sessions = run_sessions(inbox, table, checkpoint, lateness="5 seconds")
    assert sessions == [("a", at(0), at(1.0019), 1001, 2)]


def test_sessions_are_emitted_on_update_and_on_expiry(
    inbox, table, updates, checkpoint
):
    batches = [
        [("a", at(0)), ("a", at(4)), ("b", at(1))],
        [("a", at(11))],
        [("a", at(12))],
        [(None, at(60)), ("c", at(2))],
    ]
    for batch in batches:
        stream = inbox.deliver(batch).stream()
        start_session_updates(
            stream, "id", "time", table, updates, checkpoint
        ).awaitTermination()
        delete_last_commit(checkpoint)
    columns = ["batch_no", "session_id", "duration_ms", "num_events", "expired"]
    assert collect_sorted_rows(updates.read(), *columns) == [
        (0, "a", 4000, 2, False),
        (0, "b", 0, 1, False),
        (1, "a", 11_000, 3, False),
        (2, "a", 12_000, 4, False),
        (2, "b", 0, 1, True),
        (3, "a", 12_000, 4, True),
        (3, "c", 0, 1, False),
        (3, "c", 0, 1, True),
    ]
    assert table.read().filter("session_id IS NOT NULL").isEmpty()


def test_processing_time_session_expires_without_new_data(
    inbox, table, updates, checkpoint
):
    # A one-day clock skew between producers must not affect the result.
    stream = with_processing_time(
        inbox.deliver([("a", at(0)), ("a", at(86_400))]).stream(), "time"
    )
    query = start_session_updates(
        stream, "id", "time", table, updates, checkpoint, 1, "1 second"
    )
    deadline = time.monotonic() + 60
    while query.isActive and time.monotonic() < deadline:
        if not updates.is_empty() and updates.read().count() == 2:
            break
        time.sleep(0.5)
    stop_gracefully(query)
    actual = collect_sorted_rows(updates.read(), "session_id", "num_events", "expired")
    assert actual == [("a", 2, False), ("a", 2, True)]


def test_replay_expires_each_session_exactly_once(spark, small_tables):
    updates_df = stream_session_updates(spark, small_tables)
    assert updates_df.select("batch_no").distinct().count() == 5
    expired_df = updates_df.filter("expired").drop("expired", "batch_no")
    assert_matches_sql(expired_df, STREAM_WORD_SESSIONS, small_tables)
