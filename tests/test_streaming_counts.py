"""Tests for streaming counts across multiple batches, restarts and replays."""

import logging
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.sources.batch_queue import BatchQueue
from ledgerloom.sources.lines import stream_lines
from ledgerloom.sources.topics import Subscription
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming import word_counts
from ledgerloom.streaming.queues import start_remainder_counts
from ledgerloom.streaming.runner import (
    run_until_stopped,
    start_batches,
    stop_gracefully,
)
from ledgerloom.streaming.sinks import print_batches
from ledgerloom.streaming.windows import (
    Windows,
    start_long_window_counts,
    with_event_time,
)
from tests.builders import Inbox, at, fail_once, delete_last_commit, make_df
from tests.comparison import collect_sorted_rows


@pytest.fixture
def inbox(spark, folder):
    return Inbox(
        spark, f"{folder}/inbox", "line string, sent_at timestamp_ntz, topic string"
    )


@pytest.fixture
def table(spark, folder):
    return VersionedTable(spark, f"{folder}/table")


@pytest.fixture
def log(spark, folder):
    return BatchLog(spark, f"{folder}/log")


def test_state_is_preserved_after_batch_replay(inbox, table, checkpoint):
    subscription = Subscription("subscribe", ["t"])
    for line in ("a b a", "a c"):
        inbox.deliver([(line, None, "t"), ("a", None, "other")])
        word_counts.start_topic_count(
            inbox.stream(), subscription, table, checkpoint
        ).awaitTermination()
        delete_last_commit(checkpoint)
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 1), ("c", 1)]


def test_sliding_count_writes_complete_sorted_output_including_late_rows(
    inbox, table, checkpoint
):
    inbox.deliver([("a", at(3600))], [("b a", at(5)), ("a", at(4.9))])
    word_counts.start_sliding_count(
        inbox.stream(), table, checkpoint, 10, 5
    ).awaitTermination()
    expected = [(-5, "a", 1), (0, "a", 2), (0, "b", 1), (5, "a", 1), (5, "b", 1)]
    expected += [(3595, "a", 1), (3600, "a", 1)]
    assert table.version() == 2
    files = sorted(table.read().inputFiles())
    written_rows = [
        row for file in files for row in table.spark.read.parquet(file).collect()
    ]
    assert written_rows == [(at(s), at(s + 10), word, n) for s, word, n in expected]


@pytest.mark.parametrize(("length", "slide"), [(5, 10), (5, 0), (0, None)])
def test_invalid_windows_are_rejected(length, slide):
    with pytest.raises(ValueError, match="slide"):
        Windows(length, slide)


def test_watermark_evicts_old_state_and_retains_results(inbox, table, checkpoint):
    inbox.deliver([("a", at(0))], [("a", at(100))], [("a", at(100.5)), ("a", at(95))])
    lines_df = inbox.stream()
    query = word_counts.start_interval_count(
        lines_df, table, checkpoint, lateness="10 seconds"
    )
    query.awaitTermination()
    actual = collect_sorted_rows(table.read(), "window_start", "occurrences")
    assert actual == [(at(0), 1), (at(95), 1), (at(100), 2)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_long_window_counts_resume_when_length_is_not_multiple_of_slide(
    inbox, table, checkpoint
):
    batches = [[0, 0.5, 6.9, 7], [3, -100]]
    for batch in batches:
        inbox.deliver([("x", at(second)) for second in batch])
        events_df = with_event_time(inbox.stream(), "sent_at")
        query = start_long_window_counts(
            events_df, Windows(7, 2), "line", table, checkpoint
        )
        query.awaitTermination()
        delete_last_commit(checkpoint)
    counts = {
        s: sum(s <= second < s + 7 for second in sum(batches, []))
        for s in range(-110, 10, 2)
    }
    assert collect_sorted_rows(table.read()) == [
        (at(s), at(s + 7), "x", n) for s, n in counts.items() if n
    ]


def test_sql_statement_runs_on_each_batch_separately(inbox, log, checkpoint):
    inbox.deliver([("a b", None, "t")], [("c", None, "t")])
    statement = "SELECT count(*) AS words, max(word) AS last FROM words"
    word_counts.start_batch_sql(
        inbox.stream(), statement, log, checkpoint
    ).awaitTermination()
    assert collect_sorted_rows(log.read(), "batch_no", "words", "last") == [
        (0, 2, "b"),
        (1, 1, "c"),
    ]


def test_each_file_in_input_directory_is_counted_once(spark, tmp_path, log, checkpoint):
    (input_dir := tmp_path / "watched").mkdir()
    for name, text in (("1.txt", "a b\r\na\tb\n"), ("2.txt", "a\n")):
        (input_dir / name).write_text(text)
        lines_df = stream_lines(spark, "text", {"path": str(input_dir)})
        word_counts.start_batch_counts(lines_df, log, checkpoint).awaitTermination()
    assert collect_sorted_rows(log.read(), "batch_no", "word") == [
        (0, "a"),
        (0, "a\tb"),
        (0, "b"),
        (1, "a"),
    ]


def test_initial_state_is_applied_once_and_counts_resume_after_failure(
    spark, inbox, table, log, checkpoint, monkeypatch
):
    seed_df = make_df(
        spark, "word string, running_count int", [("hello", 1), ("world", 1)]
    )

    def run_query():
        query = word_counts.start_seeded_count(
            inbox.stream(), seed_df, table, log, checkpoint
        )
        query.awaitTermination()

    inbox.deliver([("hello x hello",)])
    fail_once(monkeypatch, table, "upsert")
    with pytest.raises(StreamingQueryException, match="simulated outage"):
        run_query()
    inbox.deliver([("hello" + " x" * 25_000,)])
    run_query()
    expected = [("hello", n) for n in (2, 3, 4)] + [("x", n) for n in range(1, 25_002)]
    assert collect_sorted_rows(log.read(), "word", "running_count") == expected
    assert collect_sorted_rows(table.read()) == [
        ("hello", 4),
        ("world", 1),
        ("x", 25_001),
    ]


def test_dropped_word_count_is_preserved_on_replay_and_resets_with_new_checkpoint(
    spark, folder, inbox, checkpoint, caplog
):
    caplog.set_level(logging.INFO, "ledgerloom")
    output = word_counts.FilteredCounts(spark, f"{folder}/output")
    for line in ("a A b", "c A"):
        inbox.deliver([(line,)])
        query = word_counts.start_recoverable_count(inbox.stream(), output, checkpoint)
        query.awaitTermination()
        delete_last_commit(checkpoint)
    assert collect_sorted_rows(output.totals(query.id)) == [("A", 2, 3)]
    assert "3 words dropped through batch 1" in caplog.messages

    new_query = word_counts.start_recoverable_count(
        inbox.stream(), output, f"{folder}/new", ["A", "c"]
    )
    new_query.awaitTermination()
    assert collect_sorted_rows(output.totals(new_query.id)) == [
        ("a", 1, 3),
        ("b", 1, 3),
    ]


def test_queued_batches_are_processed_individually_in_order(
    spark, folder, log, checkpoint
):
    for batches in ([[-13, 3, 23], []], [[10]]):
        queue = BatchQueue(spark, f"{folder}/queue")
        for numbers in batches:
            queue.push(make_df(spark, "n bigint", [(n,) for n in numbers]))
        start_remainder_counts(queue, "n", log, checkpoint).awaitTermination()
    actual = collect_sorted_rows(log.read(), "batch_no", "remainder", "occurrences")
    assert actual == [(0, -3, 1), (0, 3, 2), (2, 0, 1)]


def test_print_batches_writes_to_console(inbox, checkpoint, capsys):
    counts_df = word_counts.count_words(inbox.deliver([("a",)], [("a",)]).stream())
    print_batches(counts_df, checkpoint, mode="complete").awaitTermination()
    assert "|a   |2 " in capsys.readouterr().out.partition("Batch 1")[2]


def test_graceful_stop_waits_for_running_batch(inbox, log, checkpoint):
    started = threading.Event()

    def slow_append(batch_df, batch):
        started.set()
        time.sleep(1)
        log.append(batch_df, batch)

    query = start_batches(
        inbox.deliver([("a",)]).stream(), slow_append, checkpoint, "1 second"
    )
    assert started.wait(60)
    stop_gracefully(query)
    assert not query.isActive and query.lastProgress["numInputRows"] == 1
    assert log.read().count() == 1


def test_query_failure_stops_other_queries(inbox, folder):
    stream = inbox.deliver([("a",)]).stream()
    healthy_query = start_batches(
        stream, lambda *_: None, f"{folder}/healthy", "1 second"
    )
    failing_query = start_batches(
        stream, lambda *_: 1 / 0, f"{folder}/failing", "1 second"
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        run_until_stopped([healthy_query, failing_query])
    assert not healthy_query.isActive
