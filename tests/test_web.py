"""Tests for access logs and page view metrics. All log lines and users are synthetic."""

import logging
from datetime import datetime

import pytest

from ledgerloom.sources.batch_log import BatchLog
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.web import metrics, queries, sql
from ledgerloom.web.access_log import parse_log, roll_up_log
from tests.builders import Inbox, at, delete_last_commit, make_df, lines
from tests.comparison import connect_duckdb, collect_sorted_rows


def make_log_line(
    user='"ann"', time="18/Jul/2011:23:59:59 +1000", request="GET /", size="300"
):
    return f'10.1.1.1 - {user} [{time}] "{request}" 304 {size} "http://a.example/" "Agent/1.0" x'


def view(second: float, user_id: int, status: int = 200) -> tuple:
    return at(second), f"/page\t{status}\t94709\t{user_id}"


@pytest.fixture
def inbox(spark, folder):
    return Inbox(spark, f"{folder}/inbox", "viewed_at timestamp_ntz, line string")


def test_roll_up_log_aggregates_plain_text_log(spark, tmp_path):
    log_lines = [make_log_line(size=size) for size in ("300", "321", "-")] + [
        make_log_line('"-"'),
        "# note",
        "",
    ]
    (tmp_path / "access.log").write_text("\n".join(log_lines) + "\n")
    assert collect_sorted_rows(roll_up_log(spark, str(tmp_path / "access.log"))) == [
        (None, None, None, 3, 300),
        ("10.1.1.1", '"ann"', "GET /", 3, 621),
    ]


def test_parse_log_nulls_invalid_timestamps_and_preserves_request_text(spark):
    invalid_timestamps = [
        "18/jul/2011:10:00:00 +0000",
        "18/Jul/2011:24:00:00 +0000",
        "1/Jul/2011:1:0:0 +0000",
    ]
    invalid_timestamps += ["31/Jun/2011:10:00:00 +0000", "18/Jul/2011:10:00:00 +0099"]
    request = 'GET /$1\\ "quoted" \u2028'
    timestamps = ["01/Jan/2024:00:30:00\t+0100", *invalid_timestamps]
    log_lines = [make_log_line(time=time, request=request) for time in timestamps]
    entries = parse_log(lines(spark, *log_lines)).orderBy("line_no").collect()
    assert [row.requested_at for row in entries] == [datetime(2023, 12, 31, 23, 30)] + [
        None
    ] * 5
    assert all(entry.matched and entry.request == request for entry in entries)


def test_unknown_metric_is_rejected(spark, inbox, folder, checkpoint):
    with pytest.raises(ValueError, match="error_rate"):
        metrics.start_metric(
            "fame", inbox.stream(), VersionedTable(spark, folder), checkpoint
        )


@pytest.mark.parametrize("name", ["active_users", "active_users_approx"])
def test_user_is_counted_once_per_window_across_batches_and_replays(
    spark, inbox, folder, checkpoint, name
):
    table = VersionedTable(spark, f"{folder}/table")
    batches = [[(0, 1), (1, 1), (500, 3)], [(14.5, 1), (1, 2)]]
    for batch in batches:
        stream = inbox.deliver([view(*event) for event in batch]).stream()
        metrics.start_metric(name, stream, table, checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    users_by_window = {
        start: {
            user_id
            for second, user_id in sum(batches, [])
            if start <= second < start + 15
        }
        for start in range(-20, 520, 2)
    }
    expected = [
        (at(start), len(users)) for start, users in users_by_window.items() if users
    ]
    assert collect_sorted_rows(table.read(), "window_start", "active_users") == expected


def test_error_rates_include_late_views_and_ignore_replays(
    spark, inbox, folder, checkpoint
):
    table = VersionedTable(spark, f"{folder}/table")
    batches = [[(0, 404), (500, 200)], [(3.5, 200)] * 19]
    for batch in batches:
        stream = inbox.deliver(
            [view(second, 1, status) for second, status in batch]
        ).stream()
        metrics.start_metric("error_rate", stream, table, checkpoint).awaitTermination()
        delete_last_commit(checkpoint)
    error_flags_by_window = {
        start: [
            status != 200
            for second, status in sum(batches, [])
            if 0 <= second - start < 30
        ]
        for start in range(-30, 520, 2)
    }
    assert collect_sorted_rows(
        table.read(), "window_start", "views", "error_rate", "flagged"
    ) == [
        (at(start), len(flags), sum(flags) / len(flags), 20 * sum(flags) > len(flags))
        for start, flags in error_flags_by_window.items()
        if flags
    ]


def test_approx_active_user_counts_are_within_tolerance(spark, medium_tables):
    with connect_duckdb(medium_tables) as connection:
        exact_rows = sorted(connection.sql(sql.PAGE_VIEW_ACTIVE_USERS).fetchall())
    approx_rows = collect_sorted_rows(
        queries.page_view_active_users_approx(spark, medium_tables)
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for (*_, view_count, estimate), (*_, user_count) in zip(approx_rows, exact_rows):
        assert (
            abs(estimate - user_count) <= max(1, 0.05 * user_count)
            and view_count >= user_count
        )


def test_known_user_views_are_all_stored_and_at_most_ten_are_logged(
    spark, inbox, folder, checkpoint, caplog
):
    caplog.set_level(logging.INFO, "ledgerloom")
    users_df = make_df(spark, "user_id bigint, name string", [(1, "Ann")])
    log = BatchLog(spark, f"{folder}/log")
    inbox.deliver([view(0, 1)] * 25 + [view(0, 2)])
    metrics.start_known_user_views(
        inbox.stream(), users_df, log, checkpoint
    ).awaitTermination()
    assert log.read().count() == 25
    assert sum(message.startswith("saw Ann") for message in caplog.messages) == 10
