"""Streaming clickstream metrics, using the page view time as the event time."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming.runner import start_batches
from ledgerloom.streaming.sessions import start_sessions
from ledgerloom.streaming.sinks import upsert_batches
from ledgerloom.streaming.windows import (
    Windows,
    aggregate_by_window,
    start_distinct_counts,
    start_pane_totals,
    with_event_time,
)
from ledgerloom.web.page_views import STATUS_OK, page_views

log = logging.getLogger(__name__)

MAX_LOGGED_VIEWS = 10
# A zip code is flagged when its error rate exceeds one in this many views.
_VIEWS_PER_TOLERATED_ERROR = 20
_ACTIVITY_WINDOWS = Windows(15, 2)
# 2^13 HyperLogLog registers: 8 KB per window for a relative standard error near 1%.
_SKETCH_BITS = 13


def start_metric(
    name: str,
    records: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Keep ``table`` up to date with one of :data:`METRICS`."""
    if name not in METRICS:
        raise ValueError(
            f"unknown page view metric {name!r}; choose from {', '.join(METRICS)}"
        )
    views = with_event_time(page_views(records), "viewed_at", lateness)
    return METRICS[name](views, table, checkpoint, every)


def start_user_sessions(
    records: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    gap_seconds: int = 10,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's page views, counting views and errors per session."""
    views = page_views(records)
    measures = [
        measure.alias(name) for name, measure in _view_and_error_measures().items()
    ]
    return start_sessions(
        views,
        "user_id",
        "viewed_at",
        measures,
        table,
        checkpoint,
        gap_seconds,
        lateness,
        every,
    )


def start_known_user_views(
    records: DataFrame,
    users: DataFrame,
    output_log: BatchLog,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the views that match ``users`` (``user_id``, ``name``), and log a few per batch."""

    def process_batch(views: DataFrame, batch: Batch) -> None:
        known_user_views = views.join(users, "user_id").select(*views.columns, "name")
        output_log.append(known_user_views, batch)
        for row in output_log.read([batch]).take(MAX_LOGGED_VIEWS):
            log.info("saw %s on %s at %s", row.name, row.url, row.viewed_at)

    views = page_views(records).select("viewed_at", "user_id", "url")
    return start_batches(views, process_batch, checkpoint, every)


def _view_and_error_measures() -> dict[str, Column]:
    return {"views": count("*"), "errors": count_if(col("status") != STATUS_OK)}


def _make_view_count_metric(windows: Windows) -> Callable[..., StreamingQuery]:
    def start_view_counts(views: DataFrame, *output) -> StreamingQuery:
        counts = aggregate_by_window(views, windows, ["url"], count("*").alias("views"))
        return upsert_batches(counts, ["window_start", "url"], *output)

    return start_view_counts


def _start_error_rate(views: DataFrame, *output) -> StreamingQuery:
    rates = {
        "error_rate": col("errors") / col("views"),
        "flagged": col("errors") * _VIEWS_PER_TOLERATED_ERROR > col("views"),
    }
    measures = _view_and_error_measures()
    return start_pane_totals(
        views, Windows(30, 2), "zip_code", measures, *output, derived=rates
    )


def _start_active_users(views: DataFrame, *output) -> StreamingQuery:
    return start_distinct_counts(
        views, _ACTIVITY_WINDOWS, "user_id", "active_users", *output
    )


def _start_approx_active_users(views: DataFrame, *output) -> StreamingQuery:
    user_count = hll_sketch_estimate(hll_sketch_agg("user_id", _SKETCH_BITS)).alias(
        "active_users"
    )
    estimates = aggregate_by_window(
        views, _ACTIVITY_WINDOWS, [], count("*").alias("views"), user_count
    )
    return upsert_batches(estimates, ["window_start"], *output)


METRICS: dict[str, Callable[..., StreamingQuery]] = {
    "counts": _make_view_count_metric(Windows(1)),
    "sliding_counts": _make_view_count_metric(Windows(10, 2)),
    "error_rate": _start_error_rate,
    "active_users": _start_active_users,
    "active_users_approx": _start_approx_active_users,
}
