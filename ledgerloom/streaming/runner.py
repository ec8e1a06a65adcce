"""Start and stop streaming jobs.

Every job takes a ``checkpoint`` directory and ``every``: a trigger interval such as "1 second"
to keep running, or ``None`` to process the available data and terminate.
"""

import signal
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.batch_log import Batch

BatchHandler = Callable[[DataFrame, Batch], None]

_POLL_SECONDS = 0.1


def start_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its identifier.

    Spark commits progress only after ``handler`` returns, and after a failure replays the same
    rows with the same identifier. The identifier includes the query ID, which is stored in the
    checkpoint, so batches from a new checkpoint are never mistaken for replays.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, Batch(query_id.result(), batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    query_id.set_result(str(query.id))
    return query


def stop_gracefully(query: StreamingQuery, timeout_seconds: float = 600) -> None:
    """Wait for the in-flight micro-batch to finish, then stop the query.

    A batch that starts just before the stop, or exceeds the timeout, is interrupted. This
    leaves no partial writes in this library's sinks, and the batch is replayed on restart.
    """
    deadline = time.monotonic() + timeout_seconds
    last_trigger = _last_trigger_timestamp(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _last_trigger_timestamp(query) == last_trigger
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


def run_until_stopped(
    queries: Sequence[StreamingQuery], stop_event: threading.Event | None = None
) -> None:
    """Wait until all queries end, one fails or ``stop_event`` is set; stop the rest in order."""
    stop_event = stop_event or threading.Event()
    try:
        while any(query.isActive for query in queries):
            if any(query.exception() for query in queries) or stop_event.wait(
                _POLL_SECONDS
            ):
                break
    finally:
        for query in queries:
            stop_gracefully(query)
    for query in queries:
        if error := query.exception():
            raise error


@contextmanager
def shutdown_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGTERM or SIGINT. Must be used from the main thread."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _last_trigger_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress["timestamp"] if progress else None
