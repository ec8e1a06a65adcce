"""Streaming jobs that consume a batch queue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.batch_queue import BatchQueue
from ledgerloom.streaming.runner import BatchHandler, start_batches


def start_queue(
    queue: BatchQueue, handler: BatchHandler, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Call ``handler`` with one queued batch per trigger, in FIFO order."""

    def process_batch(_ticket: DataFrame, batch: Batch) -> None:
        handler(queue.batch(batch.number), batch)

    return start_batches(queue.tickets(), process_batch, checkpoint, every)


def start_remainder_counts(
    queue: BatchQueue,
    column: str,
    counts: BatchLog,
    checkpoint: str,
    divisor: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch's row counts by ``column % divisor``, which keeps the dividend's sign."""
    remainder = (col(column) % divisor).cast("int").alias("remainder")

    def append_counts(batch_df: DataFrame, batch: Batch) -> None:
        counts.append(
            batch_df.groupBy(remainder).agg(count("*").alias("occurrences")), batch
        )

    return start_queue(queue, append_counts, checkpoint, every)
