"""Idempotent streaming sinks: executors write the data, and replayed batches add no duplicates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.lineage import cached, create_scratch_folder
from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming.runner import BatchHandler, start_batches


def append_batches(
    stream: DataFrame,
    log: BatchLog,
    checkpoint: str,
    every: str | None = None,
    per_batch: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Append each micro-batch to a log, applying the optional ``per_batch`` transform first."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        if log.contains(batch):
            _advance_state(batch_df)
        else:
            log.append(per_batch(batch_df) if per_batch else batch_df, batch)

    return start_batches(stream, append_batch, checkpoint, every)


def upsert_batches(
    agg_df: DataFrame,
    keys: Sequence[str],
    table: VersionedTable,
    checkpoint: str,
    every: str | None = None,
    mode: str = "update",
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the rows each batch emits."""
    table.create(agg_df.schema, keys)
    return start_batches(
        agg_df, make_idempotent_handler(table, table.upsert), checkpoint, every, mode
    )


def publish_complete(
    agg_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = None,
    order_by: Sequence[str] = (),
) -> StreamingQuery:
    """Publish a streaming aggregate's complete result as a new table version after each batch."""

    def publish_ordered(batch_df: DataFrame, batch: Batch) -> None:
        # Sorting scans its input twice, so cache it to run the stateful operator only once.
        with cached(batch_df):
            table.replace(batch_df.orderBy(*order_by), batch)

    table.create(agg_df.schema)
    handler = make_idempotent_handler(
        table, publish_ordered if order_by else table.replace
    )
    return start_batches(agg_df, handler, checkpoint, every, "complete")


def print_batches(
    stream: DataFrame,
    checkpoint: str,
    every: str | None = None,
    mode: str = "append",
    num_rows: int = 20,
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each batch without collecting the rest to the driver."""

    def show_batch(batch_df: DataFrame, batch: Batch) -> None:
        _advance_state(batch_df)
        print(f"Batch {batch.number}")
        batch_df.show(num_rows, truncate=False)

    return start_batches(stream, show_batch, checkpoint, every, mode)


def create_scratch_table(
    spark: SparkSession, purpose: str
) -> tuple[VersionedTable, str]:
    """Return a new table and checkpoint path for output that need not outlive the application."""
    folder = create_scratch_folder(spark, purpose)
    return VersionedTable(spark, f"{folder}/output"), f"{folder}/checkpoint"


def create_scratch_log(spark: SparkSession, purpose: str) -> tuple[BatchLog, str]:
    """Like :func:`create_scratch_table`, but return a batch log for append-only output."""
    folder = create_scratch_folder(spark, purpose)
    return BatchLog(spark, f"{folder}/output"), f"{folder}/checkpoint"


def make_idempotent_handler(table: VersionedTable, write: BatchHandler) -> BatchHandler:
    """Wrap ``write`` so that an already applied batch updates operator state without writing."""

    def write_if_new(batch_df: DataFrame, batch: Batch) -> None:
        if table.has_applied(batch):
            _advance_state(batch_df)
        else:
            write(batch_df, batch)

    return write_if_new


def _advance_state(batch_df: DataFrame) -> None:
    """Write a batch to the no-op sink, as Spark commits operator state only when rows are read."""
    batch_df.write.format("noop").mode("append").save()
