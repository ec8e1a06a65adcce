"""Event-time windows.

By default there is no watermark: late rows always count toward their window, so state is kept
for all windows. Long-running jobs should pass ``lateness``, such as "10 minutes", to set a
watermark: state for older windows is then evicted, and rows later than that are dropped.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType

from ledgerloom.functions.columns import integer_divide
from ledgerloom.functions.times import from_instant, to_instant
from ledgerloom.operators.merging import upsert_deltas
from ledgerloom.session import session_settings
from ledgerloom.sources.batch_log import Batch
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming.runner import start_batches
from ledgerloom.streaming.sinks import make_idempotent_handler

EVENT_TIME = "event_time"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` seconds that start every ``slide`` seconds; tumbling by default."""

    length: int
    slide: int | None = None

    def __post_init__(self):
        if self.length < 1 or (
            self.slide is not None and not 1 <= self.slide <= self.length
        ):
            raise ValueError(
                f"the slide must be positive and no longer than the window: {self}"
            )

    def column(self) -> Column:
        """Return the ``window`` grouping column over the event time."""
        slide = self.slide or self.length
        return window(EVENT_TIME, f"{self.length} seconds", f"{slide} seconds")

    def panes(self) -> "Windows":
        """Return the largest tumbling windows that evenly divide both the length and the slide."""
        return Windows(math.gcd(self.length, self.slide or self.length))


def with_event_time(
    df: DataFrame, column: str, lateness: str | None = None
) -> DataFrame:
    """Add ``event_time`` from ``column``, with an optional watermark; NTZ is treated as UTC."""
    is_ntz = isinstance(df.schema[column].dataType, TimestampNTZType)
    events = df.withColumn(EVENT_TIME, to_instant(column) if is_ntz else col(column))
    return events.withWatermark(EVENT_TIME, lateness) if lateness else events


def aggregate_by_window(
    events: DataFrame, windows: Windows, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate per window and ``keys``, with ``window_start`` and ``window_end`` first."""
    totals = events.groupBy(windows.column(), *keys).agg(*measures)
    bounds = (
        from_instant(f"window.{edge}").alias(f"window_{edge}")
        for edge in ("start", "end")
    )
    return totals.select(*bounds, "*").drop("window")


def start_long_window_counts(
    events: DataFrame,
    windows: Windows,
    key: str,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``occurrences`` of each non-null ``key`` over heavily overlapping windows."""
    measures = {"occurrences": count("*")}
    return start_pane_totals(events, windows, key, measures, table, checkpoint, every)


def start_pane_totals(
    events: DataFrame,
    windows: Windows,
    key: str,
    measures: Mapping[str, Column],
    table: VersionedTable,
    checkpoint: str,
    every: str | None = None,
    derived: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Maintain additive ``measures`` and their ``derived`` columns per window and non-null key.

    Spark would replicate every event into each of its windows. Instead, each batch is
    pre-aggregated per pane, only the partial sums are replicated, and the result is added to the
    table. The table holds all the state, so late rows are never dropped.
    """

    def compute_window_totals(df: DataFrame) -> DataFrame:
        panes = df.groupBy(windows.panes().column(), key).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        # Panes explode into many rows: use all cores, and colocate adjacent panes so that
        # partial aggregation can combine them.
        time_bucket = integer_divide(unix_seconds("window.start"), windows.length)
        num_partitions = df.sparkSession.sparkContext.defaultParallelism
        return (
            _explode_windows(
                panes.repartition(num_partitions, key, time_bucket),
                "window.start",
                windows,
            )
            .groupBy("window_start", "window_end", key)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_deltas(table, compute_window_totals(batch_df), batch, derived)

    schema = compute_window_totals(events).withColumns(dict(derived or {})).schema
    table.create(schema, ["window_start", "window_end", key])
    return start_batches(events, upsert_batch, checkpoint, every)


def start_distinct_counts(
    events: DataFrame,
    windows: Windows,
    column: str,
    output_column: str,
    table: VersionedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the exact distinct count of ``column`` per window in ``output_column``.

    State is one row per window and value, kept on disk by RocksDB, so a window's values are never
    collected in one place. Unlike ``dropDuplicates``, an aggregation combines a hot key's rows
    before the shuffle. A value is new to its window if its first and last batch times are equal.
    """
    window_values = aggregate_by_window(
        events.dropna(subset=column).withColumn("batch_time", current_timestamp()),
        windows,
        [column],
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    bounds = ["window_start", "window_end"]

    def count_new_values(df: DataFrame) -> DataFrame:
        return df.filter("is_new").groupBy(*bounds).agg(count("*").alias(output_column))

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_deltas(table, count_new_values(batch_df), batch)

    table.create(
        window_values.select(
            *bounds, lit(0).cast("bigint").alias(output_column)
        ).schema,
        bounds,
    )
    with session_settings(events.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start_batches(
            window_values,
            make_idempotent_handler(table, upsert_batch),
            checkpoint,
            every,
            "update",
        )


def _explode_windows(df: DataFrame, time_column: str, windows: Windows) -> DataFrame:
    """Explode each row into the windows containing ``time_column``, without branching the plan."""
    slide = windows.slide or windows.length
    epoch_seconds = unix_seconds(time_column)
    latest_start = epoch_seconds - pmod(epoch_seconds, lit(slide))
    starts = sequence(latest_start, epoch_seconds - windows.length + 1, lit(-slide))
    return df.withColumn("start", explode(starts)).withColumns(
        {
            "window_start": from_instant(timestamp_seconds("start")),
            "window_end": from_instant(
                timestamp_seconds(col("start") + windows.length)
            ),
        }
    )
