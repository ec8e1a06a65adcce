"""Replay a static table through a streaming job in event-time order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    format_string,
    lit,
    percentile_approx,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.lineage import create_scratch_folder
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.tables import stream_parquet
from ledgerloom.streaming.windows import EVENT_TIME, with_event_time


def replay_in_time_order(
    df: DataFrame,
    time: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 4,
) -> None:
    """Replay ``df`` in event-time order, in up to ``num_batches`` batches of roughly equal size.

    ``start_query`` must start a query that processes the available data and terminates. It is
    called at least once, and resumes from its checkpoint for each subsequent batch.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(df.sparkSession, "replay")
    events = with_event_time(df, time)
    micros = unix_micros(EVENT_TIME)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = events.agg(percentile_approx(micros, quantiles)).first()[0] or []
    batch_index = sum(
        (when(micros > bound, 1).otherwise(0) for bound in upper_bounds), lit(0)
    )
    batched_df = events.select(
        *df.columns, format_string("%09d", batch_index).alias("delivery")
    )
    batched_df.write.parquet(f"{folder}/recorded", partitionBy="delivery")

    storage = Storage(spark, folder)
    stream = stream_parquet(spark, f"{folder}/arrived/*", df.schema)
    partitions = storage.names_in(f"{folder}/recorded")
    if not partitions:
        df.write.parquet(f"{folder}/arrived/nothing")
        start_query(stream).awaitTermination()
    for index, partition in enumerate(partitions):
        storage.publish(f"{folder}/recorded/{partition}", f"{folder}/arrived/{index}")
        start_query(stream).awaitTermination()
