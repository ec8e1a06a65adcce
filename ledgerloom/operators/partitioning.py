"""Hash-partition rows across a fixed number of writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import partition_of


def write_sorted_by_key(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    n_writers: int,
    row_number_col: str,
) -> DataFrame:
    """Hash-partition by ``keys``, write one sorted file per writer and read the result back.

    The result includes ``writer_no`` and ``row_number_col``, the 1-based row number within
    each key, ordered by ``sort_cols``.
    """
    if n_writers < 1:
        raise ValueError("at least one writer is needed")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    # `writer_no` matches the partition id assigned by `repartition`, so only one shuffle is needed.
    partitioned_df = df.repartition(n_writers, *keys).withColumns(
        {
            "writer_no": partition_of(F.hash(*keys), n_writers),
            row_number_col: row_number,
        }
    )
    partitioned_df.sortWithinPartitions("writer_no", *sort_cols).write.partitionBy(
        "writer_no"
    ).parquet(path)
    return (
        df.sparkSession.read.schema(partitioned_df.schema)
        .parquet(path)
        .select(*partitioned_df.columns)
    )
