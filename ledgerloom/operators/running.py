"""Running sums that avoid shuffling all rows for a key to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    block: Sequence[str],
    order: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key running sum, including the current row, for each of ``values``.

    Rows are ordered by the ``block`` columns, then by ``order``. Blocks are summed independently,
    and only block totals are combined per key. Keys, blocks and values must not be null.
    """
    block_keys = [*keys, *block]
    sum_exprs = (F.sum(value).alias(name) for name, value in values.items())
    key_window = Window.partitionBy(*keys).orderBy(*block)
    offset_exprs = {name: F.sum(name).over(key_window) - col(name) for name in values}
    block_offsets = df.groupBy(*block_keys).agg(*sum_exprs).withColumns(offset_exprs)
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(block_offsets, block_keys).withColumns(
        {
            name: col(name) + F.sum(value).over(block_window)
            for name, value in values.items()
        }
    )
