"""Element-wise aggregation of vectors across rows."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode

from ledgerloom.functions.vectors import is_finite
from ledgerloom.plans.lineage import materialize


def vector_means(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Compute the count, sum and mean of finite elements per ``key`` and ``dimension``.

    ``grand_total`` is the dimension's sum over all keys.
    """
    elements = df.select(key, posexplode(vector_col).alias("place", "element"))
    totals = (
        elements.filter(is_finite("element"))
        .groupBy(key, (col("place") + 1).alias("dimension"))
        .agg(count("*").alias("vectors"), F.sum("element").alias("total"))
        .withColumn("mean", col("total") / col("vectors"))
    )
    totals = materialize(totals, "vector-means")
    grand_totals = totals.groupBy("dimension").agg(F.sum("total").alias("grand_total"))
    return totals.join(grand_totals, "dimension").select(*totals.columns, "grand_total")


def sum_over_rows(
    df: DataFrame, batch_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum a model-sized array over all rows in a single pass.

    ``batch_fn`` receives a batch as one NumPy array per column and returns the batch's sum with
    the given ``shape``. Each task sums its batches, Spark aggregates the partial sums, and only
    the final array is collected to the driver.
    """
    size = math.prod(shape)

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in batches:
            partial_sum += batch_fn(*map(as_numpy, batch.columns))
        yield pa.record_batch({"place": np.arange(size), "value": partial_sum.ravel()})

    sums = (
        df.mapInArrow(sum_batches, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    total = np.zeros(size)
    for index, value in sums.collect():
        total[index] = value
    return total.reshape(shape)


def as_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric Arrow column to a 1-D array, or equal-length lists to a 2-D array."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    return column.to_numpy()
