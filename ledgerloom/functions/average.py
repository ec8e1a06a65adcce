"""User-defined aggregate function (UDAF) for the exact average of integers or decimals.

Spark passes an entire group to a Python UDAF at once. To avoid loading large groups into
memory, the UDAF also accepts partial aggregates: pre-aggregate each input partition with
:func:`subtotals`, and the UDAF merges one row per partition.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, spark_partition_id
from pyspark.sql.types import DoubleType, IntegralType


def _exact_average(values: pa.Array, *counts: pa.Array) -> float | None:
    """Sum exactly and divide once, so the result is independent of row order and partitioning."""
    valid_mask = values.is_valid()
    valid_values = values.filter(valid_mask).to_pylist()
    count = (
        sum(counts[0].filter(valid_mask).to_pylist()) if counts else len(valid_values)
    )
    return float(sum(map(Fraction, valid_values)) / count) if count else None


def _exact_average_udf() -> Callable[..., Column]:
    return arrow_udf(_exact_average, DoubleType())


def exact_average(value: Column | str, count: Column | str | None = None) -> Column:
    """Average a group's non-null values, or merge partial sums of ``count`` values each."""
    return (
        _exact_average_udf()(value)
        if count is None
        else _exact_average_udf()(value, count)
    )


def register_exact_average(spark: SparkSession, name: str = "exact_average") -> None:
    """Register the UDAF for use in Spark SQL as ``name(value)`` or ``name(subtotal, count)``."""
    spark.udf.register(name, _exact_average_udf())


def subtotals(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``subtotal`` and ``value_count`` per key and partition, as input to the UDAF."""
    value = col(value_col)
    if isinstance(df.schema[value_col].dataType, IntegralType):
        value = value.cast("decimal(38,0)")
    return (
        df.withColumn("_task", spark_partition_id())
        .groupBy(*keys, "_task")
        .agg(F.sum(value).alias("subtotal"), F.count(value_col).alias("value_count"))
        .drop("_task")
    )
