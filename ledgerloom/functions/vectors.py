"""Arithmetic on dense vectors stored as numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, zip_with

from ledgerloom.functions.columns import ColumnLike, as_column


def is_finite(value: ColumnLike) -> Column:
    """Check that a value is neither NaN nor infinite; Spark orders NaN above infinity."""
    return F.abs(as_column(value)) < float("inf")


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the dot product of two vectors of equal length."""
    return _array_sum(zip_with(as_column(left), as_column(right), lambda a, b: a * b))


def squared_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the squared Euclidean distance between two vectors of equal length."""
    return _array_sum(
        zip_with(as_column(left), as_column(right), lambda a, b: (a - b) * (a - b))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
