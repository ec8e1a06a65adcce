"""Small helpers shared by the column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit

ColumnLike = Column | str | int


def as_column(value: ColumnLike) -> Column:
    """Convert to a Column, treating a string as a column name and an integer as a literal."""
    if isinstance(value, Column):
        return value
    return col(value) if isinstance(value, str) else lit(value)


def integer_divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide integers, truncating towards zero. Exact over the full 64-bit range."""
    return call_function("div", as_column(dividend), as_column(divisor))


def sum_or_zero(value: ColumnLike) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(as_column(value)), lit(0))


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
