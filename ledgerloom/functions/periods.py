"""Accounting periods: calendar months encoded as yyyyMM integers.

Offsets and differences are computed on a continuous month index, so they use plain integer
arithmetic and remain correct across year boundaries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    dayofmonth,
    month,
    sequence,
    transform,
    try_to_date,
    when,
    year,
)

from ledgerloom.functions.columns import ColumnLike, as_column, integer_divide


def period_of(date: ColumnLike) -> Column:
    """Convert a date to its yyyyMM period."""
    return year(as_column(date)) * 100 + month(as_column(date))


def day_number(date: ColumnLike) -> Column:
    """Convert a date to a yyyyMMdd integer."""
    return period_of(date) * 100 + dayofmonth(as_column(date))


def year_of(period: ColumnLike) -> Column:
    """Return the calendar year of a period."""
    return integer_divide(period, 100).cast("int")


def first_day(date_key: ColumnLike) -> Column:
    """Return the start date of a yyyy, yyyyMM or yyyyMMdd integer, or null if it is invalid."""
    date_key = as_column(date_key)
    day_key = (
        when(date_key.between(1000, 9999), date_key * 10_000 + 101)
        .when(date_key.between(100_000, 999_999), date_key * 100 + 1)
        .when(date_key.between(10_000_000, 99_999_999), date_key)
    )
    return try_to_date(day_key.cast("string"), "yyyyMMdd")


def add_periods(period: ColumnLike, months: ColumnLike) -> Column:
    """Add ``months``, which may be negative, to a period."""
    return _from_month_index(_to_month_index(period) + as_column(months))


def periods_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of months from ``start`` to ``end``; negative if ``end`` is earlier."""
    return _to_month_index(end) - _to_month_index(start)


def periods_through(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the periods from ``start`` to ``end`` inclusive; empty if ``end`` is earlier."""
    return _period_range(_to_month_index(start), _to_month_index(end))


def periods_until(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the periods from ``start`` (inclusive) to ``end`` (exclusive)."""
    return _period_range(_to_month_index(start), _to_month_index(end) - 1)


def _to_month_index(period: ColumnLike) -> Column:
    return year_of(period) * 12 + as_column(period) % 100 - 1


def _from_month_index(month_number: Column) -> Column:
    return integer_divide(month_number, 12).cast("int") * 100 + month_number % 12 + 1


def _period_range(start: Column, end: Column) -> Column:
    indices = when(start > end, array().cast("array<int>")).otherwise(
        sequence(start, end)
    )
    return transform(indices, _from_month_index)
