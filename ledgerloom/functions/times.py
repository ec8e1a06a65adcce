"""Conversions between dates, timestamps and epoch values.

Table timestamps are TIMESTAMP_NTZ values interpreted as UTC. These functions are independent of
the session time zone, so a job returns the same results in every environment.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from ledgerloom.functions.columns import ColumnLike, as_column, integer_divide

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MS_PER_HOUR = 3_600_000
_MS_PER_DAY = 24 * _MS_PER_HOUR
# 0001-01-01 and 9999-12-31, in days since the Unix epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def epoch_micros(timestamp: ColumnLike) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch microseconds."""
    elapsed = as_column(timestamp) - expr(_EPOCH)
    return integer_divide(elapsed, expr("INTERVAL '0.000001' SECOND"))


def from_epoch_micros(micros: ColumnLike) -> Column:
    """Convert epoch microseconds to a UTC TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", as_column(micros), expr(_EPOCH))


def to_instant(timestamp: ColumnLike) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP_LTZ, which watermarks require."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: ColumnLike) -> Column:
    """Convert a TIMESTAMP_LTZ to a UTC TIMESTAMP_NTZ."""
    return from_epoch_micros(unix_micros(as_column(instant)))


def date_to_epoch_ms(date: ColumnLike, utc_offset_hours: int = 0) -> Column:
    """Convert a date to epoch milliseconds, using midnight at the given UTC offset."""
    days = unix_date(as_column(date)).cast("bigint")
    return days * _MS_PER_DAY - utc_offset_hours * _MS_PER_HOUR


def epoch_ms_to_date(millis: ColumnLike, utc_offset_hours: int = 0) -> Column:
    """Convert epoch milliseconds to a date at the given UTC offset; null outside years 1-9999."""
    millis = as_column(millis)
    min_millis = _FIRST_DAY * _MS_PER_DAY - utc_offset_hours * _MS_PER_HOUR
    max_millis = min_millis + (_LAST_DAY - _FIRST_DAY + 1) * _MS_PER_DAY - 1
    day = integer_divide(millis - min_millis, _MS_PER_DAY) + _FIRST_DAY
    return when(
        millis.between(min_millis, max_millis), date_from_unix_date(day.cast("int"))
    )
