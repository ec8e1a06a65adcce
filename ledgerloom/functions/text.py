"""Column expressions for tokenizing, matching, parsing and aggregating strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    sort_array,
    split,
    struct,
    when,
)

from ledgerloom.functions.columns import ColumnLike, as_column

ASCII_WHITESPACE = " \t\n\v\f\r"


def words(text: ColumnLike, separators: str = " ") -> Column:
    """Split on any character in ``separators`` and drop empty tokens. Null text returns null."""
    if separators == " ":
        # Splitting on a single space bypasses the regex engine.
        pattern = " "
    else:
        pattern = "[" + "".join(rf"\x{{{ord(char):x}}}" for char in separators) + "]+"
    return array_remove(split(as_column(text), pattern), "")


def full_match(text: ColumnLike, pattern: str) -> Column:
    """Check whether all of ``text``, including any trailing newline, matches the regex."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_digits(text: ColumnLike, max_digits: int, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it is 1 to ``max_digits`` ASCII digits; otherwise null."""
    text = as_column(text)
    return when(full_match(text, f"[0-9]{{1,{max_digits}}}"), text.try_cast(data_type))


def ordered_string_agg(value_col: str, separator: str, order_by: str) -> Column:
    """Concatenate a group's non-null values sorted by ``order_by``; null if there are none."""
    entry = struct(col(order_by).alias("rank"), col(value_col).alias("value"))
    entries = sort_array(collect_list(when(col(value_col).isNotNull(), entry)))
    return when(count(value_col) > 0, array_join(entries["value"], separator))
