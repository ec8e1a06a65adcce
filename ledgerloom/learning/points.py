"""Parsing of labelled points, stored one per line as a space-separated label and coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, get, when

from ledgerloom.functions.text import full_match, words
from ledgerloom.functions.vectors import is_finite
from ledgerloom.plans.shaping import with_column_no_inline
from ledgerloom.sources.lines import read_lines

DIMENSIONS = 10

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def parse_points(lines: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Parse ``line`` into ``label`` and ``coordinates``, skipping malformed lines.

    A valid line has a label of 1 or -1 followed by exactly ``dimensions`` finite decimal numbers.
    """
    matches_format = full_match(
        "line", f" *+{_NUMBER_PATTERN}(?: ++{_NUMBER_PATTERN}){{{dimensions}}} *+"
    )
    numbers = when(matches_format, words("line").try_cast("array<double>"))
    label = get("numbers", 0)
    is_valid = (
        (F.abs(label) == 1)
        & is_finite(array_min("numbers"))
        & is_finite(array_max("numbers"))
    )
    return (
        with_column_no_inline(lines, "numbers", numbers)
        .filter(is_valid)
        .withColumns(
            {
                "label": label.cast("int"),
                "coordinates": F.slice("numbers", 2, dimensions),
            }
        )
        .drop("line", "numbers")
    )


def read_points(
    spark: SparkSession, path: str, dimensions: int = DIMENSIONS, ordered: bool = False
) -> DataFrame:
    """Read points from text files or a Parquet table of lines, with ``line_no`` if ``ordered``."""
    return parse_points(read_lines(spark, path, ordered), dimensions)
