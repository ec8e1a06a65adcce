"""Parsing of page links from edge lists with one source and target URL per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, size

from ledgerloom.functions.text import words
from ledgerloom.plans.shaping import with_column_no_inline
from ledgerloom.sources.lines import read_lines


def parse_links(lines: DataFrame) -> DataFrame:
    """Parse distinct (``source_url``, ``target_url``) pairs, skipping incomplete lines."""
    return (
        with_column_no_inline(lines, "tokens", words("line", " \t"))
        .filter(size("tokens") >= 2)
        .select(
            get("tokens", 0).alias("source_url"), get("tokens", 1).alias("target_url")
        )
        .distinct()
    )


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """Read links from plain text files or a Parquet table of lines."""
    return parse_links(read_lines(spark, path))
