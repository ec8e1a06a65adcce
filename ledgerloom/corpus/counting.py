"""Word counts and line statistics for documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    split,
)

from ledgerloom.functions.columns import sum_or_zero
from ledgerloom.functions.text import ASCII_WHITESPACE, words
from ledgerloom.plans.shaping import ensure_parallelism
from ledgerloom.sources.lines import read_lines, write_lines
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.tables import is_parquet

_ROUND_TRIP_SEPARATORS = " \t\n\r"


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with a ``text`` column, or text files with one document per line."""
    if not Storage(spark, path).exists(path):
        raise FileNotFoundError(f"there is no corpus at {path}")
    if is_parquet(path):
        return spark.read.parquet(path)
    return read_lines(spark, path).withColumnRenamed("line", "text")


def count_words(documents: DataFrame, separators: str = ASCII_WHITESPACE) -> DataFrame:
    """Count each word in ``text``. Map-side aggregation means only partial counts are shuffled."""
    grouped = _explode_words(documents, separators).groupBy("word")
    return grouped.agg(count("*").alias("occurrences"))


def profile_lines(documents: DataFrame, by: str) -> DataFrame:
    """Compute line counts and length statistics (in code points) of ``text``, grouped on ``by``."""
    lines = documents.select(by, explode(split("text", "\n")).alias("line"))
    return (
        lines.select(by, length("line").alias("length"))
        .groupBy(by)
        .agg(
            count("*").alias("line_count"),
            count_if(col("length") == 0).alias("empty_lines"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
            F.sum("length").alias("total_length"),
        )
    )


def check_round_trip(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write a corpus as text to a new ``target`` directory, reread it and compare word counts."""
    documents = read_corpus(spark, source)
    write_lines(documents, "text", target)
    return compare_word_counts(documents, read_corpus(spark, target))


def compare_word_counts(source_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return one row with both word totals, the number of mismatched counts and a match flag."""
    tagged_dfs = [
        _explode_words(documents, _ROUND_TRIP_SEPARATORS).withColumn(
            "is_stored", lit(is_stored)
        )
        for documents, is_stored in ((source_df, False), (stored_df, True))
    ]
    return (
        DataFrame.union(*tagged_dfs)
        .groupBy("word")
        .agg(
            expr("count_if(NOT is_stored) AS source"),
            expr("count_if(is_stored) AS stored"),
        )
        .agg(
            sum_or_zero("source").alias("source_words"),
            sum_or_zero("stored").alias("stored_words"),
            count_if(col("source") != col("stored")).alias("differing_words"),
        )
        .withColumn("agree", col("differing_words") == 0)
    )


def _explode_words(documents: DataFrame, separators: str) -> DataFrame:
    texts = ensure_parallelism(documents.select("text"))
    return texts.select(explode(words("text", separators)).alias("word"))
