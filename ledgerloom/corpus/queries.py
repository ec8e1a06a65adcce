"""Corpus queries that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.corpus.counting import check_round_trip, count_words, profile_lines
from ledgerloom.plans.lineage import create_scratch_folder
from ledgerloom.sources.tables import read_table, table_path


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return count_words(read_table(spark, sf_dir, "documents"))


def line_length_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute line counts and line length statistics per document source."""
    return profile_lines(read_table(spark, sf_dir, "documents"), by="source")


def text_round_trip_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check shared storage: write the documents as text, read them back, compare word counts."""
    target = f"{create_scratch_folder(spark, 'corpus')}/text"
    return check_round_trip(spark, table_path(sf_dir, "documents"), target)
