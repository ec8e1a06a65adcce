"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df
from tests.comparison import get_physical_plan

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    key _key finding words grams position rank profile copy copies rate score hash chunk size owner
    summary sections counts tie features path part n_words n_tokens contaminated licences a.b
""".split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def collect_retained_documents(filtered_df: DataFrame) -> Counter:
    """Assert that passthrough columns are unchanged and return counts of (doc_id, text) pairs."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    rows = filtered_df.collect()
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return Counter(row[:2] for row in rows)


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def random_text(seed: int, n_words: int) -> str:
    return " ".join(random_words(random.Random(seed), n_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def assert_no_udf_or_cross_join(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
