"""Pipeline that converts raw documents into binary token shards for training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, regardless of their names. Text is never truncated, and empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import recipe
from ledgerloom.llm.decontamination import drop_contaminated
from ledgerloom.llm.frames import materialise
from ledgerloom.llm.jaccard_join import drop_near_duplicates
from ledgerloom.llm.mixing import mix_documents
from ledgerloom.llm.quality import drop_low_grades
from ledgerloom.plans.shaping import ensure_parallelism
from ledgerloom.sources.tables import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, abusive, null and blank documents, based only on each row's text."""
    return drop_low_grades(
        docs, recipe.train_quality_model(spark, sf_dir), recipe.CLEAN
    )


def keep_one_per_family(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest id (nulls last)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target language mix and drop blank texts. Upsampled rows keep their id."""
    return mix_documents(
        docs, recipe.train_language_classifier(spark, sf_dir), recipe.LANGUAGE_MIX
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return a listing of their contents.

    Every row is written, including duplicates and null ids. Null text is treated as empty.
    """
    return recipe.store_tokens(docs)


STAGES = [
    ("quality", keep_clean),
    ("near_duplicates", keep_one_per_family),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_languages),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = ensure_parallelism(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
