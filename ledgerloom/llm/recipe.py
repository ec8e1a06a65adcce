"""Production settings for a directory of corpus tables, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, when

from ledgerloom.llm.domains import DomainClassifier
from ledgerloom.llm.encoding import TextEncoder
from ledgerloom.llm.frames import bounded_sample
from ledgerloom.llm.mixing import MixTarget
from ledgerloom.llm.quality import QualityModel
from ledgerloom.llm.token_store import read_token_store, write_token_store
from ledgerloom.plans.lineage import create_scratch_folder
from ledgerloom.sources.tables import read_table

JUNK, ABUSIVE, CLEAN = 0, 1, 2
LANGUAGE_MIX = MixTarget({"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2})
# Maximum number of labelled documents used to train each classifier.
MAX_EXAMPLES = 10_000
TOKEN_STORE_SETTING = "spark.ledgerloom.tokenStore"


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model on ``labels`` to grade documents as junk, well-formed but abusive, or clean."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 1), ABUSIVE)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return QualityModel.fit(
        read_table(spark, data_dir, "documents"), ratings, MAX_EXAMPLES
    )


def train_language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier for the ``LANGUAGE_MIX`` domains on the documents listed in ``labels``."""
    labelled_ids = read_table(spark, data_dir, "labels").select("doc_id")
    examples = read_table(spark, data_dir, "documents").join(
        broadcast(bounded_sample(labelled_ids, MAX_EXAMPLES)), "doc_id", "left_semi"
    )
    return DomainClassifier.fit(examples, "lang", list(LANGUAGE_MIX.weights))


def store_tokens(documents: DataFrame) -> DataFrame:
    """Write a token store and read back each document's offset and checksum.

    The store is written to the new directory set in ``spark.ledgerloom.tokenStore``. If that is
    unset, it is written to a temporary directory that lasts until the application ends.
    """
    spark = documents.sparkSession
    store_dir = (
        spark.conf.get(TOKEN_STORE_SETTING, None)
        or f"{create_scratch_folder(spark, 'tokens')}/store"
    )
    write_token_store(documents, store_dir, TextEncoder.from_file())
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
