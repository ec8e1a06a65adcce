"""Predefined corpus queries over a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    map_from_arrays,
    sha2,
    size,
    sort_array,
)

from ledgerloom.llm import recipe
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.encoding import TextEncoder
from ledgerloom.llm.exact_dedup import exact_duplicates
from ledgerloom.llm.jaccard_join import near_duplicate_groups
from ledgerloom.llm.licence_templates import FAMILY_NAMES
from ledgerloom.llm.licences import scan_licences
from ledgerloom.llm.mixing import compute_sampling_rates
from ledgerloom.llm.quality import grade_documents
from ledgerloom.llm.token_counts import count_tokens, split_prose_sections
from ledgerloom.plans.shaping import ensure_parallelism
from ledgerloom.sources.tables import read_table


def domain_mix_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's sampling rate for the production language mix."""
    classifier = recipe.train_language_classifier(spark, sf_dir)
    rates = compute_sampling_rates(
        _read_documents(spark, sf_dir), classifier, recipe.LANGUAGE_MIX
    )
    posteriors = [
        col("posteriors")[name].alias(f"p_{name}") for name in classifier.domains
    ]
    return rates.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.75 Jaccard threshold."""
    return near_duplicate_groups(_read_documents(spark, sf_dir))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return exact_duplicates(read_table(spark, sf_dir, "documents")).drop("n_chunks")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    overlap = find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_listed(col("item_ids").cast("array<string>")), 256).alias("items_sha256"),
        "contaminated",
    )


def section_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's lead, body and footer."""
    token_counts = count_tokens(
        _read_documents(spark, sf_dir),
        split_prose_sections("text"),
        TextEncoder.from_file(),
    )
    by_section = map_from_arrays("sections.name", "sections.n_tokens")
    section_cols = [
        by_section[name].alias(f"{name}_tokens") for name in ("lead", "body", "footer")
    ]
    return token_counts.select(
        "doc_id", "n_tokens", *section_cols, "n_outside", "n_crossing"
    )


def licence_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate licence family mentions in each document and list all detected licences."""
    families = [template.label for template in FAMILY_NAMES]
    scanned = scan_licences(_read_documents(spark, sf_dir)).withColumn(
        "named", F.filter("licences", lambda match: match["label"].isin(families))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.start").alias("first_word"),
        array_max("named.start").alias("last_word"),
        _listed(col("named.label")).alias("base_labels"),
        _listed(col("licences.label")).alias("labels"),
        coalesce(array_max("licences.score"), lit(0.0)).alias("score"),
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is at least 50% likely to be clean."""
    model = recipe.train_quality_model(spark, sf_dir)
    return grade_documents(_read_documents(spark, sf_dir), model, recipe.CLEAN)


def token_store_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write binary token shards and read back each document's offset and checksum."""
    return recipe.store_tokens(read_table(spark, sf_dir, "documents"))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, sf_dir, "documents"))


def _listed(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
