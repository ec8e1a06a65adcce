"""General relational queries that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ledgerloom.functions.columns import sum_or_zero
from ledgerloom.operators.joins import Lookup, enrich
from ledgerloom.sources.tables import read_table


def two_lookup_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count line items and sum their quantities by part brand and supplier nation."""
    parts = read_table(spark, sf_dir, "part")
    suppliers = read_table(spark, sf_dir, "supplier")
    line_items = enrich(
        read_table(spark, sf_dir, "lineitem"),
        Lookup(parts, "p_partkey", "l_partkey", "p_brand", "brand"),
        Lookup(suppliers, "s_suppkey", "l_suppkey", "s_nationkey", "nation_key"),
    )
    return line_items.groupBy("brand", "nation_key").agg(
        count("*").alias("line_count"),
        sum_or_zero("l_quantity").alias("total_quantity"),
    )
