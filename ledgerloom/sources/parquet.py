"""Parquet helpers for partitioned writes, schema merging and direct SQL queries on files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.columns import quoted


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` partitioned by ``column`` and read it back.

    Nulls and empty strings share a partition and are both read back as null. Rebalancing writes
    one file per rare value while still spreading a skewed value across many tasks.
    """
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    # An explicit schema prevents a partition value such as "007" from being inferred as a number.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Write ``df`` with its own schema as the partition ``column=value`` under ``path``."""
    df.write.parquet(f"{path}/{column}={value}")


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet directory, merging the schemas of all its files."""
    return spark.read.option("mergeSchema", True).parquet(path)


def query_parquet(
    spark: SparkSession,
    query: str,
    path: str,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL directly on Parquet files without registering a table.

    In ``query``, ``{file}`` refers to the data at ``path`` and ``:name`` is bound from ``params``.
    """
    return spark.sql(
        query.replace("{file}", f"parquet.{quoted(path)}"), dict(params or {})
    )
