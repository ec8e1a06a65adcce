"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.storage import Storage


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``base_dir``."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether the suffix of ``path`` denotes a Parquet table, not plain files or a topic."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``base_dir`` as a stream."""
    return stream_parquet(spark, table_path(base_dir, name))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream.

    If ``schema`` is omitted, it is inferred from the existing files. Either rate limit splits a
    backlog across multiple micro-batches without skipping any data.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if Storage(spark, path).is_file(path):
        # The file source only accepts directories and globs, so match the file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.read.schema(schema).parquet().limit(0)
