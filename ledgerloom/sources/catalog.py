"""Catalog tables and views.

All tables are external, and each write goes to a new directory. Replacing a table therefore only
updates the catalog entry; files from previous runs are never deleted.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from ledgerloom.functions.hashing import partition_of

log = logging.getLogger(__name__)

# Hive text format: Ctrl-A field delimiter, no quoting, nulls written as \N.
DATA_FILE_FORMAT = {
    "sep": "\x01",
    "quote": "",
    "nullValue": r"\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def save_bucketed(
    df: DataFrame,
    table: str,
    base_dir: str,
    bucket_by: str,
    num_buckets: int,
    sort_by: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Save a bucketed table so that aggregations and joins on ``bucket_by`` avoid a shuffle.

    An existing external table with the same name is dropped first. Returns the saved table.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        _require_external(spark, table)
        spark.sql(f"DROP TABLE {table}")

    # Range-partition by (bucket, row hash) so that each task writes few files, while a skewed
    # bucket is still spread across many tasks.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    bucket_id = partition_of(F.hash(bucket_by), num_buckets)
    repartitioned_df = df.repartitionByRange(
        num_partitions, bucket_id, xxhash64(*df.columns)
    )

    writer = repartitioned_df.write.format("parquet").bucketBy(num_buckets, bucket_by)
    if sort_by:
        writer = writer.sortBy(sort_by)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(table, path=_new_location(base_dir))
    return spark.table(table)


def write_data_file(df: DataFrame, path: str) -> None:
    """Write ``df`` in Hive text format."""
    df.write.csv(path, **DATA_FILE_FORMAT)


def load_data_file(
    spark: SparkSession, path: str, table: str, schema: str, base_dir: str
) -> int:
    """Create or overwrite a catalog table from a Hive text file and return its row count.

    The table location is updated only after the write completes, so a rerun neither duplicates
    rows nor exposes an empty table to readers.
    """
    location = _new_location(base_dir)
    spark.read.csv(path, schema, **DATA_FILE_FORMAT).write.parquet(location)
    if spark.catalog.tableExists(table):
        _require_external(spark, table)
        spark.sql(f"ALTER TABLE {table} SET LOCATION :location", {"location": location})
    else:
        spark.catalog.createTable(table, location, "parquet")
    row_count = spark.table(table).count()
    log.info("%s holds %d rows", table, row_count)
    return row_count


def share_as_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as both a session-scoped and a global temporary view.

    Existing views with the same name are replaced. Returns the global view's qualified name.
    """
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    return f"{df.sparkSession.conf.get('spark.sql.globalTempDatabase')}.{name}"


def _new_location(base_dir: str) -> str:
    return f"{base_dir}/{uuid.uuid4().hex}"


def _require_external(spark: SparkSession, table: str) -> None:
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} exists and is not an external table, so it is not replaced"
        )
