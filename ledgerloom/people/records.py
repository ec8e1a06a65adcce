"""Convert person records between JSON lines, Parquet tables and topic messages."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    max_by,
    parse_json,
    schema_of_variant_agg,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.functions.hashing import partition_of
from ledgerloom.operators.json_records import decode_json
from ledgerloom.plans.lineage import cached
from ledgerloom.plans.shaping import ensure_parallelism
from ledgerloom.sources.batch_log import Batch, BatchLog
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.topics import Topic
from ledgerloom.sources.versioned import VersionedTable
from ledgerloom.streaming.sinks import append_batches

PERSON_SCHEMA = """
    id bigint, name string, age bigint, salary bigint, favorite_color string,
    address struct<city string, state string>
"""
MESSAGE_SCHEMA = "id bigint, name string, age bigint"


def decode_persons(lines: DataFrame) -> DataFrame:
    """Decode a person record from each line that is a single JSON object with an integer id.

    Other fields are null if missing or of the wrong type. Columns other than ``line`` are preserved.
    """
    return _select_valid_persons(
        decode_json(
            ensure_parallelism(lines), "line", StructType.fromDDL(PERSON_SCHEMA)
        )
    )


def get_latest_per_id(persons: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by id, taking ``columns`` from the record with the highest ``line_no``."""
    latest = max_by(struct(*columns), "line_no").alias("latest")
    return persons.groupBy("id").agg(latest).select("id", "latest.*")


def convert_to_parquet(
    lines: DataFrame, path: str, overwrite: bool = False, infer_schema: bool = False
) -> DataFrame:
    """Write person records to a typed table at ``path`` and read it back.

    Invalid lines are quarantined in the ``path/set_aside`` table. An existing path raises an error
    unless ``overwrite`` is set, which publishes the new rows as the next version of both tables.
    With ``infer_schema``, every field found in the input is kept, and fields with mixed types
    become variants.
    """
    spark = lines.sparkSession
    if not overwrite and Storage(spark, path).exists(path):
        raise FileExistsError(f"{path} exists; ask for overwriting to replace it")
    schema = _infer_schema(lines) if infer_schema else StructType.fromDDL(PERSON_SCHEMA)
    table = VersionedTable(spark, path)
    quarantine_table = VersionedTable(spark, f"{path}/set_aside")
    with cached(decode_json(ensure_parallelism(lines), "line", schema)) as decoded_df:
        invalid_df = decoded_df.filter("fields.id IS NULL").select(*lines.columns)
        for target, df in (
            (quarantine_table, invalid_df),
            (table, _select_valid_persons(decoded_df)),
        ):
            target.create(df.schema).replace(df)
    return table.read()


def publish_persons(
    persons: DataFrame, topic: Topic, partitions: int, batch: Batch
) -> None:
    """Publish each person's id, name and age, keyed and partitioned by id."""
    messages = persons.select(
        partition_of("id", partitions).alias("partition_no"),
        col("id").cast("string").alias("record_key"),
        to_json(struct("id", "name", "age"), {"ignoreNullFields": "false"}).alias(
            "payload"
        ),
    )
    topic.publish(messages, batch)


def start_person_consumer(
    messages: DataFrame,
    sink: BatchLog,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Decode a stream of person messages and append them, with partition and key, to a batch log."""
    decoded_df = decode_json(messages, "payload", StructType.fromDDL(MESSAGE_SCHEMA))
    persons = decoded_df.select("partition_no", "record_key", "fields.*")
    return append_batches(persons, sink, checkpoint_path, trigger_interval)


def _select_valid_persons(decoded_df: DataFrame) -> DataFrame:
    valid_df = decoded_df.filter("fields.id IS NOT NULL")
    return valid_df.select("*", "fields.*").drop("line", "fields", "all_fit")


def _infer_schema(lines: DataFrame) -> StructType:
    """Infer a merged schema from the lines that have an integer id."""
    decoded_df = decode_json(lines, "line", StructType.fromDDL("id bigint"))
    schema_agg = schema_of_variant_agg(parse_json("line"))
    inferred_ddl = decoded_df.filter("fields.id IS NOT NULL").agg(schema_agg).first()[0]
    if not inferred_ddl.startswith("OBJECT<"):
        return StructType.fromDDL(PERSON_SCHEMA)
    # Parquet does not support VOID (all-null) fields or empty structs.
    parquet_ddl = re.sub(r"\bVOID(?=[,>])|OBJECT<>", "VARIANT", inferred_ddl)
    return StructType.fromDDL(parquet_ddl.replace("OBJECT<", "STRUCT<"))
