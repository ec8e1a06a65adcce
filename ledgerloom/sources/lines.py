"""Reading, writing, streaming and parsing line-oriented text."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    expr,
    get,
    split,
    trim,
    when,
)

from ledgerloom.functions.text import parse_digits
from ledgerloom.sources.tables import is_parquet, stream_parquet
from ledgerloom.sources.topics import from_kafka_columns

# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {"int": 9, "bigint": 18}
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str, ordered: bool = False) -> DataFrame:
    """Read a ``line`` column from text files, or from a table if ``path`` ends in ``.parquet``.

    If ``ordered`` is set, also include ``line_no``, which is unique and sorts in file order. For
    text files it is a struct of file path, split offset and row ID, because a sequential number
    would require another pass.
    """
    columns = ["line_no", "line"] if ordered else ["line"]
    if is_parquet(path):
        return spark.read.parquet(path).select(*columns)
    position = (
        "_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()"
    )
    lines_df = spark.read.text(path).selectExpr(
        f"struct({position}) AS line_no", "value AS line"
    )
    return lines_df.select(*columns)


def write_lines(df: DataFrame, column: str, path: str, append: bool = False) -> None:
    """Write the non-null values of ``column`` as newline-terminated UTF-8 text.

    ``path`` must not exist unless ``append`` is set. Readers strip a leading U+FEFF as a byte
    order mark (BOM), so a file whose data starts with that character gets an extra BOM.
    """
    is_first_row = expr(
        "monotonically_increasing_id() = bigint(spark_partition_id()) << 33"
    )
    needs_bom = is_first_row & col(column).startswith(_BYTE_ORDER_MARK)
    line = concat(when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), column)
    writer = (
        df.select(column).dropna().select(line).write.option("maxRecordsPerFile", 0)
    )
    writer.mode("append" if append else "error").text(path)


def stream_lines(
    spark: SparkSession, source: str, options: Mapping[str, str]
) -> DataFrame:
    """Read any Spark streaming source as a stream with at least ``line`` and ``sent_at``.

    ``source`` is ``text`` for a monitored directory, ``socket``, ``kafka``, ``parquet`` or the name
    of a registered source. If the source has no timestamp, the micro-batch timestamp is used.
    """
    if source == "parquet":
        files_per_batch = options.get("maxFilesPerTrigger")
        df = stream_parquet(spark, options["path"], files_per_batch=files_per_batch)
    elif source == "kafka":
        kafka_df = spark.readStream.load(format="kafka", includeHeaders=True, **options)
        df = from_kafka_columns(kafka_df)
    else:
        df = spark.readStream.load(format=source, **options)
    lines_df = df.withColumnsRenamed(
        {"value": "line", "payload": "line", "timestamp": "sent_at"}
    )
    if "sent_at" in lines_df.columns:
        return lines_df
    return lines_df.withColumn("sent_at", current_timestamp())


def split_fields(
    df: DataFrame,
    schema_text: str,
    types: Mapping[str, str] | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Split lines on ``delimiter`` into the columns listed in ``schema_text``, e.g. "name age".

    Quotes are treated as literal characters, and extra fields are ignored. Columns listed in
    ``types`` are trimmed and cast, with invalid values becoming null; the rest stay raw strings.
    ``int`` and ``bigint`` values must contain only digits.
    """
    fields = split("line", "".join(rf"\x{{{ord(char):x}}}" for char in delimiter))
    columns = []
    for index, name in enumerate(schema_text.split()):
        value = get(fields, index)
        dtype = (types or {}).get(name)
        if dtype in _SAFE_DIGITS:
            value = parse_digits(trim(value), _SAFE_DIGITS[dtype], dtype)
        elif dtype:
            value = trim(value).try_cast(dtype)
        columns.append(value.alias(name))
    return df.select(*columns)
