"""Tab-separated click records: ``url``, ``status``, ``zip_code`` and ``user_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, get, split, when

FIELD_TYPES = {"url": "string", "status": "int", "zip_code": "int", "user_id": "bigint"}
STATUS_OK = 200

_WELL_FORMED_PATTERN = r"\A[^\t]*+\t[0-9]{1,9}\t[0-9]{1,9}\t[0-9]{1,18}(\t|\z)"


def parse_page_views(records: DataFrame) -> DataFrame:
    """Flag records as ``well_formed`` and add their fields and ``clean_line``, null if invalid."""
    flagged = records.withColumn("well_formed", col("line").rlike(_WELL_FORMED_PATTERN))
    parsed = _with_fields(flagged, when(col("well_formed"), col("line")))
    return parsed.withColumn("clean_line", when(col("well_formed"), format_page_view()))


def page_views(records: DataFrame) -> DataFrame:
    """Return the well-formed records, with ``line`` replaced by its typed fields."""
    return _with_fields(
        records.filter(col("line").rlike(_WELL_FORMED_PATTERN)), col("line")
    )


def format_page_view() -> Column:
    """Serialize a page view's fields as a tab-separated line."""
    return concat_ws("\t", *FIELD_TYPES)


def _with_fields(records: DataFrame, line: Column) -> DataFrame:
    parts = split(line, "\t", len(FIELD_TYPES) + 1)
    fields = {
        name: get("_pieces", index).try_cast(data_type)
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    }
    return (
        records.withColumn("_pieces", parts).withColumns(fields).drop("line", "_pieces")
    )
