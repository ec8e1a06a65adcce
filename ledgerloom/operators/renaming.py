"""Bulk renaming and casting of DataFrame columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


def camel_case(name: str) -> str:
    """Convert a name like ``MODIFY_TIME`` to ``modifyTime``. Names with no underscore are unchanged."""
    if "_" not in name:
        return name
    head, *rest = name.split("_")
    return head.lower() + "".join(part[:1].upper() + part[1:].lower() for part in rest)


def with_camel_case_names(df: DataFrame) -> DataFrame:
    """Rename every column from snake case to camel case."""
    new_names = [camel_case(name) for name in df.columns]
    if len(set(new_names)) < len(set(df.columns)):
        raise ValueError(f"different columns would get the same name: {new_names}")
    return df.toDF(*new_names)


def with_schema_by_position(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Rename and cast columns by position to match ``schema``."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if len(schema) != len(df.columns):
        raise ValueError(
            f"the schema has {len(schema)} fields for {len(df.columns)} columns"
        )
    temp_names = [f"column_{i}" for i in range(len(schema))]
    columns = (
        col(name).cast(field.dataType).alias(field.name)
        for name, field in zip(temp_names, schema)
    )
    return df.toDF(*temp_names).select(*columns)
