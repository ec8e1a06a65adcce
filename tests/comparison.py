"""Test helpers for inspecting Spark results and comparing them with DuckDB."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.session import session_settings


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the number of rows output by its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.longMetric("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match DuckDB, ignoring row order and float rounding."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _column_types(table) -> dict[str, str]:
    """Return column types, stripping engine-specific list element names and nullability."""
    return {
        field.name: re.sub(r"(?<=list<)\w+: | not null", "", str(field.type))
        for field in table.schema
    }


def _sorted_rows(table) -> list[tuple]:
    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        return _nulls_first_key(non_floats), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _nulls_first_key(row) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
