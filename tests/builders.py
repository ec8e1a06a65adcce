"""Test helpers for building small inputs, writing streaming batches and simulating failures."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources.tables import stream_parquet


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict fields become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def lines(spark: SparkSession, *texts: str) -> DataFrame:
    return make_df(spark, "line_no bigint, line string", list(enumerate(texts)))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of New York's 2024 DST gap."""
    return datetime(2024, 3, 10, 2) + timedelta(seconds=seconds)


class Inbox:
    """A file-based streaming source that yields one micro-batch per file, in write order."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = Path(path)
        self.schema = schema
        self.path.mkdir()
        self.deliveries = 0

    def deliver(self, *batches: list) -> "Inbox":
        for rows in batches:
            self.deliveries += 1
            file = self.path / f"{self.deliveries}.parquet"
            pq.write_table(make_arrow_table(self.schema, rows), self.path / "_arriving")
            os.utime(self.path / "_arriving", (0, 1_700_000_000 + self.deliveries))
            (self.path / "_arriving").rename(file)
        return self

    def stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, str(self.path), self.schema, files_per_batch=1
        )


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before it was written."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def fail_once(monkeypatch, target: object, method_name: str) -> None:
    """Patch a method to raise ``OSError`` on its next call only."""
    original = getattr(target, method_name)

    def restore_and_raise(*_):
        monkeypatch.setattr(target, method_name, original)
        raise OSError("simulated outage")

    monkeypatch.setattr(target, method_name, restore_and_raise)
