"""An append-only sink with atomic, idempotent batch writes."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.sources.storage import Storage
from ledgerloom.sources.tables import empty_table, stream_parquet

_BATCH_COLUMNS = [
    StructField("stream", StringType()),
    StructField("batch_no", LongType()),
]


@dataclass(frozen=True)
class Batch:
    """An input batch identifier that lets sinks detect replays.

    ``stream`` is a streaming query ID or any name the producer chooses; ``number`` increases
    with each batch of that stream.
    """

    stream: str
    number: int = 0

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", self.stream):
            raise ValueError(
                f"a batch name holds only letters, digits and _.-: {self.stream!r}"
            )


class BatchLog:
    """A standard Parquet dataset partitioned by ``stream`` and ``batch_no``.

    Each batch is written to a hidden staging directory and renamed when complete. If ``schema``
    is provided, the log can be read before the first append.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._storage = Storage(spark, path)

    def contains(self, batch: Batch) -> bool:
        return self._storage.exists(self._folder(batch))

    def is_empty(self) -> bool:
        stream_dirs = self._storage.names_in(self.path)
        return not any(
            self._storage.names_in(f"{self.path}/{name}") for name in stream_dirs
        )

    def append(
        self, df: DataFrame, batch: Batch, partition_by: str | None = None
    ) -> None:
        """Append ``df`` as ``batch``, skipping the write if that batch is already committed."""
        self._schema = self._schema or df.schema
        if self.contains(batch):
            return
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        df.write.parquet(staging_path, partitionBy=partition_by)
        self._storage.publish(staging_path, self._folder(batch))

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read ``batches`` (default: all), including the ``stream`` and ``batch_no`` columns."""
        schema = StructType([*self._row_schema(), *_BATCH_COLUMNS])
        paths = (
            [self.path]
            if batches is None
            else [self._folder(batch) for batch in batches]
        )
        if not paths or not self._storage.exists(self.path):
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def follow(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Read the log as a stream in which batches become visible once committed."""
        pattern = f"{self.path}/stream=*/batch_no=*"
        return stream_parquet(
            self.spark, pattern, self._row_schema(), None, bytes_per_batch
        )

    def _row_schema(self) -> StructType:
        if self._schema is None:
            if self.is_empty():
                raise FileNotFoundError(f"no batch has been written to {self.path}")
            self._schema = (
                self.spark.read.parquet(self.path).drop("stream", "batch_no").schema
            )
        return self._schema

    def _folder(self, batch: Batch) -> str:
        return f"{self.path}/stream={batch.stream}/batch_no={batch.number}"
