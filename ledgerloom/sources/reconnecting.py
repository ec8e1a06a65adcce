"""Custom streaming sources that reconnect and resume after connection failures.

A source is a set of named *feeds*, each an append-only sequence of rows that can be read from any
offset. Executors read the feeds in parallel; offsets are stored in the query's checkpoint.
"""

import json
import time
from abc import abstractmethod
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset
import pyarrow.parquet
from pyarrow.fs import FileSystem
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


@dataclass
class _OffsetRange(InputPartition):
    feed: str
    start: int
    end: int


class ReconnectingReader(DataSourceStreamReader):
    """Base stream reader with retries. Implement :meth:`feed_lengths` and :meth:`connect`.

    Options: ``rowsPerTask``; ``maxRetries``, the number of consecutive failures a task tolerates;
    and ``retryWaitSeconds``, the initial backoff, which doubles with each consecutive failure.
    """

    def __init__(self, options: Mapping[str, str]):
        self.rows_per_task = int(options.get("rowsPerTask", 1_000_000))
        self.max_retries = int(options.get("maxRetries", 5))
        self.retry_wait = float(options.get("retryWaitSeconds", 0.05))

    @abstractmethod
    def feed_lengths(self) -> dict[str, int]:
        """Return the current row count of each feed."""

    @abstractmethod
    def connect(self, feed: str, offset: int) -> Iterator[pa.RecordBatch]:
        """Yield a feed's rows starting at ``offset``. Raise ``OSError`` on connection failure."""

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return dict(sorted(self.feed_lengths().items()))

    def partitions(self, start: dict, end: dict) -> list[_OffsetRange]:
        return [
            _OffsetRange(feed, offset, min(offset + self.rows_per_task, end_offset))
            for feed, end_offset in end.items()
            for offset in range(start.get(feed, 0), end_offset, self.rows_per_task)
        ]

    def read(self, partition: _OffsetRange) -> Iterator[pa.RecordBatch]:
        offset, retries = partition.start, 0
        while True:
            try:
                for batch in self.connect(partition.feed, offset):
                    sliced_batch = batch.slice(0, partition.end - offset)
                    if sliced_batch.num_rows:
                        yield sliced_batch
                        offset, retries = offset + sliced_batch.num_rows, 0
                    if offset == partition.end:
                        return
                raise ConnectionError(f"{partition.feed} ended early, at row {offset}")
            except OSError:
                if retries == self.max_retries:
                    raise
                time.sleep(self.retry_wait * 2**retries)
                retries += 1


class ParquetFeedReader(ReconnectingReader):
    """A stream reader that treats each Parquet file under the ``path`` option as a feed.

    Files are immutable, so each is recorded once in a numbered manifest in the ``listings``
    directory. The stream offset is then just the manifest count, regardless of the number of
    files. That directory belongs to a single query and must be retained as long as its checkpoint.
    """

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        super().__init__(options)
        if "listings" not in options:
            raise ValueError(
                "the option listings must name a folder for the files seen so far"
            )
        self.path = options["path"]
        self.schema = to_arrow_schema(schema)
        self.filesystem = _dataset(self.path, self.schema).filesystem
        self._listings = options["listings"]
        self._n_listings, self._listed = 0, set()

    def feed_lengths(self) -> dict[str, int]:
        """Return the row count of each file not yet recorded in a manifest."""
        files = _dataset(self.path, self.schema).get_fragments()
        new_files = [file for file in files if file.path not in self._listed]
        with ThreadPoolExecutor() as pool:
            return dict(
                pool.map(lambda file: (file.path, file.metadata.num_rows), new_files)
            )

    def initialOffset(self) -> dict:
        return {"listings": 0}

    def latestOffset(self) -> dict:
        self._read_further_listings()
        if new_feed_lengths := super().latestOffset():
            fs, path = self._listing_file(self._n_listings)
            with fs.open_output_stream(f"{path}.draft") as staging_file:
                staging_file.write(json.dumps(new_feed_lengths).encode())
            fs.move(f"{path}.draft", path)
            self._read_further_listings()
        return {"listings": self._n_listings}

    def partitions(self, start: dict, end: dict) -> list[_OffsetRange]:
        end_offsets = {}
        for manifest_id in range(start["listings"], end["listings"]):
            end_offsets |= self._listing(manifest_id)
        return super().partitions({}, end_offsets)

    def connect(self, feed: str, offset: int) -> Iterator[pa.RecordBatch]:
        with pyarrow.parquet.ParquetFile(feed, filesystem=self.filesystem) as file:
            row_groups, rows_to_skip = list(range(file.num_row_groups)), offset
            while (
                row_groups
                and file.metadata.row_group(row_groups[0]).num_rows <= rows_to_skip
            ):
                rows_to_skip -= file.metadata.row_group(row_groups.pop(0)).num_rows
            for batch in file.iter_batches(10_000, row_groups, self.schema.names):
                yield batch.slice(min(rows_to_skip, batch.num_rows)).cast(self.schema)
                rows_to_skip = max(0, rows_to_skip - batch.num_rows)

    def _read_further_listings(self) -> None:
        with suppress(FileNotFoundError):
            while True:
                self._listed.update(self._listing(self._n_listings))
                self._n_listings += 1

    def _listing(self, manifest_id: int) -> dict[str, int]:
        fs, path = self._listing_file(manifest_id)
        with fs.open_input_stream(path) as manifest_file:
            return json.loads(manifest_file.read())

    def _listing_file(self, manifest_id: int) -> tuple[FileSystem, str]:
        uri = (
            self._listings if self._listings[0] == "/" else quote(self._listings, ":/@")
        )
        fs, manifest_dir = FileSystem.from_uri(uri)
        fs.create_dir(manifest_dir)
        return fs, f"{manifest_dir}/{manifest_id}.json"


class ParquetFeedSource(DataSource):
    """The ``parquet_feed`` streaming source. Register it with ``spark.dataSource.register``."""

    @classmethod
    def name(cls) -> str:
        return "parquet_feed"

    def schema(self) -> StructType:
        return from_arrow_schema(
            _dataset(self.options["path"]).schema, prefer_timestamp_ntz=True
        )

    def streamReader(self, schema: StructType) -> ParquetFeedReader:
        return ParquetFeedReader(schema, self.options)


def _dataset(
    path: str, schema: pa.Schema | None = None
) -> pyarrow.dataset.FileSystemDataset:
    return pyarrow.dataset.dataset(path, schema, format="parquet")
