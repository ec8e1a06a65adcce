"""A keyed Parquet table with atomic commits and idempotent batch writes.

Plain Parquet has no ``MERGE``. Each upsert writes a delta folder with only the changed rows,
and a small version file that lists the active folders; publishing that file is the commit.
Write cost therefore scales with the change rather than the table, and readers always see a
consistent snapshot. Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, row_number, when
from pyspark.sql.types import StructType

from ledgerloom.sources.batch_log import Batch
from ledgerloom.sources.keyed import RowFilter
from ledgerloom.sources.storage import Storage
from ledgerloom.sources.tables import empty_table

# Exceeding this folder count triggers compaction of the most recent folders.
MAX_FOLDERS = 12
# Partition column that identifies a row's folder. Its values sort in version order.
_FOLDER = "written_in"
# Tombstone flag that marks a key as deleted.
_REMOVED = "_removed"


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    keys: list[str]
    folders: list[str]
    last_batches: dict[str, int]

    def includes(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.stream, -1) >= batch.number
        )


class VersionedTable:
    """A versioned, merge-on-read Parquet table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._storage = Storage(spark, path)
        self._seen: _Version | None = None
        self._highest: dict[tuple, int | None] = {}

    def exists(self) -> bool:
        return self._storage.exists(self._version_file(0))

    def version(self) -> int:
        """Return the current version number, which each commit increments by one."""
        return self._latest().number

    def keys(self) -> list[str]:
        return self._latest().keys

    def has_applied(self, batch: Batch | None) -> bool:
        return self._latest().includes(batch)

    def create(
        self, content: DataFrame | StructType, keys: Sequence[str] = ()
    ) -> "VersionedTable":
        """Create the table from a DataFrame, or empty from a schema, if it does not exist."""
        if not self.exists():
            is_dataframe = isinstance(content, DataFrame)
            schema = content.schema if is_dataframe else content
            folders = [self._write(content, 0)] if is_dataframe else []
            self._publish(
                _Version(0, schema.toNullable().jsonValue(), list(keys), folders, {})
            )
        return self

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Read the current version, applying ``row_filter`` before any shuffle."""
        version = self._latest()
        if row_filter or len(version.folders) < 2:
            df = self._newest_rows(version, version.folders, row_filter)
        else:
            # The base folder holds most rows, and is not shuffled as long as the deltas are small.
            base_df = self._newest_rows(version, version.folders[:1])
            delta_df = self._newest_rows(version, version.folders[1:])
            join_condition = [
                base_df[key].eqNullSafe(delta_df[key]) for key in version.keys
            ]
            df = base_df.join(delta_df, join_condition, "left_anti").unionByName(
                delta_df
            )
        return df.filter(isnull(_REMOVED)).drop(_REMOVED)

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have one row per key, unless the batch was already applied.

        Keys in ``deletes`` are deleted in the same commit and must not also appear in ``df``.
        """
        version = self._latest()
        if not version.keys:
            raise ValueError(f"the table at {self.path} has no keys to match rows by")
        if version.includes(batch):
            return
        schema = StructType.fromJson(version.schema)
        if missing := set(schema.names) - set(df.columns):
            raise ValueError(f"rows for {self.path} lack the columns {sorted(missing)}")
        changes = df.to(schema)
        if deletes is not None:
            tombstones = deletes.select(*version.keys, lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folders = [*version.folders, self._write(changes, version.number + 1)]
        if len(folders) > MAX_FOLDERS:
            folders = self._fold_newest(version, folders)
        self._commit(replace(version, folders=folders), batch)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Replace the table's contents with ``df``, unless the batch was already applied."""
        version = self._latest()
        if not version.includes(batch):
            folders = [self._write(df, version.number + 1)]
            schema = df.schema.toNullable().jsonValue()
            self._commit(replace(version, schema=schema, folders=folders), batch)

    def compact(self) -> None:
        """Rewrite the table as one folder sorted by key, so lookups benefit from data skipping."""
        if keys := self.keys():
            self.replace(self.read().orderBy(*keys))

    def highest(self, column: str, below: int | None = None) -> int | None:
        """Return a column's maximum across the active folders, caching the result per folder."""
        version = self._latest()
        value_col = (
            col(column) if below is None else when(col(column) < below, col(column))
        )
        for folder in version.folders:
            if (folder, column, below) not in self._highest:
                folder_max = (
                    self._newest_rows(version, [folder])
                    .agg(F.max(value_col))
                    .first()[0]
                )
                self._highest[folder, column, below] = folder_max
        values = (self._highest[folder, column, below] for folder in version.folders)
        return max((value for value in values if value is not None), default=None)

    def size(self) -> int:
        """Return the total size of the active folders in bytes."""
        return sum(
            map(self._storage.size_of, map(self._data_folder, self._latest().folders))
        )

    def retired_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders unreferenced by the last ``keep_versions`` versions, for a retention job.

        Do not call this during a write: the uncommitted folder would be listed as unreferenced.
        """
        latest_version = self.version()
        retained = range(max(0, latest_version - keep_versions + 1), latest_version + 1)
        referenced = {
            folder for number in retained for folder in self._load(number).folders
        }
        names = self._storage.names_in(f"{self.path}/data")
        return [self._data_folder(name) for name in names if name not in referenced]

    def _newest_rows(
        self, version: _Version, folders: list[str], row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Return the latest row for each key across ``folders``, using a single scan."""
        schema = StructType.fromJson(version.schema).add(_REMOVED, "boolean")
        if folders:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.path}/data"
            )
            df = reader.parquet(*map(self._data_folder, folders))
        else:
            df = empty_table(self.spark, schema)
        if row_filter:
            df = row_filter(df)
        if len(folders) > 1:
            newest_first = Window.partitionBy(*version.keys).orderBy(desc(_FOLDER))
            df = df.withColumn("_rank", row_number().over(newest_first)).filter(
                "_rank = 1"
            )
        return df.drop(_FOLDER, "_rank")

    def _fold_newest(self, version: _Version, folders: list[str]) -> list[str]:
        """Compact the most recent folders, stopping at an older one larger than their total."""
        sizes = [self._storage.size_of(self._data_folder(folder)) for folder in folders]
        start = len(folders) // 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = self._newest_rows(version, folders[start:]).orderBy(
            *version.keys
        )
        return [*folders[:start], self._write(compacted_df, version.number + 1)]

    def _write(self, df: DataFrame, version_number: int) -> str:
        folder = f"{_FOLDER}=v{version_number:012d}-{uuid.uuid4().hex}"
        df.write.parquet(self._data_folder(folder))
        return folder

    def _commit(self, version: _Version, batch: Batch | None) -> None:
        last_batches = version.last_batches | (
            {batch.stream: batch.number} if batch else {}
        )
        self._publish(
            replace(version, number=version.number + 1, last_batches=last_batches)
        )

    def _publish(self, version: _Version) -> None:
        self._storage.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )
        self._seen = version

    def _latest(self) -> _Version:
        """Find the latest version by exponential search from the cached one; assumes no gaps."""
        if self._seen is None and not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        number = self._seen.number if self._seen else 0
        step = 1
        while step:
            if self._storage.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if self._seen is None or self._seen.number != number:
            self._seen = self._load(number)
        return self._seen

    def _load(self, number: int) -> _Version:
        return _Version(
            **json.loads(self._storage.read_text(self._version_file(number)))
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number}.json"

    def _data_folder(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"
