"""The common interface for keyed tables backed by files, a database or shards."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from ledgerloom.sources.batch_log import Batch

# Filters rows by key; pushed down as close to the storage layer as possible.
RowFilter = Callable[[DataFrame], DataFrame]


class KeyedTable(Protocol):
    """A table with one row per key that applies each batch of changes exactly once."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def create(self, df: DataFrame, keys: Sequence[str]) -> "KeyedTable":
        """Create the table from ``df`` if it does not exist."""

    def has_applied(self, batch: Batch) -> bool:
        """Return whether ``batch`` has been fully applied."""

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Read the table, applying ``row_filter`` if given."""

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Upsert ``df`` by key, unless ``batch`` has already been applied."""

    def highest(self, column: str, below: int | None = None) -> int | None:
        """Return an upper bound on an integer column, or on its values less than ``below``."""
