"""Salting for repeated joins against a large, possibly skewed table.

Adaptive query execution handles skew only when both sides are reshuffled. An iterative job
partitions its large side once, so it has to salt hot keys itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

SALT = "_salt"
# Keys or tables with fewer rows than this are not worth splitting.
MIN_HOT_ROWS = 50_000


@dataclass(frozen=True)
class Salting:
    """A partitioning scheme that salts ``hot_keys`` across ``partitions``; other keys are not split."""

    key: str
    hot_keys: tuple
    partitions: int

    @classmethod
    def from_sizes(
        cls,
        key_counts: DataFrame,
        key: str,
        size: str,
        max_partitions: int | None = None,
    ) -> "Salting":
        """Detect hot keys that would overload a partition, given per-key row counts.

        A hot key must exceed the average partition size, so the partition count bounds the list.
        """
        if max_partitions is None:
            max_partitions = int(
                key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
        total_rows, max_key_rows = (
            count or 0 for count in key_counts.agg(F.sum(size), F.max(size)).first()
        )
        n_partitions = min(max_partitions, total_rows // MIN_HOT_ROWS + 1)
        skew_threshold = max(total_rows // n_partitions, MIN_HOT_ROWS)
        if max_key_rows <= skew_threshold:
            return cls(key, (), n_partitions)
        hot_key_rows = (
            key_counts.filter(col(size) > skew_threshold).select(key).collect()
        )
        return cls(key, tuple(row[key] for row in hot_key_rows), n_partitions)

    @property
    def columns(self) -> list[str]:
        """The join or grouping columns: the key, plus the salt if there are hot keys."""
        return [self.key, SALT] if self.hot_keys else [self.key]

    def scatter(self, df: DataFrame, by: str) -> DataFrame:
        """Repartition the large side, salting hot keys with a hash of column ``by``."""
        if self.hot_keys:
            salt = pmod(xxhash64(by), lit(self.partitions)).cast("int")
            df = df.withColumn(SALT, when(self._is_hot(), salt).otherwise(0))
        return df.repartition(self.partitions, *self.columns)

    def join(self, salted_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join salted rows to a lookup with one row per key, replicating hot keys for each salt."""
        if self.hot_keys:
            max_salt = when(self._is_hot(), self.partitions - 1).otherwise(0)
            lookup_df = lookup_df.withColumn(SALT, explode(sequence(lit(0), max_salt)))
        return salted_df.join(lookup_df, self.columns)

    def partition_no(self, by: str) -> Column:
        """Compute each row's partition id by hashing its key, or column ``by`` for hot keys."""
        hashed = xxhash64(self.key)
        if self.hot_keys:
            hashed = when(self._is_hot(), xxhash64(by)).otherwise(hashed)
        return pmod(hashed, lit(self.partitions)).cast("int")

    def _is_hot(self) -> Column:
        return col(self.key).isin(*self.hot_keys)
