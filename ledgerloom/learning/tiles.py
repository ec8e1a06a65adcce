"""Grid partitioning to co-locate rows across two keys, such as user and movie ids."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

TILE = "_tile"


@dataclass(frozen=True)
class Tiling:
    """Hash-partition each integer key into ``blocks[key]`` blocks; a tile is one block per key."""

    blocks: Mapping[str, int]

    def scatter(self, *dfs: DataFrame) -> DataFrame:
        """Add ``TILE`` to each DataFrame, union them and repartition to one partition per tile.

        Rows of a DataFrame without a key column are replicated to every block of that key.
        """
        combined = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            map(self._with_tile, dfs),
        )
        return combined.repartitionById(math.prod(self.blocks.values()), TILE)

    def _with_tile(self, df: DataFrame) -> DataFrame:
        tiled = df.withColumn(TILE, lit(0))
        for key, n_blocks in self.blocks.items():
            tiled = tiled.withColumn("_block", _block_ids(df, key, n_blocks))
            tiled = tiled.withColumn(TILE, col(TILE) * n_blocks + col("_block"))
        return tiled.drop("_block")


def _block_ids(df: DataFrame, key: str, n_blocks: int) -> Column:
    """Hash ``key`` to a block id, or explode to all block ids if the column is missing."""
    if key in df.columns:
        # Cast to long because equal values of different numeric types hash differently.
        return pmod(F.hash(col(key).try_cast("long")), n_blocks)
    return explode(sequence(lit(0), lit(n_blocks - 1)))
