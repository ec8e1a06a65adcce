"""K-means clustering using Lloyd's algorithm."""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_min,
    col,
    get,
    lit,
    struct,
    transform,
)

from ledgerloom.functions.vectors import squared_distance
from ledgerloom.learning.points import DIMENSIONS, read_points
from ledgerloom.learning.vector_sums import sum_over_rows
from ledgerloom.operators.ranking import sample_rows
from ledgerloom.plans.lineage import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusteringResult:
    """Final ``centres``, last-iteration cluster ``sizes`` and total squared shift per iteration."""

    centres: np.ndarray
    sizes: np.ndarray
    movements: list[float]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster`` and ``dimension``, with ``coordinate`` and ``points``."""
        cluster_ids, dim_indices = np.indices(self.centres.shape, np.int32).reshape(
            2, -1
        )
        columns = {
            "cluster": cluster_ids,
            "dimension": dim_indices + 1,
            "coordinate": self.centres.ravel(),
            "points": self.sizes[cluster_ids],
        }
        return spark.createDataFrame(pa.table(columns))

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's nearest ``cluster``, its ``centre`` and the ``squared_distance``."""
        centres = lit(self.centres.tolist()).cast("array<array<double>>")
        candidates = transform(
            centres,
            lambda centre, cluster_id: struct(
                squared_distance("coordinates", centre).alias("squared_distance"),
                cluster_id.alias("cluster"),
            ),
        )
        return points.withColumn("nearest", array_min(candidates)).select(
            *points.columns,
            "nearest.cluster",
            get(centres, "nearest.cluster").alias("centre"),
            "nearest.squared_distance",
        )


def cluster(
    points: DataFrame,
    initial_centres: list[list[float]],
    tolerance: float = 0.001,
    max_iterations: int | None = None,
) -> ClusteringResult:
    """Run k-means until the total squared shift of the centres is at most ``tolerance``.

    Ties go to the lowest cluster index, and an empty cluster keeps its previous centre. Each
    iteration makes one pass over the cached points without shuffling them.
    """
    if not initial_centres:
        return ClusteringResult(np.zeros((0, 0)), np.zeros(0, np.int64), [])
    centres = np.array(initial_centres, float)
    sizes = np.zeros(len(initial_centres))
    shifts = []
    with cached(points.select("coordinates")) as coordinates:
        while len(shifts) != max_iterations:
            shape = (len(centres), centres.shape[1] + 1)
            sums = sum_over_rows(
                coordinates, partial(_sums_per_cluster, centres), shape
            )
            sizes = sums[:, :1]
            new_centres = np.divide(
                sums[:, 1:], sizes, out=centres.copy(), where=sizes > 0
            )
            shifts.append(float(((new_centres - centres) ** 2).sum()))
            centres = new_centres
            log.info("k-means iteration %d moved %.6g", len(shifts), shifts[-1])
            if not shifts[-1] > tolerance:
                break
    return ClusteringResult(centres, sizes.ravel().astype(np.int64), shifts)


def cluster_point_file(
    spark: SparkSession,
    path: str,
    k: int,
    tolerance: float = 0.001,
    max_iterations: int | None = 50,
    dimensions: int = DIMENSIONS,
) -> ClusteringResult:
    """Cluster the file or table of lines at ``path``, seeded by its first ``k`` distinct points."""
    points = read_points(spark, path, dimensions, ordered=True)
    return cluster(points, first_distinct_points(points, k), tolerance, max_iterations)


def first_distinct_points(points: DataFrame, k: int) -> list[list[float]]:
    """Return the first ``k`` distinct points by ``line_no``, or all if there are fewer.

    Fetches a small batch to avoid deduplicating the whole dataset. If it has too few distinct
    points, queries again, excluding the points already selected.
    """
    selected: list[list[float]] = []
    while len(selected) < k:
        seen = lit(selected).cast("array<array<double>>")
        remaining = points.filter(~array_contains(seen, col("coordinates")))
        batch = remaining.orderBy("line_no").select("coordinates").take(4 * k)
        if not batch:
            break
        selected += map(list, dict.fromkeys(tuple(row.coordinates) for row in batch))
    return selected[:k]


def sample_points(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Sample ``k`` random points, deterministically for a given seed."""
    return [
        row.coordinates for row in sample_rows(points, "line_no", k, seed).collect()
    ]


def _sums_per_cluster(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return one row per centre: the count of its nearest points, then their coordinate sums."""
    distances = np.stack([((points - centre) ** 2).sum(axis=1) for centre in centres])
    nearest = distances.argmin(axis=0)
    columns = [np.ones(len(points)), *points.T]
    return np.stack(
        [np.bincount(nearest, column, len(centres)) for column in columns], axis=1
    )
