"""Low-rank factorisation of ratings using alternating least squares (ALS).

Each vector's regularisation is weighted by its rating count (Zhou et al., "Large-scale Parallel
Collaborative Filtering for the Netflix Prize", 2008). Unlike Spark's built-in ALS, this supports
64-bit ids, uses double precision and reports the RMSE after every iteration.

Ratings are partitioned into blocks once by user and once by movie, then cached. Each iteration
shuffles only factor vectors: one copy per block that needs it, rather than one per rating.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from ledgerloom.functions.vectors import dot, is_finite
from ledgerloom.learning.tiles import TILE, Tiling
from ledgerloom.learning.vector_sums import as_numpy
from ledgerloom.operators.skew import Salting
from ledgerloom.plans.lineage import cached, materialize

log = logging.getLogger(__name__)

USER, MOVIE = "user_id", "movie_id"
_BLOCK = "_block"
_RATINGS_PER_BLOCK = 4_000_000


@dataclass(frozen=True)
class FactorisationModel:
    """Fitted ALS model with the rated ``pairs``, user and movie factors, and RMSE per iteration."""

    pairs: DataFrame
    users: DataFrame
    movies: DataFrame
    errors: list[float]

    def factors(self) -> DataFrame:
        """Return all user and movie vectors as ``kind``, ``entity_id`` and ``factors``."""
        users = self.users.selectExpr(
            "'user' AS kind", f"{USER} AS entity_id", "factors"
        )
        return users.union(self.movies.selectExpr("'movie'", MOVIE, "factors"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the predicted rating as ``fitted``, dropping pairs with an unknown user or movie.

        Pairs and factors are co-partitioned by tile to avoid shuffling a vector with every pair.
        """
        n_blocks = math.ceil(math.sqrt(block_count(self.pairs)))
        tiling = Tiling({USER: n_blocks, MOVIE: n_blocks})
        users = tiling.scatter(self.users.withColumnRenamed("factors", "of_user"))
        movies = tiling.scatter(self.movies.withColumnRenamed("factors", "of_movie"))
        return (
            tiling.scatter(pairs)
            .join(users.hint("merge"), [USER, TILE])
            .join(movies.hint("merge"), [MOVIE, TILE])
            .select(*pairs.columns, dot("of_user", "of_movie").alias("fitted"))
        )


def factorise(
    ratings: DataFrame,
    rank: int = 10,
    iterations: int = 5,
    penalty: float = 0.01,
    seed: int = 42,
) -> FactorisationModel:
    """Fit ``rank`` factors per user and movie; each iteration updates all movies, then all users.

    Non-finite ratings are ignored, and multiple ratings of the same pair are averaged. Factors stay
    in DataFrames throughout, and skewed users or movies are salted across tasks.
    """
    if rank < 1 or iterations < 1 or penalty <= 0:
        raise ValueError("rank, iterations and penalty must be positive")
    grouped_ratings = ratings.filter(is_finite("rating")).groupBy(USER, MOVIE)
    pairs = materialize(grouped_ratings.agg(avg("rating").alias("rating")), "ratings")
    users = _init_user_factors(pairs, rank, seed)
    rmse_history = []
    with _partition_ratings(pairs, USER, MOVIE) as by_user, _partition_ratings(
        pairs, MOVIE, USER
    ) as by_movie:
        for iteration in range(1, iterations + 1):
            movies = _update_factors(by_movie, users, rank, penalty).select(
                MOVIE, "factors"
            )
            fitted = _update_factors(by_user, movies, rank, penalty)
            users = fitted.select(USER, "factors")
            mse = fitted.agg(expr("sum(squared_error) / sum(ratings)")).first()[0]
            rmse_history.append(math.sqrt(max(mse or 0, 0)))
            log.info("RMSE after iteration %d: %.6f", iteration, rmse_history[-1])
    return FactorisationModel(pairs, users, movies, rmse_history)


def block_count(pairs: DataFrame) -> int:
    """Return the number of rating blocks: one per core, or more if they would be too large.

    Each additional block needs its own copies of the factor vectors.
    """
    n_cores = pairs.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, pairs.count() // _RATINGS_PER_BLOCK + 1)


@dataclass(frozen=True)
class _BlockedRatings:
    """Ratings partitioned by user or movie; ``needs`` lists the ``partner`` ids each block uses."""

    salting: Salting
    partner: str
    ratings: DataFrame
    needs: DataFrame


@contextmanager
def _partition_ratings(
    pairs: DataFrame, key: str, partner: str
) -> Iterator[_BlockedRatings]:
    salting = Salting.from_sizes(
        pairs.groupBy(key).count(), key, "count", block_count(pairs)
    )
    with_block = pairs.withColumn(_BLOCK, salting.partition_no(by=partner))
    partitioned = with_block.repartitionById(salting.partitions, _BLOCK)
    with cached(partitioned.sortWithinPartitions(partner, _BLOCK)) as ratings:
        routes = (
            ratings.select(partner, _BLOCK)
            .distinct()
            .repartition(salting.partitions, partner)
        )
        with cached(routes.sortWithinPartitions(partner)) as cached_routes:
            # Populate the cache; the planner only knows its partitioning once it is materialized.
            cached_routes.count()
            yield _BlockedRatings(salting, partner, ratings, cached_routes)


def _init_user_factors(pairs: DataFrame, rank: int, seed: int) -> DataFrame:
    """Initialise user factors in [0, 1), using a hash so that retries are deterministic."""
    value_expr = f"shiftrightunsigned(xxhash64({seed}, {USER}, place), 11) / pow(2, 53)"
    factors_expr = f"transform(sequence(1, {rank}), place -> {value_expr}) AS factors"
    return pairs.select(USER).distinct().selectExpr(USER, factors_expr)


def _join_partner_factors(
    side: _BlockedRatings, partner_factors: DataFrame
) -> DataFrame:
    """Join partner ``factors`` to the rating blocks of ``side`` without shuffling the ratings."""
    replicated = side.needs.join(partner_factors, side.partner).repartitionById(
        side.salting.partitions, _BLOCK
    )
    return side.ratings.join(replicated.hint("merge"), [side.partner, _BLOCK])


def _update_factors(
    side: _BlockedRatings, partner_factors: DataFrame, rank: int, penalty: float
) -> DataFrame:
    """Solve for the factors of each key in ``side``, holding ``partner_factors`` fixed.

    The summed pairwise products of the entries of (factors, rating) are sufficient statistics for
    a key. Spark aggregates them, in two stages for hot keys, and NumPy solves the small systems.
    """
    key = side.salting.key
    entries = [*(f"factors[{i}]" for i in range(rank)), "rating"]
    products = [
        f"{left} * {right}" for left, right in combinations_with_replacement(entries, 2)
    ]
    systems = (
        _join_partner_factors(side, partner_factors)
        .groupBy(key, _BLOCK)
        .agg(count("*").alias("ratings"), _sum_terms(products))
        .drop(_BLOCK)
    )
    if side.salting.hot_keys:
        partials = [f"sums[{i}]" for i in range(len(products))]
        systems = systems.groupBy(key).agg(
            F.sum("ratings").alias("ratings"), _sum_terms(partials)
        )
    schema = f"{key} long, ratings long, factors array<double>, squared_error double"
    return materialize(
        systems.mapInArrow(partial(_solve_normal_equations, rank, penalty), schema),
        "factors",
    )


def _sum_terms(terms: list[str]) -> Column:
    return expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS sums")


def _solve_normal_equations(
    rank: int, penalty: float, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, columns = np.triu_indices(rank + 1)
    for batch in blocks:
        counts = as_numpy(batch["ratings"])
        sums = as_numpy(batch["sums"])
        products = np.zeros((len(batch), rank + 1, rank + 1))
        products[:, rows, columns] = products[:, columns, rows] = sums
        ridge = penalty * counts[:, None, None] * np.eye(rank)
        gram = products[:, :rank, :rank]
        rhs = products[:, :rank, rank:]
        vectors = np.linalg.solve(gram + ridge, rhs)[..., 0]

        # With w = (vector, -1), a key's sum of squared residuals is w.T @ products @ w.
        augmented = np.column_stack([vectors, -np.ones(len(batch))])
        squared_errors = np.einsum("ki,kij,kj->k", augmented, products, augmented)
        offsets = pa.array(np.arange(len(batch) + 1) * rank, pa.int32())
        factors = pa.ListArray.from_arrays(offsets, vectors.ravel())
        result = batch.drop_columns("sums").append_column("factors", factors)
        yield result.append_column("squared_error", pa.array(squared_errors))
