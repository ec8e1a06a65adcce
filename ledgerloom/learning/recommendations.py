"""Exact top-k recommendations of unrated movies per user, from a factorisation model.

Users and movies are partitioned into blocks, and one task scores each block pair by matrix
multiplication. Tasks emit only the top candidates per user, and neither side has to fit in memory.
Each vector is replicated once per block of the other side, so blocks are as large as possible
without exceeding memory or leaving cores idle.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgerloom.learning.factorisation import (
    MOVIE,
    USER,
    FactorisationModel,
    block_count,
)
from ledgerloom.learning.tiles import TILE, Tiling
from ledgerloom.learning.vector_sums import as_numpy

_MAX_SCORES_PER_MATMUL = 2**22
_CANDIDATE_SCHEMA = pa.schema(
    [(USER, pa.int64()), (MOVIE, pa.int64()), ("score", pa.float64())]
)


def recommend(
    model: FactorisationModel, count: int = 10, block_size: int = 2**18
) -> DataFrame:
    """Return the model's ``factors`` table with a ``recommendations`` column (null for movies).

    Each user gets up to ``count`` of the highest-scoring movies they have not rated, ordered by
    descending score and then ascending id. A task holds up to about ``block_size`` vectors from
    each side.
    """
    if count < 1:
        raise ValueError("count must be positive")
    n_users = model.users.count()
    n_movies = model.movies.count()
    movie_blocks = n_movies // block_size + 1
    user_blocks = max(
        n_users // block_size + 1, math.ceil(block_count(model.pairs) / movie_blocks)
    )
    tiling = Tiling({USER: user_blocks, MOVIE: movie_blocks})

    def select_candidates(tile: pa.Table) -> pa.Table:
        return _top_k_in_tile(tile, count)

    score_window = Window.partitionBy(USER).orderBy(desc("score"), MOVIE)
    ranked_movie = struct("place", struct(MOVIE, "score").alias("movie"))
    top_movies = (
        tiling.scatter(model.pairs.select(USER, MOVIE), model.users, model.movies)
        .groupBy(TILE)
        .applyInArrow(select_candidates, f"{USER} long, {MOVIE} long, score double")
        .withColumn("place", row_number().over(score_window))
        .filter(col("place") <= count)
        .groupBy(lit("user").alias("kind"), col(USER).alias("entity_id"))
        .agg(sort_array(collect_list(ranked_movie))["movie"].alias("recommendations"))
    )
    recommendations = when(col("kind") == "user", coalesce("recommendations", array()))
    joined = model.factors().join(top_movies, ["kind", "entity_id"], "left")
    return joined.withColumn("recommendations", recommendations)


def _top_k_in_tile(tile: pa.Table, count: int) -> pa.Table:
    users = tile.filter(pc.field(MOVIE).is_null()).sort_by(USER)
    movies = tile.filter(pc.field(USER).is_null()).sort_by(MOVIE)
    if not len(users) or not len(movies):
        return _CANDIDATE_SCHEMA.empty_table()
    rated = tile.filter(pc.field("factors").is_null()).sort_by(USER)
    user_ids = users[USER].to_numpy()
    movie_ids = movies[MOVIE].to_numpy()
    rated_rows = np.searchsorted(user_ids, rated[USER].to_numpy())
    rated_columns = np.searchsorted(movie_ids, rated[MOVIE].to_numpy())
    user_factors, movie_factors = (
        as_numpy(side["factors"].combine_chunks()) for side in (users, movies)
    )

    results = []
    batch_size = min(_MAX_SCORES_PER_MATMUL // len(movies) + 1, len(users))
    score_buffer = np.empty((batch_size, len(movies)))
    for offset in range(0, len(users), batch_size):
        user_batch = user_factors[offset : offset + batch_size]
        scores = np.matmul(
            user_batch, movie_factors.T, out=score_buffer[: len(user_batch)]
        )
        rated_slice = slice(
            *np.searchsorted(rated_rows, [offset, offset + len(scores)])
        )
        scores[rated_rows[rated_slice] - offset, rated_columns[rated_slice]] = -np.inf
        rows, columns = _top_k_indices(scores, count)
        candidates = [
            user_ids[offset + rows],
            movie_ids[columns],
            scores[rows, columns],
        ]
        results.append(pa.table(candidates, schema=_CANDIDATE_SCHEMA))
    return pa.concat_tables(results).combine_chunks()


def _top_k_indices(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``count`` scores, excluding ``-inf``.

    The top scores lie in the ``count`` column chunks with the highest maxima, so only those chunks
    are ranked.
    """
    n_rows, n_columns = scores.shape
    chunk_size = math.isqrt(n_columns // count) + 1
    offsets = np.arange(0, n_columns, chunk_size)
    _, top_chunks = np.nonzero(
        _top_k_mask(np.maximum.reduceat(scores, offsets, axis=1), count)
    )
    columns = (offsets[top_chunks, None] + np.arange(chunk_size)).reshape(n_rows, -1)
    candidates = np.take_along_axis(scores, np.minimum(columns, n_columns - 1), axis=1)
    candidates[columns >= n_columns] = -np.inf
    rows, positions = np.nonzero(
        _top_k_mask(candidates, count) & (candidates > -np.inf)
    )
    return rows, columns[rows, positions]


def _top_k_mask(values: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of each row's top ``count`` values, breaking ties by lowest column index."""
    k = min(count, values.shape[1])
    cutoff = np.partition(values, -k)[:, [-k]]
    above, tied = values > cutoff, values == cutoff
    return above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
