"""Tests for blockwise recommendations against a brute-force ranking. The factors are synthetic."""

import numpy as np

from ledgerloom.learning.factorisation import FactorisationModel
from ledgerloom.learning.recommendations import recommend
from tests.builders import make_df


def test_recommends_top_unrated_movies_per_user_breaking_ties_by_id(spark):
    rng = np.random.default_rng(1)
    user_factors, movie_factors = (
        rng.integers(-2, 3, (count, 2)) * 1.0 for count in (30, 25)
    )
    is_rated = rng.random((30, 25)) < np.linspace(0, 1.1, 30)[:, None]
    model = FactorisationModel(
        make_df(spark, "user_id long, movie_id long", np.argwhere(is_rated).tolist()),
        make_df(
            spark,
            "user_id long, factors array<double>",
            list(enumerate(user_factors.tolist())),
        ),
        make_df(
            spark,
            "movie_id long, factors array<double>",
            list(enumerate(movie_factors.tolist())),
        ),
        errors=[],
    )
    actual = {
        row[:2]: row.recommendations
        for row in recommend(model, 4, block_size=8).collect()
    }

    expected = {("movie", movie): None for movie in range(25)}
    for user, scores in enumerate(user_factors @ movie_factors.T):
        ranked = sorted(
            np.flatnonzero(~is_rated[user]), key=lambda movie: (-scores[movie], movie)
        )
        expected["user", user] = [(movie, scores[movie]) for movie in ranked[:4]]
    assert actual == expected and actual["user", 29] == []
