"""Tests for factorisation shuffle volume and block-size invariance, using synthetic ratings."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from ledgerloom.learning import factorisation
from ledgerloom.learning.factorisation import FactorisationModel, factorise
from ledgerloom.learning.recommendations import recommend
from ledgerloom.operators import skew
from ledgerloom.plans.lineage import materialize
from tests.builders import make_df
from tests.comparison import collect_sorted_rows


def count_shuffled_vectors(df: DataFrame) -> int:
    """Execute the DataFrame and count the shuffled records that contain a vector."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        total = sum(count_in_subtree(children.apply(i)) for i in range(children.size()))
        if (
            node.nodeName() == "Exchange"
            and "array<double>" in node.schema().simpleString()
        ):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def make_dense_ratings(spark, size: int) -> DataFrame:
    id_exprs = f"id div {size} AS user_id", f"id % {size} AS movie_id"
    return spark.range(size * size).selectExpr(
        *id_exprs, "pmod(hash(id), 5) + 1d AS rating"
    )


def make_model(
    spark, rated_pairs: list, user_factors: np.ndarray, movie_factors: np.ndarray
) -> FactorisationModel:
    return FactorisationModel(
        make_df(spark, "user_id long, movie_id long", rated_pairs),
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


def test_factor_update_shuffles_vectors_per_block_not_per_rating(
    spark, no_broadcasts, monkeypatch
):
    shuffle_counts = []

    def materialize_spy(df, purpose):
        shuffle_counts.append(count_shuffled_vectors(df))
        return materialize(df, purpose)

    monkeypatch.setattr(factorisation, "materialize", materialize_spy)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3000)
    factorise(make_dense_ratings(spark, 100), rank=2, iterations=1)
    assert 0 < max(shuffle_counts) <= 5 * 100


def test_multi_block_model_matches_single_block_model(spark, monkeypatch):
    ratings_df = make_dense_ratings(spark, 60).filter(
        "user_id * movie_id = 0 OR hash(id) % 8 = 0"
    )
    single_block_model = factorise(ratings_df, rank=2, iterations=1)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(factorisation, "_RATINGS_PER_BLOCK", 40)
    multi_block_model = factorise(ratings_df, rank=2, iterations=1)

    expected, actual = (
        collect_sorted_rows(model.factors())
        for model in (single_block_model, multi_block_model)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and len(
        expected
    ) == 120
    assert np.allclose(
        [row[2] for row in actual], [row[2] for row in expected], rtol=1e-9
    )
    assert multi_block_model.errors == pytest.approx(single_block_model.errors)


def test_recommend_shuffle_volume_scales_linearly_with_model_size(spark, no_broadcasts):
    vectors = np.random.default_rng(1).random((9000, 2))
    small_count, large_count = (
        count_shuffled_vectors(
            recommend(make_model(spark, [(0, 0)], factors, factors), count=1)
        )
        for factors in (vectors[:4500], vectors)
    )
    assert 0 < large_count <= 2 * small_count


@pytest.mark.parametrize("count", [1, 10, 600])
def test_top_k_with_tied_scores_matches_full_ranking(spark, count):
    rng = np.random.default_rng(2)
    user_factors, movie_factors = (
        rng.integers(-3, 4, (size, 2)) * 1.0 for size in (40, 503)
    )
    user_factors[0] = 0
    rated_mask = rng.random((40, 503)) < np.linspace(0, 1.02, 40)[:, None]
    model = make_model(
        spark, np.argwhere(rated_mask).tolist(), user_factors, movie_factors
    )
    actual = {row[:2]: row.recommendations for row in recommend(model, count).collect()}

    for user, scores in enumerate(user_factors @ movie_factors.T):
        ranked = sorted(
            np.flatnonzero(~rated_mask[user]), key=lambda movie: (-scores[movie], movie)
        )
        assert actual["user", user] == [
            (movie, scores[movie]) for movie in ranked[:count]
        ]


def test_predict_avoids_shuffling_vectors_per_pair(spark, no_broadcasts):
    vectors = np.ones((100, 2))
    predictions_df = make_model(spark, [(0, 0)], vectors, vectors).predict(
        make_dense_ratings(spark, 100)
    )
    assert 0 < count_shuffled_vectors(predictions_df) < predictions_df.count() / 2


def test_predict_keeps_duplicate_pairs_and_drops_pairs_without_factors(spark):
    user_factors, movie_factors = np.arange(20.0).reshape(2, 5, 2)
    known_pairs = [
        (user, movie, "known") for user in range(5) for movie in range(5)
    ] * 2
    unknown_pairs = [(9, 0, "new user"), (0, 9, "new movie"), (None, 0, "no user")]
    pairs_df = make_df(
        spark, "user_id int, movie_id int, note string", known_pairs + unknown_pairs
    )
    actual = (
        make_model(spark, [(0, 0)], user_factors, movie_factors)
        .predict(pairs_df)
        .collect()
    )
    assert sorted(actual) == sorted(
        (*pair, user_factors[pair[0]] @ movie_factors[pair[1]]) for pair in known_pairs
    )
