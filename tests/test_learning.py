"""Tests for the machine learning jobs, using NumPy and Spark ML estimators as references."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from ledgerloom.learning import kmeans, logistic, queries
from ledgerloom.learning.factorisation import factorise
from ledgerloom.learning.points import parse_points, read_points
from ledgerloom.learning.sql import WELL_FORMED_POINTS
from ledgerloom.operators import skew
from ledgerloom.session import session_settings
from ledgerloom.sources.tables import table_path
from tests.builders import make_df, lines, read_table_rows
from tests.comparison import connect_duckdb, collect_sorted_rows

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.fixture(scope="module")
def sample(medium_tables):
    """Return the line numbers, labels and coordinates of the sample points, in file order."""
    with connect_duckdb(medium_tables) as connection:
        rows = connection.sql(WELL_FORMED_POINTS).order("line_no").fetchall()
    return tuple(map(np.array, zip(*rows)))


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_parse_points_requires_valid_label_and_finite_decimal_coordinates(spark):
    valid = [" -1.0  1e2 .5 ", "+1 -0 3."]
    invalid = [
        "0 1 1",
        "1 1",
        "1 1 1 1",
        "1 NaN 1",
        "1 1e999 1",
        "1 1f 1",
        "1 0x1p1 1",
        "1\t1 1",
        "",
    ]
    points_df = parse_points(lines(spark, *valid, *invalid), dimensions=2)
    assert collect_sorted_rows(points_df) == [(0, -1, [100, 0.5]), (1, 1, [0, 3])]


def test_seed_sample_returns_eight_distinct_lines_with_coordinates(
    spark, medium_tables, sample
):
    points_by_line = dict(zip(sample[0], sample[2].tolist()))
    sampled = collect_sorted_rows(queries.sample_seed_points(spark, medium_tables))
    assert [row[0] for row in sampled] == list(range(8)) and len(
        {row[1] for row in sampled}
    ) == 8
    assert all(
        points_by_line[line_no] == coordinates for _, line_no, coordinates in sampled
    )


def test_kmeans_matches_reference_lloyd_algorithm(spark, medium_tables, sample):
    points = sample[2]
    centroids = np.array(list(dict.fromkeys(map(tuple, points)))[:8])
    for _ in range(50):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        previous = centroids
        centroids = np.array([points[nearest == c].mean(axis=0) for c in range(8)])
        if ((centroids - previous) ** 2).sum() <= 0.001:
            break
    actual = np.array(
        collect_sorted_rows(queries.kmeans_centres(spark, medium_tables))
    ).reshape(8, 10, 4)
    assert actual[:, :, 2] == pytest.approx(centroids)
    assert actual[:, 0, 3].tolist() == np.bincount(nearest).tolist()


def test_kmeans_assigns_ties_to_first_cluster_and_keeps_empty_cluster_centroid(spark):
    points_df = parse_points(lines(spark, "1 0", "1 2", "1 10", "1 12"), dimensions=1)
    result = kmeans.cluster(points_df, [[0.0], [0.0], [10.0]], max_iterations=1)
    assert (result.centres.tolist(), result.sizes.tolist()) == (
        [[1], [0], [11]],
        [2, 0, 2],
    )
    assert result.movements == [2]


def test_kmeans_finds_distinct_initial_centroids_in_file_with_many_duplicates(
    spark, tmp_path
):
    (tmp_path / "points.txt").write_text("1 0\n" * 50 + "1 -0\n" * 50 + "-1 7\n1 0\n")
    result = kmeans.cluster_point_file(
        spark, str(tmp_path / "points.txt"), k=3, dimensions=1
    )
    assert collect_sorted_rows(result.as_table(spark)) == [(0, 1, 0, 101), (1, 1, 7, 1)]


def test_kmeans_assigns_nearest_centroids_with_low_inertia(
    spark, medium_tables, sample
):
    line_numbers, _, points = sample
    rows = collect_sorted_rows(queries.kmeans_assignments(spark, medium_tables))
    actual_line_numbers, clusters, centroids, sq_distances = map(np.array, zip(*rows))
    assert actual_line_numbers.tolist() == line_numbers.tolist()
    assert sq_distances == pytest.approx(((points - centroids) ** 2).sum(axis=1))
    assert sq_distances == pytest.approx(
        squared_distances(points, np.unique(centroids, axis=0)).min(axis=1)
    )
    for cluster in set(clusters):
        assert (
            (points - centroids)[clusters == cluster].mean(axis=0) ** 2
        ).sum() < 0.05
    assert sq_distances.sum() < 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


def test_gradient_step_from_initial_weights_is_stable_for_large_margins(
    spark, tmp_path
):
    (tmp_path / "points.txt").write_text("1 1 0\n1 0 1000\n-1 0 2000\n")
    weights = logistic.fit_point_file(
        spark, str(tmp_path / "points.txt"), 1, start=[0, 5]
    )
    assert weights.tolist() == pytest.approx([0.5, -1995])


def test_logistic_scores_match_spark_ml(spark, medium_tables, sample):
    _, labels, points = sample
    training_df = read_points(spark, table_path(medium_tables, "point_lines")).select(
        ((col("label") + 1) / 2).alias("label"),
        array_to_vector("coordinates").alias("features"),
    )
    weights = (
        LogisticRegression(fitIntercept=False).fit(training_df).coefficients.toArray()
    )
    rows = collect_sorted_rows(queries.logistic_scores(spark, medium_tables))
    _, actual_labels, probabilities, predicted = map(np.array, zip(*rows))
    assert actual_labels.tolist() == labels.tolist()
    assert probabilities == pytest.approx(1 / (1 + np.exp(-points @ weights)), abs=0.01)
    assert ((probabilities >= 0.5) == (predicted == 1)).all() and (
        predicted == labels
    ).mean() > 0.8


def test_logistic_fit_handles_separable_data_with_constant_and_duplicate_features(
    spark,
):
    raw_lines = ["1 1 0 1 1e6", "1 2 0 2 1e6", "-1 -1 0 -1 1e6", "-1 0.5 0 0.5 1e6"]
    points_df = parse_points(lines(spark, *raw_lines), dimensions=4)
    scored_df = logistic.score(points_df, logistic.fit(points_df, dimensions=4))
    assert scored_df.filter("abs(probability - (label + 1) / 2) < 0.001").count() == 4


def test_logistic_fit_raises_when_weights_cannot_converge(spark):
    points_df = make_df(
        spark, "label int, coordinates array<double>", [(1, [1e200]), (-1, [1.0])]
    )
    with pytest.raises(ArithmeticError, match="too large"):
        logistic.fit(points_df, dimensions=1)


def test_als_user_factors_minimise_loss_and_rmse_is_reported(spark, small_tables):
    observed = defaultdict(list)
    for row in read_table_rows(small_tables, "movie_ratings"):
        if row["rating"] is not None:
            observed[row["user_id"], row["movie_id"]].append(row["rating"])
    ratings = {pair: np.mean(values) for pair, values in sorted(observed.items())}
    factors = collect_sorted_rows(queries.als_factors(spark, small_tables))
    vectors = {(kind, entity): np.array(vector) for kind, entity, vector in factors}
    assert set(vectors) == {
        key for u, m in ratings for key in (("user", u), ("movie", m))
    }

    for user in {user for user, _ in ratings}:
        user_ratings = {
            movie: rating for (rater, movie), rating in ratings.items() if rater == user
        }
        movie_factors = np.array([vectors["movie", movie] for movie in user_ratings])
        regularised_gram = movie_factors.T @ movie_factors + 0.01 * len(
            user_ratings
        ) * np.eye(10)
        solution = np.linalg.solve(
            regularised_gram, movie_factors.T @ list(user_ratings.values())
        )
        assert vectors["user", user] == pytest.approx(solution, abs=1e-6)

    fitted = np.array(
        [vectors["user", user] @ vectors["movie", movie] for user, movie in ratings]
    )
    values = np.array(list(ratings.values()))
    rmse = np.sqrt(((values - fitted) ** 2).mean())
    actual = collect_sorted_rows(queries.als_fitted_ratings(spark, small_tables))
    assert [row[:2] for row in actual] == list(ratings)
    expected = np.column_stack([values, fitted, np.full(len(values), rmse)])
    assert np.array([row[2:] for row in actual]) == pytest.approx(expected)
    assert rmse < values.std() / 2


def test_als_salted_shuffle_and_broadcast_joins_produce_same_model(spark, monkeypatch):
    rows = [(user, 0, 1.0 + user % 5) for user in range(60)]
    rows += [(0, movie, 1.0 + movie % 3) for movie in range(1, 60)]
    rows += [(99, 99, value) for value in (None, float("nan"), float("inf"))]
    broadcast_model = factorise(
        make_df(spark, RATINGS_SCHEMA, rows), rank=2, iterations=2
    )
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_model = factorise(
            make_df(spark, RATINGS_SCHEMA, rows), rank=2, iterations=2
        )

    expected, actual = (
        collect_sorted_rows(model.factors())
        for model in (broadcast_model, shuffle_model)
    )
    assert len(expected) == 120 and shuffle_model.errors == pytest.approx(
        broadcast_model.errors
    )
    assert np.allclose(
        [row[2] for row in actual], [row[2] for row in expected], rtol=1e-6, atol=1e-12
    )
