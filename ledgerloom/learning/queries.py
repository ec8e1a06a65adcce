"""Machine learning job entry points that run against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.learning import kmeans, logistic
from ledgerloom.learning.factorisation import factorise
from ledgerloom.learning.points import parse_points
from ledgerloom.learning.recommendations import recommend
from ledgerloom.learning.vector_sums import vector_means
from ledgerloom.operators.ranking import sample_rows
from ledgerloom.sources.tables import read_table, table_path

NUM_CLUSTERS = 8
SAMPLE_SEED = 42


def vector_means_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute element-wise sums and means of the embeddings per label, with grand totals."""
    return vector_means(read_table(spark, sf_dir, "embeddings"), "label", "embedding")


def sample_seed_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible random sample of eight points to use as initial centres."""
    points = _load_points(spark, sf_dir).select("line_no", "coordinates")
    return sample_rows(points, "line_no", NUM_CLUSTERS, SAMPLE_SEED)


def kmeans_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means from the first eight distinct points and return the final centres."""
    path = table_path(sf_dir, "point_lines")
    return kmeans.cluster_point_file(spark, path, NUM_CLUSTERS).as_table(spark)


def kmeans_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means from randomly sampled points and assign each point to its nearest centre."""
    points = _load_points(spark, sf_dir)
    clustering = kmeans.cluster(
        points, kmeans.sample_points(points, NUM_CLUSTERS, SAMPLE_SEED)
    )
    return clustering.assign(points).drop("label", "coordinates")


def logistic_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return logistic regression weights after five full-batch gradient descent steps."""
    weights = logistic.fit_point_file(spark, table_path(sf_dir, "point_lines"))
    return logistic.weights_table(spark, weights)


def logistic_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a logistic classifier to convergence and score every labelled point."""
    points = _load_points(spark, sf_dir)
    return logistic.score(points, logistic.fit(points)).drop("coordinates")


def als_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ten latent factors for every user and movie with ratings."""
    return factorise(read_table(spark, sf_dir, "movie_ratings")).factors()


def als_fitted_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each observed rating with its ALS prediction and the overall RMSE."""
    model = factorise(read_table(spark, sf_dir, "movie_ratings"))
    return model.predict(model.pairs).withColumn("rmse", lit(model.errors[-1]))


def als_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ALS factors with each user's ten highest-scoring unrated movies."""
    return recommend(factorise(read_table(spark, sf_dir, "movie_ratings")))


def _load_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_points(read_table(spark, sf_dir, "point_lines"))
