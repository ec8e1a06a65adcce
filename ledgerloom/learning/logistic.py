"""Logistic regression without intercept or regularisation, for labels 1 and -1."""

import logging
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, when

from ledgerloom.functions.vectors import dot
from ledgerloom.learning.points import DIMENSIONS, read_points
from ledgerloom.learning.vector_sums import sum_over_rows
from ledgerloom.plans.lineage import cached

log = logging.getLogger(__name__)


def descend(points: DataFrame, start: Sequence[float], iterations: int) -> np.ndarray:
    """Fit weights by full-batch gradient descent on the summed loss, with step size 1."""
    weights = np.array(start, float)
    with cached(points.select("label", "coordinates")) as examples:
        for _ in range(iterations):
            weights = weights - sum_over_rows(
                examples, partial(_gradient, weights), weights.shape
            )
    return weights


def fit_point_file(
    spark: SparkSession,
    path: str,
    iterations: int = 5,
    start: Sequence[float] | None = None,
) -> np.ndarray:
    """Run :func:`descend` on the file or table of lines at ``path``; ``start`` defaults to 0."""
    start = np.zeros(DIMENSIONS) if start is None else start
    return descend(read_points(spark, path, len(start)), start, iterations)


def fit(
    points: DataFrame, dimensions: int = DIMENSIONS, tolerance: float = 1e-6
) -> np.ndarray:
    """Fit weights whose mean loss is within about ``tolerance`` of the minimum.

    Newton's method needs a few passes over the data where gradient descent needs hundreds, and the
    Hessian is cheap in low dimensions. A step that does not reduce the loss is halved. Iterates
    until convergence and raises ``ArithmeticError`` if the coordinates are too large to converge.
    """
    weights = np.zeros(dimensions)
    step = np.zeros(dimensions)
    best_loss = np.inf
    shape = (dimensions + 2, dimensions + 1)
    with cached(points.select("label", "coordinates")) as examples:
        while True:
            sums = sum_over_rows(examples, partial(_newton_sums, weights + step), shape)
            if not np.isfinite(sums).all():
                raise ArithmeticError(
                    "the points are too large to fit in double precision"
                )
            hessian, gradient = sums[:-2, :-1], sums[:-2, -1]
            loss, count = sums[-2:, -1]
            if loss >= best_loss:
                step /= 2
                if np.array_equal(weights + step, weights):
                    raise ArithmeticError(
                        f"the loss cannot be settled to within {tolerance}"
                    )
                continue
            weights, best_loss = weights + step, loss
            step = -_solve_scaled(hessian, gradient)
            if -gradient @ step <= tolerance * count:
                break
    log.info("fitted weights: %s", weights.tolist())
    return weights


def score(points: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add the ``probability`` of label 1 and the ``predicted`` label."""
    margin = dot("coordinates", lit([float(weight) for weight in weights]))
    scored = points.withColumn("probability", 1 / (1 + exp(-margin)))
    return scored.withColumn(
        "predicted", when(col("probability") >= 0.5, 1).otherwise(-1)
    )


def weights_table(spark: SparkSession, weights: Sequence[float]) -> DataFrame:
    """Return one row per ``dimension`` (1-based) with its ``weight``."""
    exploded = spark.tvf.posexplode(lit([float(weight) for weight in weights]))
    return exploded.selectExpr("pos + 1 AS dimension", "col AS weight")


def _misclassification_probability(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, margins))


def _gradient(
    weights: np.ndarray, labels: np.ndarray, points: np.ndarray
) -> np.ndarray:
    return (
        -(labels * _misclassification_probability(labels * (points @ weights))) @ points
    )


def _newton_sums(
    weights: np.ndarray, labels: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the Hessian with an extra column holding the gradient, loss and point count."""
    margins = labels * (points @ weights)
    error_prob = _misclassification_probability(margins)
    sums = np.zeros((len(weights) + 2, len(weights) + 1))
    sums[:-2, :-1] = (points.T * error_prob * (1 - error_prob)) @ points
    sums[:-2, -1] = -(labels * error_prob) @ points
    sums[-2:, -1] = np.logaddexp(0, -margins).sum(), len(labels)
    return sums


def _solve_scaled(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve the Newton system with diagonal scaling, tolerating constant or collinear features."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0] / scale
    )
