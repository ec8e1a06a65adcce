"""Cumulative-link (proportional odds) regression on sparse features, for a bounded sample.

With one weight vector w and ascending thresholds t, ``P(rank > k) = sigmoid(w . x - t[k])``. An L1
penalty keeps the weights sparse, so the many uninformative words in a long text do not add up to a
low score. Features enter a small active set when their gradient magnitude exceeds the penalty and
leave when their weight reaches zero. Newton steps on that set never change a weight's sign (Keskar,
Nocedal, Oztoprak and Waechter, 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ENTRIES_PER_BLOCK = 1 << 19
_NEW_FEATURES_PER_PASS = 32
_STEPS_PER_PASS = 3
_TOLERANCE = 1e-6
# Added to the Hessian diagonal to keep it invertible when features are collinear.
_DAMPING = 1e-2


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = np.zeros(self.shape[0])
        for rows, columns, values in self._blocks():
            np.add.at(product, rows, values * weights[columns])
        return product

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1]).times(
            vector
        )

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the selected columns as a dense matrix, in the given order."""
        column_map = np.full(self.shape[1], -1)
        column_map[columns] = np.arange(len(columns))
        matrix = np.zeros((self.shape[0], len(columns)))
        is_selected = column_map >= 0
        for rows, block_columns, values in self._blocks():
            selected = np.flatnonzero(is_selected[block_columns])
            np.add.at(
                matrix,
                (rows[selected], column_map[block_columns[selected]]),
                values[selected],
            )
        return matrix

    def _blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the entries in blocks to keep temporary arrays small relative to the matrix."""
        for start in range(0, len(self.values), _ENTRIES_PER_BLOCK):
            block = slice(start, start + _ENTRIES_PER_BLOCK)
            yield self.rows[block], self.columns[block], self.values[block]


def fit_cumulative_link(
    features: SparseRows, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds that minimise the negative log likelihood plus ``penalty * |w|``.

    ``ranks`` must contain every integer from 0 to its maximum, which must be at least 1.
    """
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    likelihood = _Likelihood(ranks, np.zeros(len(ranks)), np.log(cdf / (1 - cdf)))
    weights = np.zeros(features.shape[1])
    objective = np.inf
    while True:
        abs_gradient = np.abs(features.transposed_times(likelihood.by_score)) * (
            weights == 0
        )
        candidates = np.flatnonzero(abs_gradient > penalty)
        nonzero = np.flatnonzero(weights)
        ranked_candidates = candidates[
            np.argsort(-abs_gradient[candidates], kind="stable")
        ]
        active_set = np.append(
            nonzero, ranked_candidates[: _NEW_FEATURES_PER_PASS + len(nonzero) // 2]
        )
        matrix = features.dense(active_set)
        for _ in range(_STEPS_PER_PASS):
            weights[active_set], likelihood = _newton_step(
                matrix, weights[active_set], likelihood, penalty
            )
        prev_objective = objective
        objective = likelihood.loss + penalty * np.abs(weights[active_set]).sum()
        if prev_objective - objective <= _TOLERANCE * objective:
            return weights, likelihood.thresholds


class _Likelihood:
    """The negative log likelihood at given scores and thresholds, and its derivatives.

    Between thresholds a < b, ``P = sigmoid(s - a) * sigmoid(b - s) * (1 - exp(a - b))``, which
    is numerically stable for scores far from both thresholds.
    """

    def __init__(self, ranks: np.ndarray, scores: np.ndarray, thresholds: np.ndarray):
        self.ranks, self.thresholds = ranks, thresholds
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_loss = np.logaddexp(0, cutpoints[ranks] - scores)
        upper_loss = np.logaddexp(0, scores - cutpoints[ranks + 1])
        self._between = np.bincount(ranks)[1:-1]
        self._room = -np.expm1(-np.diff(thresholds))
        self._up = -np.expm1(-lower_loss)
        self._down = -np.expm1(-upper_loss)
        self.loss = (
            lower_loss.sum() + upper_loss.sum() - self._between @ np.log(self._room)
        )
        self.by_score = self._down - self._up

    def derivatives(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian with respect to the column weights, then thresholds."""
        threshold_ids = np.arange(len(self.thresholds))
        is_lower, is_upper = (
            self.ranks[:, None] - shift == threshold_ids for shift in (1, 0)
        )
        diff_matrix = np.diff(np.eye(len(threshold_ids)), axis=0)
        neg_gap_gradient = self._between * (1 - self._room) / self._room
        threshold_gradient = (
            self._up @ is_lower - self._down @ is_upper - neg_gap_gradient @ diff_matrix
        )

        curvature = sum(
            mask * (tail_prob * (1 - tail_prob))[:, None]
            for mask, tail_prob in ((is_lower, self._up), (is_upper, self._down))
        )
        weighted = matrix * np.sqrt(curvature.sum(axis=1, keepdims=True))
        cross_hessian = -matrix.T @ curvature
        threshold_hessian = (
            np.diag(curvature.sum(axis=0))
            + diff_matrix.T * (neg_gap_gradient / self._room) @ diff_matrix
        )
        hessian = np.block(
            [
                [weighted.T @ weighted, cross_hessian],
                [cross_hessian.T, threshold_hessian],
            ]
        )
        return np.append(self.by_score @ matrix, threshold_gradient), hessian


def _newton_step(
    matrix: np.ndarray, weights: np.ndarray, likelihood: _Likelihood, penalty: float
) -> tuple[np.ndarray, _Likelihood]:
    n_weights = len(weights)
    params = np.append(weights, likelihood.thresholds)
    gradient, hessian = likelihood.derivatives(matrix)
    is_weight = np.arange(len(params)) < n_weights
    is_zero_weight = is_weight & (params == 0)
    signs = is_weight * np.sign(np.where(is_zero_weight, -gradient, params))
    subgradient = gradient + penalty * signs

    is_free = ~is_zero_weight | (subgradient * signs < 0)
    while True:
        step = np.zeros(len(params))
        damped_hessian = hessian[np.ix_(is_free, is_free)] + _DAMPING * np.eye(
            is_free.sum()
        )
        step[is_free] = np.linalg.solve(damped_hessian, -subgradient[is_free])
        violates_sign = is_zero_weight & (step * signs < 0)
        if not violates_sign.any():
            break
        is_free &= ~violates_sign

    objective = likelihood.loss + penalty * np.abs(weights).sum()
    while np.abs(step).max() > _TOLERANCE:
        trial_weights, thresholds = np.split(
            (params + step) * ((params + step) * signs >= 0), [n_weights]
        )
        if np.all(np.diff(thresholds) > 0):
            trial_likelihood = _Likelihood(
                likelihood.ranks, matrix @ trial_weights, thresholds
            )
            if (
                trial_likelihood.loss + penalty * np.abs(trial_weights).sum()
                < objective
            ):
                return trial_weights, trial_likelihood
        step /= 2
    return weights, likelihood
