"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

All grades share one weight vector. The probability that an example is above grade `g` is the logistic function of its
score minus the `g`-th threshold. Thresholds are strictly increasing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 600
_LEARNING_RATE = 0.2
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format with `count` rows, where `values[i]` is at `(rows[i], columns[i])`."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with the weights."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the distinct `grades` in ascending order, the thresholds between them, and the shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: SparseRows, grades: np.ndarray, width: int, penalty: float
    ) -> OrdinalModel:
        """Fit `width` weights by maximum likelihood with L1 regularization of strength `penalty`, using projected Adam.

        Weights are constrained to be non-negative: a feature can raise the grade, but adding other text cannot lower it.
        """
        unique_grades, labels = np.unique(grades, return_inverse=True)
        cdf = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
        # Parameter layout: the weights, the first threshold, then the gaps between consecutive thresholds.
        parameters = np.concatenate(
            [np.zeros(width), np.diff(np.log(cdf / (1 - cdf)), prepend=0)]
        )
        lower_bounds = np.concatenate(
            [
                np.zeros(width),
                np.where(np.arange(len(cdf)), _MIN_THRESHOLD_GAP, -np.inf),
            ]
        )
        first_moment, second_moment = np.zeros((2, len(parameters)))
        for step in range(1, _TRAINING_STEPS + 1):
            weight_grad, threshold_grad = _gradient(
                features, labels, parameters[:width], np.cumsum(parameters[width:])
            )
            gradient = np.concatenate(
                [weight_grad + penalty, np.cumsum(threshold_grad[::-1])[::-1]]
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.02 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-9)
            )
            parameters = np.maximum(
                parameters - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update,
                lower_bounds,
            )
        return cls(
            unique_grades if len(unique_grades) else np.zeros(1, int),
            np.cumsum(parameters[width:]),
            parameters[:width],
        )

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(
            logistic(cutpoints - features.scores(self.weights)[:, None]), axis=1
        )


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _gradient(
    features: SparseRows,
    labels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the weights and the thresholds."""
    scores = features.scores(weights)
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[labels]
    upper = cutpoints[labels + 1]
    # The likelihood factors into logistic(upper - score) * logistic(score - lower) * (1 - exp(lower - upper)).
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    lower_grad = logistic(lower - scores) + gap_term
    upper_grad = -logistic(scores - upper) - gap_term
    cutpoint_grad = np.bincount(labels, lower_grad, len(cutpoints)) + np.bincount(
        labels + 1, upper_grad, len(cutpoints)
    )
    weight_grad = np.bincount(
        features.columns,
        -features.values * (lower_grad + upper_grad)[features.rows],
        len(weights),
    )
    return weight_grad, cutpoint_grad[1:-1]
