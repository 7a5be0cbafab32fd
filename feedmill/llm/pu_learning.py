"""Train a linear classifier from positive and unlabelled examples (Kiryo et al., 2017).

With class prior p, the risk of a classifier is p R+(P) + R-(U) - p R-(P), where R+ and R- are the
mean losses on a set when its label is taken as positive or negative. The last two terms estimate
the risk on the negatives in U. A flexible model can overfit and drive that estimate below zero, so
it is clamped at zero, and training switches to gradient ascent on it whenever it is negative.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with `weights`, whose last element is the bias."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.count)
            + weights[-1]
        )

    def mean_gradient(self, margin_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Return the mean loss gradient, given the loss derivative with respect to each margin."""
        sums = np.bincount(
            self.columns, self.values * margin_grads[self.rows], n_features
        )
        return np.append(sums, margin_grads.sum()) / self.count


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_non_negative(
    positive: SparseMatrix,
    unlabelled: SparseMatrix,
    n_features: int,
    prior: float,
    penalty: float,
    steps: int = 400,
    learning_rate: float = 0.1,
) -> np.ndarray:
    """Fit `n_features` weights and a bias to minimise the non-negative risk under sigmoid loss.

    Features are evidence for the positive class, so weights are constrained to be non-negative.
    `penalty` is their L2 penalty. Training uses full-batch Adam, so it is deterministic.
    """
    weights, moment1, moment2 = np.zeros((3, n_features + 1))
    for step in range(1, steps + 1):
        scores = [sigmoid(matrix.margins(weights)) for matrix in (positive, unlabelled)]
        positive_gradient, unlabelled_gradient = (
            matrix.mean_gradient(score * (1 - score), n_features)
            for matrix, score in zip((positive, unlabelled), scores)
        )
        negative_risk = scores[1].mean() - prior * scores[0].mean()
        negative_gradient = unlabelled_gradient - prior * positive_gradient
        if negative_risk >= 0:
            gradient = negative_gradient - prior * positive_gradient
        else:
            gradient = -negative_gradient
        gradient[:-1] += penalty * weights[:-1]
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        weights -= (
            learning_rate
            * (moment1 / (1 - 0.9**step))
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights[:-1] = weights[:-1].clip(0)
    return weights
