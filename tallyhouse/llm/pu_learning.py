"""Positive-unlabelled (PU) learning of linear classifiers with the non-negative risk estimator (Kiryo et al., 2017).

Unlabelled examples are treated as negatives. A fraction ``prior`` of them is actually positive, so the positives' loss
under a negative label is scaled by ``prior`` and subtracted. The result estimates the negative-class risk, whose true
value cannot be below zero. A negative estimate means the model is overfitting the positives, so that step performs
gradient ascent on the estimate instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    count: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with the feature weights, plus the bias stored in ``weights[-1]``."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.count)
            + weights[-1]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def risk_gradient(
    margins: np.ndarray,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the gradient with respect to each margin under the sigmoid loss. Each set's sample weights must sum to 1."""
    negative_loss = sigmoid(margins)
    slope = negative_loss * (1 - negative_loss)
    negative_weights = unlabelled_weights - prior * positive_weights
    if negative_weights @ negative_loss < 0:
        return -negative_weights * slope
    return (negative_weights - prior * positive_weights) * slope


def fit_non_negative_pu(
    examples: SparseRows,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    prior: float,
    initial_weights: np.ndarray,
    steps: int = 300,
    learning_rate: float = 0.1,
    l1: float = 1e-5,
) -> np.ndarray:
    """Fit the model weights with full-batch Adam, starting from ``initial_weights``.

    ``positive_weights`` and ``unlabelled_weights`` give each example's sample weight in the respective set. Features
    are evidence for the positive class, so their weights are constrained to be non-negative.
    """
    positive_weights = positive_weights / positive_weights.sum()
    unlabelled_weights = unlabelled_weights / unlabelled_weights.sum()
    weights = initial_weights.astype(np.float64)
    momentum = np.zeros(len(initial_weights))
    variance = np.zeros(len(initial_weights))
    for step in range(1, steps + 1):
        margin_grad = risk_gradient(
            examples.margins(weights), positive_weights, unlabelled_weights, prior
        )
        feature_grad = np.bincount(
            examples.columns,
            examples.values * margin_grad[examples.rows],
            len(initial_weights) - 1,
        )
        gradient = np.append(feature_grad + l1, margin_grad.sum())
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        weights -= (
            learning_rate * momentum / (np.sqrt(variance / (1 - 0.99**step)) + 1e-4)
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights
