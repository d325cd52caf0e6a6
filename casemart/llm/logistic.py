"""Logistic regression on a bounded set of sparse examples."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10


class Sparse(NamedTuple):
    """Sparse matrix in COO format, with one row per example and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply this matrix by each row of `dense`, returning one row per product."""
        products = (vector[self.columns] * self.values for vector in dense)
        return np.array(
            [np.bincount(self.rows, terms, self.shape[0]) for terms in products], float
        )

    def transposed(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores of shape (classes, examples) to log probabilities."""
    shifted = scores - scores.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def fit_logistic(
    features: Sparse, targets: np.ndarray, penalty: float, max_iter: int = 60
) -> tuple[np.ndarray, np.ndarray]:
    """Fit per-class weights and biases by minimizing cross-entropy with an L2 `penalty`.

    `targets` holds probabilities and has shape (classes, examples).
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, biases = np.hsplit(params.reshape(len(targets), -1), [-1])
        log_probs = log_softmax(features.times(weights) + biases)
        errors = np.exp(log_probs) - targets
        weight_gradients = features.transposed().times(errors) + penalty * weights
        loss = penalty / 2 * (weights**2).sum() - (targets * log_probs).sum()
        return loss, np.column_stack([weight_gradients, errors.sum(axis=1)]).ravel()

    initial_params = np.zeros(len(targets) * (features.shape[1] + 1))
    fitted_params = _minimize(loss_and_gradient, initial_params, max_iter).reshape(
        len(targets), -1
    )
    return fitted_params[:, :-1], fitted_params[:, -1]


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map holdout scores to the log odds of a positive label.

    Targets are smoothed as in Platt, "Probabilistic Outputs for Support Vector Machines" (1999), so
    that small or perfectly separable samples do not produce probabilities of 0 or 1.
    """
    n_examples = len(labels)
    n_positives = int(labels.sum())
    soft_targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (n_examples - n_positives + 2),
    )
    features = Sparse(
        np.arange(n_examples), np.zeros(n_examples, int), scores, (n_examples, 1)
    )
    weights, biases = fit_logistic(
        features, np.stack([1 - soft_targets, soft_targets]), penalty=1e-3
    )
    return float(weights[1, 0] - weights[0, 0]), float(biases[1] - biases[0])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a convex objective using L-BFGS with a backtracking line search."""

    def dot(a: np.ndarray, b: np.ndarray) -> float:
        return (a * b).sum()

    loss, gradient = objective(params)
    history = []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, gradient_delta, curvature in reversed(history):
            alphas.append(dot(step, direction) / curvature)
            direction -= alphas[-1] * gradient_delta
        if history:
            _, gradient_delta, curvature = history[-1]
            direction *= curvature / dot(gradient_delta, gradient_delta)
        for step, gradient_delta, curvature in history:
            direction += (
                alphas.pop() - dot(gradient_delta, direction) / curvature
            ) * step

        while (trial := objective(params + direction))[0] > loss + 1e-4 * dot(
            gradient, direction
        ):
            direction /= 2
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + direction, trial
        if (curvature := dot(direction, gradient_delta)) < 1e-10:
            break
        history = [*history, (direction, gradient_delta, curvature)][
            -_LBFGS_HISTORY_SIZE:
        ]
    return params
