"""Logistic regression on a bounded sample of sparse rows."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 300
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-8


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def entries(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.rows[mask], self.columns[mask], self.values[mask], self.n_rows
        )

    def plus(self, other: "SparseRows") -> "SparseRows":
        return SparseRows(*map(np.concatenate, zip(self[:3], other[:3])), self.n_rows)


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return _sigmoid(features.dot(self.weights) + self.bias)


def fit_logistic(
    features: SparseRows, labels: np.ndarray, n_features: int, l2_penalty: float
) -> LinearModel:
    """Fit a model by minimising log loss plus ``l2_penalty / 2`` times the squared weight norm.

    Rows with NaN labels are ignored. The bias is regularised by one pseudo-observation with label
    0.1, so it stays finite on single-class data and an empty training set predicts all negatives.
    """
    has_label = ~np.isnan(labels)
    features = features.entries(has_label[features.rows])
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    features, labels = features._replace(columns=columns), np.nan_to_num(labels)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = features.dot(weights) + bias
        errors = has_label * (_sigmoid(logits) - labels)
        loss = (
            has_label @ (np.logaddexp(0, logits) - labels * logits)
            + l2_penalty / 2 * weights @ weights
        )
        weight_grad = np.bincount(
            columns, features.values * errors[features.rows], len(active_columns)
        )
        return (
            loss + np.logaddexp(0, bias) - 0.1 * bias,
            np.append(
                weight_grad + l2_penalty * weights, errors.sum() + _sigmoid(bias) - 0.1
            ),
        )

    solution = _minimise_lbfgs(loss_and_gradient, np.zeros(len(active_columns) + 1))
    weights = np.zeros(n_features, np.float32)
    weights[active_columns] = solution[:-1]
    return LinearModel(weights, float(solution[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimise_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_diff, grad_diff in reversed(history):
            alphas.append(param_diff @ step / (param_diff @ grad_diff))
            step = step - alphas[-1] * grad_diff
        if history:
            step = (
                step
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for param_diff, grad_diff in history:
            step = (
                step
                + (alphas.pop() - grad_diff @ step / (param_diff @ grad_diff))
                * param_diff
            )

        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if loss - trial[0] <= TOLERANCE * loss:
            break
        history = [*history, (step, trial[1] - gradient)][-LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return params
