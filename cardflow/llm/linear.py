"""Linear classifiers fitted with Newton's method on a bounded-size sample."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Maps margins and targets in [0, 1] to per-sample losses and their first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_STEPS = 40
_ROW_BATCH_SIZE = 2048
_BIAS_PENALTY = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def logistic(margins: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
    probs = sigmoid(margins)
    return (
        np.logaddexp(0, margins) - targets * margins,
        probs - targets,
        probs * (1 - probs),
    )


def squared_hinge(margins: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the squared hinge (SVM) loss and its first and second derivatives."""
    signs = 2 * targets - 1
    slack = np.maximum(1 - signs * margins, 0)
    return slack**2, -2 * signs * slack, 2.0 * (slack > 0)


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.weights.astype(features.dtype)).astype(
            float
        ) + self.bias


def _compute_hessian(
    features: np.ndarray, second_derivatives: np.ndarray
) -> np.ndarray:
    hessian = np.zeros((features.shape[1] + 1,) * 2)
    active_rows = np.flatnonzero(second_derivatives > 1e-9)
    for start in range(0, len(active_rows), _ROW_BATCH_SIZE):
        rows = active_rows[start : start + _ROW_BATCH_SIZE]
        scaled = np.column_stack((features[rows], np.ones(len(rows))))
        scaled *= np.sqrt(second_derivatives[rows])[:, None]
        hessian += scaled.T @ scaled
    return hessian


def fit(
    features: np.ndarray, targets: np.ndarray, loss: Loss, penalty: float
) -> LinearModel:
    """Minimize the total loss plus `penalty / 2` times the squared L2 norm of the weights."""
    penalties = np.append(np.full(features.shape[1], penalty), _BIAS_PENALTY)

    def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        losses, *derivatives = loss(
            LinearModel(params[:-1], params[-1]).margins(features), targets
        )
        return losses.sum() + penalties @ params**2 / 2, *derivatives

    params = np.zeros(len(penalties))
    for _ in range(_MAX_STEPS):
        objective, first_derivatives, second_derivatives = evaluate_objective(params)
        gradient = np.append(
            first_derivatives.astype(features.dtype) @ features, first_derivatives.sum()
        )
        gradient += penalties * params
        hessian = _compute_hessian(features, second_derivatives) + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= 1e-4 * objective + 1e-12:
            break
        while (
            evaluate_objective(params - step)[0] > objective
            and np.abs(step).max() > 1e-9
        ):
            step /= 2
        params = params - step
    return LinearModel(params[:-1], float(params[-1]))
