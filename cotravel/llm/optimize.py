"""L-BFGS optimizer for the smooth, convex losses of the linear models."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def minimize(objective: Objective, n_weights: int, max_evaluations: int) -> np.ndarray:
    """Run L-BFGS with a backtracking line search, starting from zero weights.

    ``objective`` must return the loss and its gradient.
    """
    weights = np.zeros(n_weights)
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    step = -gradient / max(1.0, np.linalg.norm(gradient))
    for _ in range(max_evaluations - 1):
        expected_decrease = -gradient @ step
        if expected_decrease <= _TOLERANCE * abs(loss):
            break
        new_loss, new_gradient = objective(weights + step)
        if loss - new_loss < _SUFFICIENT_DECREASE * expected_decrease:
            step = step / 4
            continue
        if step @ (grad_delta := new_gradient - gradient) > 0:
            history.append((step, grad_delta))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step = -_apply_inverse_hessian(gradient, history)
    return weights


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to ``vector``, using recent steps and gradient deltas."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        vector = vector * (step @ grad_delta / (grad_delta @ grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_delta @ vector / (step @ grad_delta)) * step
    return vector
