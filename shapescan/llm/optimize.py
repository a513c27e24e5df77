"""L-BFGS optimizer used by the line model and the toxicity classifier."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 12


def minimize(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-9
) -> np.ndarray:
    """Minimize a smooth, strictly convex function with L-BFGS. ``objective`` must return (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        trial = objective(x + step)
        while trial[0] > value + 1e-4 * (gradient @ step) and np.any(x + step != x):
            step /= 2
            trial = objective(x + step)
        if not value - trial[0] > tolerance * max(1.0, abs(value)):
            return x
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -x))


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
