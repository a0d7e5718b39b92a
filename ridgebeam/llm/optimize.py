"""Numerical routines for fitting the small models in this package."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, initial_point: np.ndarray, max_iterations: int = 100
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns ``(value, gradient)``."""
    point, history = initial_point, deque(maxlen=8)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            new_value, new_gradient = objective(point + step_size * direction)
            if new_value <= value + 1e-4 * step_size * _dot(gradient, direction):
                break
            if (step_size := step_size / 2) < 1e-10:
                return point
        step = step_size * direction
        gradient_delta = new_gradient - gradient
        improvement = value - new_value
        if _dot(step, gradient_delta) > 0:
            history.append((step, gradient_delta, _dot(step, gradient_delta)))
        point = point + step
        value = new_value
        gradient = new_gradient
        if improvement <= 1e-6 * max(abs(value), 1):
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1)
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, result) / curvature)
        result -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    result *= curvature / _dot(gradient_delta, gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        result += (alpha - _dot(gradient_delta, result) / curvature) * step
    return result


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose rounding depends on the number of threads."""
    return float((left * right).sum())
