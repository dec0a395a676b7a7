"""Numerical helpers for fitting small models (a few dozen weights) on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a convex `loss_fn` with L-BFGS from `x0`. It must return (loss, gradient)."""
    weights, (loss, gradient) = x0, loss_fn(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    for _ in range(max_iter):
        if np.abs(gradient).max() <= 1e-4 * max(loss, 1):
            break
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= np.linalg.norm(gradient)
        for step, grad_diff in history:
            direction += step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := loss_fn(weights - direction))[
            0
        ] > loss - 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (gradient - trial[1]) > 0:
            history.append((direction, gradient - trial[1]))
        weights, (loss, gradient) = weights - direction, trial
    return weights
