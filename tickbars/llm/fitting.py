"""L-BFGS optimizer and activation functions for fitting linear models with smooth losses."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    loss_fn: LossFunction,
    initial_params: np.ndarray,
    max_iter: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize ``loss_fn`` with L-BFGS and return the final parameters. ``loss_fn`` returns (loss, gradient)."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        direction = _lbfgs_direction(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = loss_fn(params + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return params
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if param_delta @ grad_delta > 1e-12:
            history.append((param_delta, grad_delta))
        converged = loss - new_loss <= tolerance * abs(loss)
        params = params + param_delta
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append((param_delta @ direction) / (param_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction *= (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - (grad_delta @ direction) / (param_delta @ grad_delta)
        ) * param_delta
    return direction
