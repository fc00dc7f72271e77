"""L-BFGS optimizer for small models with smooth convex losses."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_steps: int = 200,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Run L-BFGS from zero until the relative decrease is within ``tolerance``. ``loss`` returns (value, gradient)."""
    params = np.zeros(n_params)
    value, gradient = loss(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = loss(params + step)
        while (
            not new_value <= value + _SUFFICIENT_DECREASE * (gradient @ step)
            and step.any()
        ):
            step = step / 2
            new_value, new_gradient = loss(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        decrease = value - new_value
        params = params + step
        value = new_value
        gradient = new_gradient
        if decrease <= tolerance * abs(value):
            break
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector = vector * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - gradient_delta @ vector / (step @ gradient_delta)) * step
        )
    return vector
