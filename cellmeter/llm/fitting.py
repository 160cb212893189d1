"""Optimizer for small linear models trained on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lower_bound: float | np.ndarray = -np.inf,
) -> np.ndarray:
    """Minimize using Adam with linear learning rate decay, clipping the parameters at ``lower_bound``."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.98 * second_moment + 0.02 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-9)
        )
        params = np.maximum(
            params - rate * (1 - step / (steps + 1)) * direction, lower_bound
        )
    return params
