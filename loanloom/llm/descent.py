"""Gradient descent for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

# Decay rates for the moving averages of the gradient and its square (Adam's beta1 and beta2).
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    num_steps: int,
    rate: float,
    lower_bound: np.ndarray | float = -np.inf,
    upper_bound: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Run Adam with a linearly decaying learning `rate`, clipping the weights after each step."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        grad = gradient_fn(weights)
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * grad
        second_moment = _SCALE_MEMORY * second_moment + (1 - _SCALE_MEMORY) * grad**2
        scale = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-8
        update = (
            rate
            * (1 - (step - 1) / num_steps)
            * first_moment
            / (1 - _MOMENTUM**step)
            / scale
        )
        weights = np.clip(weights - update, lower_bound, upper_bound)
    return weights
