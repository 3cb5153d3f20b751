"""Preconditioned L-BFGS (Nocedal and Wright, 2006, section 7.2), for convex functions that are costly to evaluate."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


class Evaluation(NamedTuple):
    """Objective value and gradient at a point. ``precondition`` applies the approximate inverse Hessian to a vector."""

    value: float
    gradient: np.ndarray
    precondition: Callable[[np.ndarray], np.ndarray]


def _search_direction(
    current: Evaluation, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -current.gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = current.precondition(direction)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimize(
    evaluate: Callable[[np.ndarray], Evaluation],
    x0: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, int]:
    """Return the minimizer and the iteration count.

    Stops once the predicted relative decrease in the objective is at most ``tolerance``, or after ``max_iterations``.
    """
    x = x0
    current = evaluate(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    for iteration in range(1, max_iterations + 1):
        step = _search_direction(current, history)
        converged = -current.gradient @ step <= tolerance * current.value
        candidate = evaluate(x + step)
        if converged:
            return x + step if candidate.value < current.value else x, iteration
        while (
            candidate.value
            > current.value + _SUFFICIENT_DECREASE * current.gradient @ step
        ):
            step = step / 2
            candidate = evaluate(x + step)
        if step @ (grad_diff := candidate.gradient - current.gradient) > 0:
            history.append((step, grad_diff))
        x, current = x + step, candidate
    return x, max_iterations
