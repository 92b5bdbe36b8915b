"""Preconditioned L-BFGS that needs one pass over the data per objective evaluation."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np

from furlong.learning.passes import Block, FitGenerator, Statistic

log = logging.getLogger(__name__)

# Fits normally stop on their tolerance. This limit only stops a fit that fails to converge, which logs a warning.
MAX_PASSES = 1_000

_LBFGS_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4
_PROGRESS_WINDOW = 3


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Multiply a vector or matrix by a vector on the calling thread, avoiding the overhead of BLAS threading."""
    return np.einsum("...i,i", a, b)


def second_moments(block: Block) -> np.ndarray:
    """Return the Gram matrix of the terms, with the constant 1 appended as the last term."""
    term_sums = block.terms.sum(axis=1, keepdims=True)
    return np.block([[block.products, term_sums], [term_sums.T, len(block.labels)]])


def symmetric_pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    """Return a pseudo-inverse of a second-moment matrix, dropping directions with near-zero eigenvalues.

    Uses an eigendecomposition because ``np.linalg.inv`` and ``solve`` deadlock OpenBLAS 0.3.30 in a
    process that has forked, which includes any process that launched a JVM.
    """
    scale = np.maximum(np.diag(matrix), np.finfo(float).tiny) ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(scale[:, None] * matrix * scale)
    nonzero = eigenvalues > 1e-14 * eigenvalues.max(initial=0)
    eigenvectors = scale[:, None] * eigenvectors[:, nonzero]
    return (eigenvectors / eigenvalues[nonzero]) @ eigenvectors.T


@dataclass(frozen=True)
class InverseMoments(Statistic):
    """Inverse of the terms' damped second-moment matrix, used as a preconditioner.

    Feature products are strongly correlated and heavy-tailed. Preconditioning with this matrix corrects
    for that, reducing the number of passes from many hundreds to a few dozen.
    """

    damping: float

    def measure(self, block: Block) -> np.ndarray:
        """Return one block's second moments."""
        return second_moments(block)

    def conclude(self, total: np.ndarray, num_rows: int) -> np.ndarray:
        """Average the second moments, add the damping and invert."""
        return symmetric_pseudo_inverse(
            total / num_rows + self.damping * np.eye(len(total))
        )


def minimise(
    objective: Callable[[np.ndarray], FitGenerator],
    initial_point: np.ndarray,
    precondition: Callable[[np.ndarray, np.ndarray], np.ndarray],
    max_passes: int,
    tolerance: float,
    should_stop: Callable[[], bool] = lambda: False,
    least_scale: float = 0.0,
) -> FitGenerator:
    """Return an approximate minimiser of ``objective``, which returns a value and a gradient.

    ``precondition(point, gradient)`` applies an approximate inverse Hessian to a gradient. The search stops once
    the total improvement over the last few steps is at most ``tolerance * max(abs(value), least_scale)``.
    """
    point = initial_point
    value, gradient = yield from objective(point)
    # On separable data the objective tends to 0, so a purely relative tolerance would never be met.
    least_scale = max(least_scale, abs(value) / 3)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_values = deque([value], maxlen=_PROGRESS_WINDOW + 1)
    step = _lbfgs_direction(gradient, history, partial(precondition, point))
    for num_passes in count(1):
        slope = dot(gradient, step)
        converged = len(recent_values) == recent_values.maxlen and recent_values[
            0
        ] - value <= tolerance * max(abs(value), least_scale)
        if slope >= 0 or converged or should_stop():
            break
        if num_passes >= max_passes:
            log.warning(
                "a fit was stopped after %d passes, before it had converged", num_passes
            )
            break
        new_value, new_gradient = yield from objective(point + step)
        if new_value <= value + _SUFFICIENT_DECREASE * slope:
            grad_diff = new_gradient - gradient
            if (curvature := dot(grad_diff, step)) > 0:
                history.append((step, grad_diff, curvature))
            point = point + step
            value = new_value
            gradient = new_gradient
            recent_values.append(value)
            step = _lbfgs_direction(gradient, history, partial(precondition, point))
        else:
            backtrack_factor = -slope / (2 * (new_value - value - slope))
            step = step * np.clip(np.nan_to_num(backtrack_factor), 0.05, 0.5)
    return point


def _lbfgs_direction(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray, float]],
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute the search direction from past steps and gradient differences (two-loop recursion; Nocedal, 1980)."""
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    direction = precondition(direction)
    if history:
        _, grad_diff, curvature = history[-1]
        direction *= curvature / dot(grad_diff, precondition(grad_diff))
    for (step, grad_diff, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (alpha - dot(grad_diff, direction) / curvature) * step
    return direction
