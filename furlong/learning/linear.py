"""Linear classifiers: closed-form ridge, and eight losses with three penalties fitted by L-BFGS."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from furlong.learning.descent import (
    MAX_PASSES,
    InverseMoments,
    dot,
    minimise,
    second_moments,
    symmetric_pseudo_inverse,
)
from furlong.learning.interfaces import GroupInfo
from furlong.learning.losses import NON_SMOOTH_LOSSES, LOSSES, loss_and_derivative
from furlong.learning.passes import Block, FitGenerator, Statistic

# The L1 fraction of each penalty; the remainder is L2 (half the sum of squared weights).
L1_RATIOS = {"l2": 0.0, "l1": 1.0, "elasticnet": 0.15}

# Non-smooth losses are fitted in stages with decreasing smoothing, each warm-started from the previous stage.
_LOSS_SMOOTHING_SCHEDULE = (1.0, 0.1)

# The L1 penalty is smoothed for weights below this magnitude.
_L1_SMOOTHING = 1e-3

# Approximate mean second derivative of a loss, used as the reference scale for the penalty's curvature.
_LOSS_CURVATURE = 0.1


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of terms; a score above 0 predicts the positive class (placed)."""

    weights: np.ndarray
    intercept: float

    threshold = 0.0

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Return a score for each runner (one per column of ``terms``)."""
        return self.weights @ terms + self.intercept


@dataclass(frozen=True)
class Ridge:
    """Least squares on targets of +1 and -1 with an L2 penalty of strength ``alpha``, fitted in one pass."""

    fit_intercept: bool = True
    alpha: float = 1.0

    needs_bins = False

    def fit(self, group: GroupInfo) -> FitGenerator:
        """Fit the group's model."""
        return (yield _NormalEquations(self.fit_intercept, self.alpha))


@dataclass(frozen=True)
class _NormalEquations(Statistic):
    """Computes the closed-form ridge solution."""

    fit_intercept: bool
    alpha: float

    def measure(self, block: Block) -> np.ndarray:
        """Return one block's normal equations, with their right-hand side as the last row."""
        targets = 2.0 * block.labels - 1
        return np.vstack(
            [second_moments(block), np.append(block.terms @ targets, targets.sum())]
        )

    def conclude(self, total: np.ndarray, num_rows: int) -> LinearModel:
        """Solve the normal equations, with one step of iterative refinement to reduce rounding error."""
        num_terms = total.shape[1] - 1
        num_unknowns = num_terms + self.fit_intercept
        lhs = total[:num_unknowns, :num_unknowns] + np.diag(
            self.alpha * (np.arange(num_unknowns) < num_terms)
        )
        inverse = symmetric_pseudo_inverse(lhs)
        rhs = total[-1, :num_unknowns]
        solution = inverse @ rhs
        solution += inverse @ (rhs - lhs @ solution)
        return LinearModel(solution[:num_terms], float(solution[num_terms:].sum()))


@dataclass(frozen=True)
class Linear:
    """Minimises the mean loss plus ``alpha`` times a penalty on the weights, using full-batch L-BFGS."""

    loss: str = "hinge"
    penalty: str = "l2"
    alpha: float = 1e-4
    fit_intercept: bool = True
    max_passes: int = MAX_PASSES
    tolerance: float = 1e-3

    needs_bins = False

    def __post_init__(self) -> None:
        if self.loss not in LOSSES or self.penalty not in L1_RATIOS:
            raise ValueError(f"unknown loss {self.loss!r} or penalty {self.penalty!r}")

    def fit(self, group: GroupInfo) -> FitGenerator:
        """Fit the group's model."""
        inverse_moments = yield InverseMoments(
            damping=max(self.alpha / _LOSS_CURVATURE, 0.01)
        )
        schedule = (
            _LOSS_SMOOTHING_SCHEDULE if self.loss in NON_SMOOTH_LOSSES else (0.0,)
        )
        point = np.zeros(len(inverse_moments))
        for smoothing in schedule:
            point = yield from minimise(
                partial(self._objective, smoothing),
                point,
                partial(self._precondition, inverse_moments),
                self.max_passes,
                self.tolerance,
                # The perceptron loss has a minimum of 0, so a purely relative tolerance would never be met.
                least_scale=1.0 if self.loss == "perceptron" else 0.0,
            )
        return LinearModel(point[:-1], float(point[-1]))

    def _precondition(
        self, inverse_moments: np.ndarray, point: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        """Apply the inverse moments, damping updates to near-zero weights where the L1 penalty has high curvature."""
        l1_curvature = (
            self.alpha * L1_RATIOS[self.penalty] / np.hypot(point[:-1], _L1_SMOOTHING)
        )
        scale = np.append(
            (1 + l1_curvature / _LOSS_CURVATURE) ** -0.5, self.fit_intercept
        )
        return scale * dot(inverse_moments, scale * gradient)

    def _objective(self, smoothing: float, point: np.ndarray) -> FitGenerator:
        loss_and_grad = yield _MeanLoss(self.loss, smoothing, point.astype(np.float32))
        weights = np.append(point[:-1], 0)
        l1_ratio = L1_RATIOS[self.penalty]
        smoothed_abs = np.hypot(weights, _L1_SMOOTHING)
        penalty = (
            l1_ratio * (smoothed_abs - _L1_SMOOTHING).sum()
            + (1 - l1_ratio) * (weights @ weights) / 2
        )
        return loss_and_grad[0] + self.alpha * penalty, loss_and_grad[
            1:
        ] + self.alpha * weights * (l1_ratio / smoothed_abs + 1 - l1_ratio)


@dataclass(frozen=True, eq=False)
class _MeanLoss(Statistic):
    """The mean loss at ``point`` (weights, then intercept), concatenated with its gradient."""

    loss: str
    softness: float
    point: np.ndarray

    @classmethod
    def measure_together(
        cls, statistics: Sequence[_MeanLoss], block: Block
    ) -> Iterable[np.ndarray]:
        points = np.stack([statistic.point for statistic in statistics])
        targets = 2 * block.labels.astype(np.float32) - 1
        margins = (points[:, :-1] @ block.rough_terms + points[:, -1:]) * targets
        losses = np.empty_like(margins)
        derivatives = np.empty_like(margins)
        for index, statistic in enumerate(statistics):
            losses[index], derivatives[index] = loss_and_derivative(
                statistic.loss, margins[index], statistic.softness
            )
        derivatives *= targets
        total_loss = losses.sum(axis=1, dtype=float)
        intercept_gradient = derivatives.sum(axis=1, dtype=float)
        return np.column_stack(
            [total_loss, derivatives @ block.rough_terms.T, intercept_gradient]
        )
