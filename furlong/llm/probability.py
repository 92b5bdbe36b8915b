"""Probability distribution and calibration functions used by the corpus models."""

from __future__ import annotations

import math

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the chi-square CDF at ``value``, using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    term = total = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    while term > total * 1e-17:
        shape += 1
        term *= half_value / shape
        total += term
    return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) at ``probability``, found by bisection."""
    low, high = 0.0, 4.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def fit_calibration(
    scores: np.ndarray, is_positive: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[float, float]:
    """Fit Platt scaling with balanced classes; return the slope and intercept that map scores to log odds.

    Targets are smoothed away from 0 and 1 (Platt, 1999), so the result is finite even if the classes are
    perfectly separable. ``counts`` gives the frequency weight of each score.
    """
    class_counts = np.bincount(is_positive, np.ones(len(scores)) * counts, minlength=2)
    target = np.where(
        is_positive,
        (class_counts[1] + 1) / (class_counts[1] + 2),
        1 / (class_counts[0] + 2),
    )
    weight = 0.5 * counts / class_counts[is_positive.astype(int)]
    design, params = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return weight @ (np.logaddexp(0, logits) - target * logits)

    while True:
        fitted = sigmoid(design @ params)
        hessian = design.T * (weight * fitted * (1 - fitted)) @ design + 1e-12 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (weight * (target - fitted)))
        next_params = min(
            (params + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(params) - loss(next_params) < 1e-12:
            return float(params[0]), float(params[1])
        params = next_params
