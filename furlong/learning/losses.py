"""Loss functions for the linear classifiers, in terms of the margin (the score times a target of +1 or -1)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Error threshold up to which the Huber loss is quadratic and the epsilon-insensitive losses are 0.
EPSILON = 0.1

LOSS_SQL = {
    "hinge": "greatest(0, 1 - margin)",
    "squared_hinge": "pow(greatest(0, 1 - margin), 2)",
    "modified_huber": "if(margin < -1, -4 * margin, pow(greatest(0, 1 - margin), 2))",
    "log": "greatest(0, -margin) + log1p(exp(-abs(margin)))",
    "perceptron": "greatest(0, -margin)",
    "huber": f"""if(abs(1 - margin) <= {EPSILON}d, pow(1 - margin, 2) / 2,
                    {EPSILON}d * (abs(1 - margin) - {EPSILON}d / 2))""",
    "epsilon_insensitive": f"greatest(0, abs(1 - margin) - {EPSILON}d)",
    "squared_epsilon_insensitive": f"pow(greatest(0, abs(1 - margin) - {EPSILON}d), 2)",
}
LOSSES = tuple(LOSS_SQL)
NON_SMOOTH_LOSSES = ("hinge", "perceptron", "epsilon_insensitive")


def row_loss(loss: Column) -> Column:
    """Return a column that evaluates the loss named by ``loss`` on each row's ``margin``."""
    return F.coalesce(
        *[F.when(loss == name, F.expr(sql)) for name, sql in LOSS_SQL.items()]
    )


def loss_and_derivative(
    loss: str, margin: np.ndarray, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and its derivative with respect to the margin, smoothing kinks over a width of ``smoothing``."""
    if loss == "log":
        value = np.maximum(-margin, 0) + np.log1p(np.exp(-np.abs(margin)))
        return value, (np.tanh(margin / 2) - 1) / 2
    residual = -margin if loss == "perceptron" else 1 - margin
    sign = -1
    if loss == "huber" or loss.endswith("epsilon_insensitive"):
        sign = -np.sign(residual)
        residual = np.abs(residual) - (0 if loss == "huber" else EPSILON)
    if loss in NON_SMOOTH_LOSSES:
        value, slope = _smoothed_ramp(
            residual + smoothing / 2, bend=smoothing, steepness=1 / smoothing
        )
    elif loss == "huber":
        value, slope = _smoothed_ramp(residual, bend=EPSILON, steepness=1)
    else:
        value, slope = _smoothed_ramp(
            residual, bend=2 if loss == "modified_huber" else np.inf, steepness=2
        )
    return value, sign * slope


def _smoothed_ramp(
    x: np.ndarray, bend: float, steepness: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and derivative of a ramp that is 0 for ``x < 0``, quadratic up to ``bend``, then linear."""
    clipped = np.clip(x, 0, bend)
    return steepness * clipped * (x - clipped / 2), steepness * clipped
