"""A neural network with one hidden layer, trained to minimise log loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from furlong.learning.descent import MAX_PASSES, InverseMoments, dot, minimise
from furlong.learning.interfaces import GroupInfo
from furlong.learning.losses import loss_and_derivative
from furlong.learning.passes import Block, FitGenerator, Statistic
from furlong.plans.splits import SEED


def _logistic(inputs: np.ndarray) -> np.ndarray:
    outputs = np.tanh(inputs * 0.5)
    outputs += 1
    outputs *= 0.5
    return outputs


# Each activation function, paired with its derivative as a function of its output.
ACTIVATIONS = {
    "identity": (lambda inputs: inputs, np.ones_like),
    "logistic": (_logistic, lambda outputs: (1 - outputs) * outputs),
    "tanh": (np.tanh, lambda outputs: 1 - outputs**2),
    "relu": (lambda inputs: np.maximum(inputs, 0), np.sign),
}

# Early stopping holds out every tenth row, and waits this many passes for the validation loss to improve.
_VALIDATION_STRIDE = 10
_EARLY_STOPPING_PATIENCE = 10


@dataclass(frozen=True)
class NetworkModel:
    """Hidden-layer weights (one row per unit) and output weights. Each unit's last weight is its bias."""

    activation: str
    hidden: np.ndarray
    output: np.ndarray

    threshold = 0.5

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Return the probability of placing for each runner (column of ``terms``)."""
        return _logistic(self.forward(self.hidden[:, :-1] @ terms)[1])

    def forward(self, weighted_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and output logits, given the hidden units' weighted sums before bias."""
        activations = ACTIVATIONS[self.activation][0](
            weighted_sums + self.hidden[:, -1:]
        )
        return activations, self.output[:-1] @ activations + self.output[-1]


@dataclass(frozen=True)
class Network:
    """A full-batch estimator with seeded initialisation and an L2 penalty of ``alpha / 2 * ||weights||^2``."""

    units: int = 100
    activation: str = "logistic"
    early_stopping: bool = True
    max_passes: int = MAX_PASSES
    alpha: float = 1e-4
    seed: int = SEED
    tolerance: float = 1e-4

    needs_bins = False

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS or self.units < 1:
            raise ValueError(
                f"cannot build {self.units} hidden units with activation {self.activation!r}"
            )

    def fit(self, group: GroupInfo) -> FitGenerator:
        """Fit the group's model."""
        inverse_moments = yield InverseMoments(damping=1.0)
        num_hidden_weights = self.units * len(inverse_moments)
        best_loss, best_weights, passes_since_best = np.inf, None, 0

        def to_model(weights: np.ndarray) -> NetworkModel:
            return NetworkModel(
                self.activation,
                weights[:num_hidden_weights].reshape(self.units, -1),
                weights[num_hidden_weights:],
            )

        def precondition(_: np.ndarray, gradient: np.ndarray) -> np.ndarray:
            layer_grads = to_model(gradient)
            return np.append(
                layer_grads.hidden @ inverse_moments, layer_grads.output / self.units
            )

        def objective(weights: np.ndarray) -> FitGenerator:
            nonlocal best_loss, best_weights, passes_since_best
            loss, validation_loss, gradient = yield _Backpropagation(
                to_model(weights.astype(np.float32)), self.early_stopping
            )
            passes_since_best += 1
            if validation_loss < best_loss and weights is not initial_weights:
                best_loss, best_weights, passes_since_best = validation_loss, weights, 0
            return (
                loss + self.alpha * dot(weights, weights) / 2,
                gradient + self.alpha * weights,
            )

        initial_weights = self._start(inverse_moments, group.positives / group.rows)
        final_weights = yield from minimise(
            objective,
            initial_weights,
            precondition,
            self.max_passes,
            self.tolerance,
            lambda: passes_since_best > _EARLY_STOPPING_PATIENCE,
        )
        return to_model(final_weights if best_weights is None else best_weights)

    def _start(self, inverse_moments: np.ndarray, place_rate: float) -> np.ndarray:
        """Initialise small random weights so that every prediction starts near the group's place rate."""
        rng = np.random.default_rng(self.seed)
        hidden = (
            rng.normal(
                0,
                0.3 / np.sqrt(len(inverse_moments)),
                (self.units, len(inverse_moments)),
            )
            @ inverse_moments
        )
        # Start all units in the near-linear region of the activation, so the linear trend is learned first.
        activation_fn = ACTIVATIONS[self.activation][0]
        bias_offset = 1.0 if self.activation == "relu" else 0.0
        hidden[:, -1] += bias_offset
        slope = activation_fn(bias_offset + 0.5) - activation_fn(bias_offset - 0.5)
        output = rng.normal(0, 1 / (slope * np.sqrt(self.units)), self.units)
        bias = (
            np.log(place_rate / (1 - place_rate))
            - activation_fn(bias_offset) * output.sum()
        )
        return np.concatenate([hidden.ravel(), output, [bias]])


@dataclass(frozen=True, eq=False)
class _Backpropagation(Statistic):
    """The mean training loss, the mean validation loss and the gradient of the training loss."""

    model: NetworkModel
    validate: bool

    @classmethod
    def measure_together(
        cls, statistics: Sequence[_Backpropagation], block: Block
    ) -> Iterator[np.ndarray]:
        """Stack the networks' hidden layers so the forward and backward passes each read the terms only once."""
        offsets = np.cumsum([len(statistic.model.hidden) for statistic in statistics])[
            :-1
        ]
        weighted_sums = (
            np.vstack([statistic.model.hidden[:, :-1] for statistic in statistics])
            @ block.rough_terms
        )
        inputs = zip(statistics, np.split(weighted_sums, offsets), strict=True)
        loss_stats, hidden_deltas, output_grads = zip(
            *[stat._errors(sums, block.labels) for stat, sums in inputs], strict=True
        )
        hidden_deltas = np.vstack(hidden_deltas) if len(offsets) else hidden_deltas[0]
        hidden_grads = np.column_stack(
            [hidden_deltas @ block.rough_terms.T, hidden_deltas.sum(axis=1)]
        )
        for losses, hidden_grad, output_grad in zip(
            loss_stats, np.split(hidden_grads, offsets), output_grads, strict=True
        ):
            yield np.concatenate([losses, hidden_grad.ravel(), output_grad])

    def _errors(
        self, weighted_sums: np.ndarray, labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the validation count and loss sums, the per-row hidden deltas, and the output gradient."""
        activations, logits = self.model.forward(weighted_sums)
        targets = 2 * labels.astype(np.float32) - 1
        losses, derivatives = loss_and_derivative("log", logits * targets, 0)
        is_validation = self.validate & (
            np.arange(1, len(targets) + 1) % _VALIDATION_STRIDE == 0
        )
        output_deltas = np.where(is_validation, 0, derivatives * targets)
        hidden_deltas = ACTIVATIONS[self.model.activation][1](activations)
        hidden_deltas *= output_deltas
        hidden_deltas *= self.model.output[:-1, None]
        loss_stats = [
            is_validation.sum(),
            losses[is_validation].sum(dtype=float),
            losses[~is_validation].sum(dtype=float),
        ]
        return (
            loss_stats,
            hidden_deltas,
            np.append(activations @ output_deltas, output_deltas.sum()),
        )

    def conclude(self, total: np.ndarray, rows: int) -> tuple[float, float, np.ndarray]:
        validation_rows, validation_loss = total[:2]
        train_means = total[2:] / (rows - validation_rows)
        return (
            train_means[0],
            validation_loss / validation_rows if validation_rows else train_means[0],
            train_means[1:],
        )
