"""Feature preprocessing: imputation, scaling, one-hot encoding, interaction terms and a variance threshold.

A *factor* is a scaled numeric feature, a track or shoeing indicator, or the constant 1, and a *term* is
the product of two factors. A runner's design vector consists of the selected terms. The several hundred
terms are computed from the 19 features inside each task, so they are never stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa

from furlong.functions.codes import SHOEINGS
from furlong.learning.examples import Examples
from furlong.schemas import NUMERIC_FEATURES

MIN_VARIANCE = 0.05
_SCALING_BITS = 38

# Factor index order: numeric features, track, shoeings. The product of two different track indicators
# is always 0, so a term involves at most one track and all tracks can share a single factor index.
TRACK_FACTOR = len(NUMERIC_FEATURES)
FIRST_SHOEING_FACTOR = TRACK_FACTOR + 1
NUM_FACTORS = FIRST_SHOEING_FACTOR + len(SHOEINGS)
CONSTANT_FACTOR = -1

TERM_SUMS_SCHEMA = "first int, second int, track string, total double, squares double"


@dataclass(frozen=True)
class Scaling:
    """One group's imputation value, centre and scale for each numeric feature."""

    fill: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    @classmethod
    def settled(
        cls, fill: np.ndarray, centre: np.ndarray, scale: np.ndarray
    ) -> Scaling:
        """Round off the low-order bits, which depend on summation order and which the optimiser would amplify."""
        resolution = np.ldexp(1.0, np.frexp(scale)[1] - _SCALING_BITS)
        return cls(
            *[
                np.rint(statistic / resolution) * resolution
                for statistic in (fill, centre, scale)
            ]
        )

    def factors(self, examples: Examples, dtype: type = np.float64) -> np.ndarray:
        """Return a matrix with one row per factor and the constant as the last row. The track row is all ones."""
        factors = np.ones((NUM_FACTORS + 1, len(examples)), dtype)
        centred = examples.numeric - self.centre[:, None]
        np.copyto(
            centred,
            (self.fill - self.centre)[:, None],
            where=np.isnan(examples.numeric),
        )
        np.divide(centred, self.scale[:, None], out=factors[:TRACK_FACTOR])
        factors[FIRST_SHOEING_FACTOR:NUM_FACTORS] = (
            examples.shoeings == np.arange(len(SHOEINGS), dtype=np.int8)[:, None]
        )
        return factors


@dataclass(frozen=True)
class Design:
    """Fitted preprocessor. Term ``t`` is factor ``first[t]`` times factor ``second[t]``, for track ``tracks[t]``."""

    scaling: Scaling
    first: np.ndarray
    second: np.ndarray
    tracks: list[str | None]

    @property
    def width(self) -> int:
        """The number of terms."""
        return len(self.first)

    def free_of(self, factors: Sequence[int]) -> np.ndarray:
        """Return a boolean mask of the terms that involve none of the given factors."""
        return ~np.isin([self.first, self.second], factors).any(axis=0)

    def without(self, factors: Sequence[int]) -> Design:
        """Return a design that excludes all terms involving any of the given factors."""
        mask = self.free_of(factors)
        return Design(
            self.scaling,
            self.first[mask],
            self.second[mask],
            list(compress(self.tracks, mask)),
        )

    def terms(self, examples: Examples, dtype: type = np.float64) -> np.ndarray:
        """Return the design matrix, with one row per term and one column per runner."""
        factors = self.scaling.factors(examples, dtype)
        track_to_index = {track: index for index, track in enumerate(examples.tracks)}
        track_indicators = {
            track: (examples.track_numbers == track_to_index.get(track, -1)).astype(
                dtype
            )
            for track in set(self.tracks)
        }
        terms = np.empty((self.width, len(examples)), dtype)
        factors_by_track = {
            track: [*factors[:TRACK_FACTOR], indicator, *factors[FIRST_SHOEING_FACTOR:]]
            for track, indicator in track_indicators.items()
        }
        for term, first, second, track in zip(
            terms, self.first.tolist(), self.second.tolist(), self.tracks, strict=True
        ):
            np.multiply(
                factors_by_track[track][first], factors_by_track[track][second], term
            )
        return terms


@dataclass(frozen=True)
class RescaledDesign(Design):
    """Design that additionally centres and scales each term."""

    term_centre: np.ndarray
    term_scale: np.ndarray

    def terms(self, examples: Examples, dtype: type = np.float64) -> np.ndarray:
        """Return the rescaled design matrix, with one row per term and one column per runner."""
        rescaled = (
            super().terms(examples) - self.term_centre[:, None]
        ) / self.term_scale[:, None]
        return rescaled.astype(dtype, copy=False)


def compute_term_sums(examples: Examples, scaling: Scaling) -> pa.RecordBatch:
    """Return the sum and sum of squares of each term in a batch, omitting terms that are all zero."""
    factors = scaling.factors(examples)
    non_track = np.array(
        [
            CONSTANT_FACTOR,
            *range(TRACK_FACTOR),
            *range(FIRST_SHOEING_FACTOR, NUM_FACTORS),
        ]
    )
    row, column = np.triu_indices(len(non_track))
    with_track = np.append(non_track, TRACK_FACTOR)

    def sum_products(matrix: np.ndarray) -> np.ndarray:
        per_track = [
            np.bincount(examples.track_numbers, factor) for factor in matrix[with_track]
        ]
        return np.concatenate(
            [(matrix[non_track] @ matrix[non_track].T)[row, column], *per_track]
        )

    left = np.r_[non_track[row], np.repeat(with_track, len(examples.tracks))]
    right = np.r_[non_track[column], np.full(len(left) - len(row), TRACK_FACTOR)]
    is_linear = left == CONSTANT_FACTOR
    squares = sum_products(factors**2)
    batch = pa.record_batch(
        {
            "first": pa.array(
                np.where(is_linear, right, np.minimum(left, right)), pa.int32()
            ),
            "second": pa.array(
                np.where(is_linear, CONSTANT_FACTOR, np.maximum(left, right)),
                pa.int32(),
            ),
            "track": pa.array(
                [None] * len(row) + examples.tracks * len(with_track), pa.string()
            ),
            "total": sum_products(factors),
            "squares": squares,
        }
    )
    return batch.filter((squares > 0) & (right != CONSTANT_FACTOR))
