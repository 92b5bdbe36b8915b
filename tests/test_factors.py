"""Tests that factors, which are recomputed on every gradient descent pass, are exact and allocate few temporary arrays."""

import tracemalloc

import numpy as np

from furlong.learning.design import (
    CONSTANT_FACTOR,
    NUM_FACTORS,
    FIRST_SHOEING_FACTOR,
    TRACK_FACTOR,
    Design,
    Scaling,
)
from furlong.learning.examples import Examples

NUM_ROWS = 20_000


def test_float32_terms_are_exact_without_materialising_float64_factors():
    rng = np.random.default_rng(0)
    numeric = np.where(
        rng.random((TRACK_FACTOR, NUM_ROWS)) < 0.1,
        np.nan,
        rng.normal(0, 1e3, (TRACK_FACTOR, NUM_ROWS)),
    )
    tracks = rng.integers(0, 2, NUM_ROWS)
    shoeings = rng.integers(0, 3, NUM_ROWS, np.int8)
    fill, centre, scale = rng.uniform(1, 9, (3, TRACK_FACTOR))
    left_indices = np.array([0, 0, 1, TRACK_FACTOR])
    right_indices = np.array(
        [CONSTANT_FACTOR, 1, TRACK_FACTOR, FIRST_SHOEING_FACTOR + 2]
    )
    design = Design(
        Scaling(fill, centre, scale),
        left_indices,
        right_indices,
        [None, None, "VIN", None],
    )

    tracemalloc.start()
    terms = design.terms(Examples(numeric, [None, "VIN"], tracks, shoeings), np.float32)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    factor_0, factor_1, *_ = (
        (np.where(np.isnan(numeric.T), fill, numeric.T) - centre) / scale
    ).T.astype(np.float32)
    np.testing.assert_array_equal(
        terms,
        [
            factor_0,
            factor_0 * factor_1,
            factor_1 * (tracks == 1),
            (tracks == 0) & (shoeings == 2),
        ],
    )
    assert peak_bytes < 1.5 * 8 * NUM_FACTORS * NUM_ROWS
