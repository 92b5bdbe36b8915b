"""Tests that cached training examples are serialised compactly and losslessly."""

import pickle

import numpy as np

from furlong.learning.examples import Examples


def test_pickle_round_trip_is_lossless_and_compacts_integers():
    rng, num_rows = np.random.default_rng(0), 4_000
    numeric = rng.integers(0, 100, (17, num_rows)).astype(float)
    numeric[0], numeric[1] = rng.random(num_rows), rng.integers(0, 10**7, num_rows)
    numeric[2:6, 0] = np.nan, -0.0, 1e300, 2**24 + 1
    tracks = [None, *map(str, range(299))]
    examples = Examples(
        numeric,
        tracks,
        np.arange(num_rows, dtype=np.int32) % 300,
        rng.integers(0, 5, num_rows, np.int8),
    )
    serialised = pickle.dumps(examples)
    restored = pickle.loads(serialised)
    assert restored.tracks == tracks
    for name in "numeric", "track_numbers", "shoeings":
        assert getattr(restored, name).tobytes() == getattr(examples, name).tobytes()
    assert len(serialised) < numeric.nbytes / 2
