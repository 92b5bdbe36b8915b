"""Test that cached histogram bin indices are bit-packed, three values per two bytes."""

import numpy as np
import pytest

from furlong.learning.design import Design
from furlong.learning.histograms import NUM_BINS
from furlong.learning.passes import Block, pack, unpack_blocks


@pytest.mark.parametrize("terms", [0, 1, 2, 300])
def test_packed_bins_round_trip_and_use_two_thirds_of_a_byte_each(terms):
    bins = np.random.default_rng(0).integers(0, NUM_BINS, (terms, 100), np.uint8)
    packed = pack([0], Block(np.arange(100), np.zeros(100, np.uint8), None, bins))
    design = Design(None, np.zeros(terms, int), np.zeros(terms, int), [None] * terms)
    ((_, block),) = unpack_blocks([packed], {0: design})
    np.testing.assert_array_equal(block.bins, bins, strict=True)
    assert len(packed["bins"][0].as_py()) < bins.size * 2 / 3 + 2
