"""Test the per-node label histograms used in forest training against brute-force counts."""

import numpy as np
import pytest

from furlong.learning.histograms import NUM_BINS
from furlong.learning.passes import Block
from furlong.learning.trees import LEAF, Forest, ForestModel, _NodeSplits


@pytest.mark.parametrize("nodes", [[2], [1, 2]])
@pytest.mark.parametrize("considered", [3, 20])
def test_histograms_are_exact_and_avoid_extra_2d_indexing(nodes, considered):
    rng = np.random.default_rng(0)
    tuple_index_flags = []

    class IndexTrackingArray(np.ndarray):
        def __getitem__(self, index):
            tuple_index_flags.append(isinstance(index, tuple))
            return np.asarray(self)[index]

    bins = rng.integers(0, NUM_BINS, (20, 500), np.uint8)
    labels = rng.integers(0, 2, 500, np.uint8)
    partial_model = ForestModel(
        1,
        np.array([4, LEAF, LEAF]),
        np.array([15, 0, 0]),
        np.array([1, 0, 0]),
        np.zeros(3),
    )
    candidate_terms = np.array(
        [np.arange(20) if considered == 20 else rng.permutation(20)[:10] for _ in nodes]
    )
    statistic = _NodeSplits(
        Forest(), partial_model, np.array(nodes), candidate_terms, considered
    )
    actual = statistic.measure(
        Block(np.arange(500), labels, None, bins.view(IndexTrackingArray))
    )

    expected = np.zeros((*candidate_terms.shape, NUM_BINS, 2), int)
    for (node_idx, candidate_idx), term in np.ndenumerate(candidate_terms):
        node_mask = 1 + (bins[4] > 15) == nodes[node_idx]
        np.add.at(
            expected[node_idx, candidate_idx],
            (bins[term, node_mask], labels[node_mask]),
            1,
        )
    np.testing.assert_array_equal(actual, expected)
    assert sum(tuple_index_flags) == 1
