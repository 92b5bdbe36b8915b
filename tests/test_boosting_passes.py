"""Tests that boosting fits multiple stumps per data pass and matches standard SAMME."""

from types import SimpleNamespace

import numpy as np
import pytest

from furlong.learning.boosting import Boosting
from furlong.learning.histograms import NUM_BINS, find_best_splits
from furlong.learning.passes import Block

ROWS, TERMS, STUMPS = 6_000, 7, 40


def reference_boosting(bins, labels, learning_rate):
    weights = np.full(ROWS, 1 / ROWS)
    for _ in range(STUMPS):
        histograms = [
            np.bincount(2 * term_bins + labels, weights, 2 * NUM_BINS).reshape(
                NUM_BINS, 2
            )
            for term_bins in bins
        ]
        split = find_best_splits(np.array([histograms]), "gini")
        term = split.position[0]
        threshold = split.bin[0]
        left_class = split.left.argmax()
        right_class = split.right.argmax()
        misclassified = (
            np.where(bins[term] > threshold, right_class, left_class) != labels
        )
        stump_weight = learning_rate * np.log(
            weights[~misclassified].sum() / weights[misclassified].sum()
        )
        yield term, threshold, left_class, right_class, stump_weight
        weights *= np.exp(stump_weight * misclassified)
        weights /= weights.sum()


def run_fit_locally(fit_generator, blocks):
    result, num_passes = None, 0
    while True:
        try:
            statistic = fit_generator.send(result)
        except StopIteration as stop:
            return stop.value, num_passes
        total = sum(
            partial
            for block in blocks
            for partial in statistic.measure_together([statistic], block)
        )
        result = statistic.conclude(total, ROWS)
        num_passes = num_passes + 1


@pytest.mark.parametrize(
    ("rate", "max_boxes", "needed_passes"),
    [(0.5, 1, 28), (0.5, 16, 18), (1.0, 1, 32), (1.0, 16, 27)],
)
def test_matches_reference_stumps_in_fewer_passes(rate, max_boxes, needed_passes):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, NUM_BINS, (TERMS, ROWS), np.uint8)
    labels = (rng.random(ROWS) < 0.03 + 0.3 * (bins[2] > 24) + 0.005 * bins[5]).astype(
        np.uint8
    )
    blocks = [
        Block(indices, labels[indices], None, bins[:, indices])
        for indices in np.split(np.arange(ROWS), 3)
    ]
    edges = np.tile(np.arange(NUM_BINS - 1), (TERMS, 1))
    group = SimpleNamespace(
        rows=ROWS,
        design=SimpleNamespace(width=TERMS),
        bin_edges=edges,
        max_boxes=max_boxes,
    )

    model, num_passes = run_fit_locally(Boosting(STUMPS, rate).fit(group), blocks)
    stumps = np.column_stack(
        [model.term, model.cut, model.below, model.above, model.vote]
    )
    np.testing.assert_allclose(
        stumps, list(reference_boosting(bins, labels, rate)), rtol=1e-9
    )
    assert num_passes == needed_passes < STUMPS
