"""Histogram-based split finding, shared by trees and boosting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from furlong.learning.passes import BIN_BITS, Block, Statistic

NUM_BINS = 2**BIN_BITS
CRITERIA = ("gini", "entropy")


class BinEdges(Statistic):
    """Candidate split thresholds for each term, computed by averaging its per-block quantiles."""

    def measure(self, block: Block) -> np.ndarray:
        """Return one block's quantiles, weighted by its row count."""
        num_rows = len(block.labels)
        return (
            np.sort(block.terms, axis=1)[
                :, np.arange(1, NUM_BINS) * num_rows // NUM_BINS
            ]
            * num_rows
        )

    def conclude(self, total: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the mean quantiles plus an epsilon, so that rounding error cannot change a frequent value's bin."""
        edges = total / num_rows
        return edges + 1e-9 * (1 + np.abs(edges))


def to_bins(terms: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each value's bin index, which is the number of its term's edges below the value."""
    bins = np.empty(terms.shape, np.uint8)
    for term_bins, term, term_edges in zip(bins, terms, edges, strict=True):
        (term > term_edges[:, None]).view(np.uint8).sum(
            axis=0, dtype=np.uint8, out=term_bins
        )
    return bins


def label_histograms(block: Block, weight_vectors: Sequence[np.ndarray]) -> np.ndarray:
    """Return the summed row weights, indexed by weight vector, term, bin and label.

    Terms are accumulated in pairs into joint histograms, whose marginals are the per-term histograms. This
    halves the accumulation work, which dominates the cost of boosting.
    """
    num_terms = len(block.bins)
    first_half = block.bins[: (num_terms + 1) // 2]
    second_half = block.bins[num_terms // 2 :]
    joint = np.zeros((len(weight_vectors), len(first_half), 2 * NUM_BINS * NUM_BINS))
    joint_indices = np.multiply(first_half, NUM_BINS, dtype=np.uint16)
    joint_indices += second_half
    joint_indices += block.labels.astype(np.uint16) * NUM_BINS**2
    for pair, indices in enumerate(joint_indices):
        indices = indices.astype(np.intp)
        for histograms, weights in zip(joint, weight_vectors, strict=True):
            np.add.at(histograms[pair], indices, weights)
    joint = joint.reshape(len(weight_vectors), -1, 2, NUM_BINS, NUM_BINS)
    ones = np.ones(NUM_BINS)
    return np.concatenate(
        [(joint @ ones)[:, : num_terms // 2], ones @ joint], axis=1
    ).swapaxes(2, 3)


def cell_histograms(
    block: Block, weights: np.ndarray, cell_ids: np.ndarray, num_cells: int
) -> np.ndarray:
    """Return the summed row weights, indexed by grid cell, term, bin and label."""
    histograms = np.zeros((len(block.bins), num_cells * 2 * NUM_BINS))
    offsets = (2 * cell_ids + block.labels) * NUM_BINS
    for histogram, indices in zip(
        histograms,
        block.bins + offsets.astype(np.min_scalar_type(histograms.shape[1])),
        strict=True,
    ):
        np.add.at(histogram, indices.astype(np.intp), weights)
    return histograms.reshape(-1, num_cells, 2, NUM_BINS).transpose(1, 0, 3, 2)


@dataclass(frozen=True)
class Splits:
    """Best split per node. Rows go left if their bin for the candidate term at ``position`` is at most ``bin``.

    ``left`` and ``right`` are the weights of labels 0 and 1 on each side. ``gain`` is the impurity
    decrease per unit of weight, and is negative if the node has no valid split.
    """

    position: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    right: np.ndarray
    gain: np.ndarray


def find_best_splits(
    histograms: np.ndarray, criterion: str, max_features: int | None = None
) -> Splits:
    """Find each node's best split from histograms indexed by node, candidate term, bin and label.

    If ``max_features`` is set, each node considers only its first ``max_features`` non-constant candidates.
    """
    nodes = np.arange(len(histograms))
    left = histograms.cumsum(axis=2)[:, :, :-1]
    right = histograms[:, :, ::-1].cumsum(axis=2)[:, :, -2::-1]
    parent = left[:, :1, :1] + right[:, :1, :1]
    is_valid = (left[..., 0] + left[..., 1] > 0) & (right[..., 0] + right[..., 1] > 0)
    if max_features is not None:
        is_valid &= is_valid.any(axis=2, keepdims=True).cumsum(axis=1) <= max_features
    impurity_decrease = (
        _weighted_impurity(parent, criterion)
        - _weighted_impurity(left, criterion)
        - _weighted_impurity(right, criterion)
    )
    # Round so that equally good splits tie exactly and the first is chosen regardless of block summation order.
    gains = np.where(
        is_valid, np.round(impurity_decrease / _total_weight(parent), 11), -1
    ).reshape(len(nodes), -1)
    position, split_bin = np.divmod(gains.argmax(axis=1), NUM_BINS - 1)
    best_index = nodes, position, split_bin
    return Splits(
        position, split_bin, left[best_index], right[best_index], gains.max(axis=1)
    )


def _total_weight(label_weights: np.ndarray) -> np.ndarray:
    return np.maximum(
        label_weights[..., 0] + label_weights[..., 1], np.finfo(float).tiny
    )


def _weighted_impurity(label_weights: np.ndarray, criterion: str) -> np.ndarray:
    """Return the impurity multiplied by the total weight."""
    if criterion == "gini":
        return (
            2
            * label_weights[..., 0]
            * (label_weights[..., 1] / _total_weight(label_weights))
        )
    proportions = label_weights / _total_weight(label_weights)[..., None]
    return -(label_weights * np.log2(np.where(proportions > 0, proportions, 1))).sum(
        axis=-1
    )
