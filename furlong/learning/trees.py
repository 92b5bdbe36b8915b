"""Decision trees and random forests, grown level-wise with one pass over the data per level."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from furlong.learning.histograms import NUM_BINS, CRITERIA, Splits, find_best_splits
from furlong.learning.interfaces import GroupInfo
from furlong.learning.passes import Block, FitGenerator, Statistic
from furlong.plans.splits import SEED

LEAF = -1

# Maximum number of (node, term) histograms computed in one pass; wider levels take several passes.
_HISTOGRAMS_PER_PASS = 2**15

# Extra terms sampled per node as fallbacks for candidates that are constant within that node.
_SPARE_TERMS = 7


@dataclass(frozen=True)
class ForestModel:
    """A tree ensemble stored in flat node arrays, where the first ``trees`` nodes are the roots.

    A row whose ``term`` value is at most ``cut`` goes to node ``left``; otherwise it goes to ``left + 1``.
    ``share`` is the fraction of a node's training rows that have label 1.
    """

    trees: int
    term: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    share: np.ndarray

    threshold = 0.5

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Return each runner's probability of placing: the positive rate of its leaf, averaged over the trees."""
        return self.share[self.leaves(terms)].mean(axis=0)

    def leaves(self, terms: np.ndarray) -> np.ndarray:
        """Return the leaf indices as an array of shape (trees, runners)."""
        nodes = np.repeat(np.arange(self.trees), terms.shape[1])
        active = np.flatnonzero(self.term[nodes] != LEAF)
        while len(active):
            current = nodes[active]
            nodes[active] = self.left[current] + (
                terms[self.term[current], active % terms.shape[1]] > self.cut[current]
            )
            active = active[self.term[nodes[active]] != LEAF]
        return nodes.reshape(self.trees, -1)


@dataclass(frozen=True)
class Forest:
    """Random forest estimator with greedy splits; fits a single decision tree by default.

    ``max_features`` is the number of terms sampled for each split: a count, a fraction, ``sqrt``,
    ``log2``, or None for all. With ``bootstrap``, each tree weights the rows by its own bootstrap sample.
    """

    trees: int = 1
    criterion: str = "gini"
    max_depth: int | None = 5
    max_features: int | float | str | None = None
    min_samples_split: int = 2
    bootstrap: bool = False
    seed: int = SEED

    needs_bins = True

    def __post_init__(self) -> None:
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"the criterion must be one of {CRITERIA}, not {self.criterion!r}"
            )
        self._terms_per_split(1)

    def fit(self, group: GroupInfo) -> FitGenerator:
        """Fit the group's model."""
        num_terms = group.design.width
        rng = np.random.default_rng(self.seed)
        terms_per_split = self._terms_per_split(num_terms)
        num_candidates = min(terms_per_split + _SPARE_TERMS, num_terms)
        nodes = [[LEAF, 0, 0, group.positives / group.rows] for _ in range(self.trees)]
        node_queue = [(root, 0) for root in range(self.trees)] if num_terms else []
        while node_queue:
            batch_size = max(_HISTOGRAMS_PER_PASS // num_candidates, 1)
            batch, node_queue = node_queue[:batch_size], node_queue[batch_size:]
            candidates = np.tile(np.arange(num_terms), (len(batch), 1))
            if terms_per_split < num_terms:
                candidates = rng.permuted(candidates, axis=1)[:, :num_candidates]
            node_ids = np.array([node for node, _ in batch])
            splits = yield _NodeSplits(
                self, self._model(nodes), node_ids, candidates, terms_per_split
            )
            for index, (node, depth) in enumerate(batch):
                if splits.gain[index] > 0:
                    nodes[node][:3] = (
                        candidates[index, splits.position[index]],
                        splits.bin[index],
                        len(nodes),
                    )
                    for class_counts in splits.left[index], splits.right[index]:
                        if self._may_split(class_counts, depth + 1):
                            node_queue.append((len(nodes), depth + 1))
                        nodes.append([LEAF, 0, 0, class_counts[1] / class_counts.sum()])
        for node in nodes:
            node[1] = 0.0 if node[0] == LEAF else group.bin_edges[node[0], node[1]]
        return self._model(nodes)

    def _model(self, nodes: list[list]) -> ForestModel:
        return ForestModel(self.trees, *map(np.array, zip(*nodes, strict=True)))

    def _may_split(self, class_counts: np.ndarray, depth: int) -> bool:
        at_max_depth = self.max_depth is not None and depth >= self.max_depth
        return (
            not at_max_depth
            and class_counts.all()
            and class_counts.sum() >= self.min_samples_split
        )

    def _terms_per_split(self, num_terms: int) -> int:
        counts_by_strategy = {
            None: num_terms,
            "sqrt": math.isqrt(num_terms),
            "log2": num_terms.bit_length() - 1,
        }
        if isinstance(self.max_features, int | float):
            count = (
                self.max_features
                if isinstance(self.max_features, int)
                else int(self.max_features * num_terms)
            )
        elif self.max_features in counts_by_strategy:
            count = counts_by_strategy[self.max_features]
        else:
            raise ValueError(f"cannot look at {self.max_features!r} terms per split")
        return max(min(count, num_terms), 1)


@dataclass(frozen=True, eq=False)
class _NodeSplits(Statistic):
    """The best split for each of a batch of leaves in a partial forest, whose thresholds are still bin indices."""

    forest: Forest
    grown: ForestModel
    nodes: np.ndarray
    candidates: np.ndarray
    considered: int

    needs_bins = True

    def measure(self, block: Block) -> np.ndarray:
        node_to_slot = np.full(len(self.grown.term), -1)
        node_to_slot[self.nodes] = np.arange(len(self.nodes))
        slots = node_to_slot[self.grown.leaves(block.bins)]
        tree_idx, row_idx = np.nonzero(slots >= 0)
        slot_idx, weights = slots[tree_idx, row_idx], None
        if self.forest.bootstrap:
            # Poisson weights approximate sampling with replacement. Seeding from the block's content keeps
            # them deterministic across passes and task retries.
            rng = np.random.default_rng(
                [self.forest.seed, int(block.line_ids[0]) % 2**64]
            )
            weights = rng.poisson(1, slots.shape)[tree_idx, row_idx]
        offsets = (2 * slot_idx + block.labels[row_idx]) * NUM_BINS
        size = len(self.nodes) * 2 * NUM_BINS
        histograms = [
            np.bincount(offsets + bins, weights, size)
            for bins in self._candidate_bins(block.bins, slot_idx, row_idx)
        ]
        return np.reshape(histograms, (-1, len(self.nodes), 2, NUM_BINS)).transpose(
            1, 0, 3, 2
        )

    def _candidate_bins(
        self, bins: np.ndarray, slot_idx: np.ndarray, row_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the rows' bins for each candidate term, skipping the candidate lookup when all terms are used."""
        if self.considered < len(bins):
            return (
                bins.take(offsets.take(slot_idx) + row_idx)
                for offsets in self.candidates.T * bins.shape[1]
            )
        return (
            iter(bins)
            if np.array_equal(row_idx, np.arange(bins.shape[1]))
            else (term_bins.take(row_idx) for term_bins in bins)
        )

    def conclude(self, total: np.ndarray, num_rows: int) -> Splits:
        return find_best_splits(total, self.forest.criterion, self.considered)
