"""Binary SAMME boosting of decision stumps (Zhu, Zou, Rosset and Hastie, 2009).

A row's weight is determined by the stumps that misclassified it, so each pass recomputes it. No weight column is
stored, so no state is lost when an executor fails.

Boosting tends to reuse the same few cuts, so each pass builds separate histograms for each cell of the grid formed
by the most recent cuts. A stump on one of those cuts scales all weights with the same cell and label by one factor,
so the next histograms can be derived without rescanning. Every stump is still optimal over all rows, terms and bins.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np

from furlong.learning.histograms import (
    find_best_splits,
    cell_histograms,
    label_histograms,
)
from furlong.learning.interfaces import GroupInfo
from furlong.learning.passes import Block, FitGenerator, Statistic

# Rescan the rows once a log weight has changed by more than this, so that no weight overflows or stays rounded to 0.
_MAX_LOG_FACTOR = 30


@dataclass(frozen=True)
class BoostedModel:
    """Ensemble of stumps, each weighted by ``vote``, that predict ``below`` if ``term`` <= ``cut``, else ``above``."""

    term: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    vote: np.ndarray

    threshold = 0.5

    @classmethod
    def of(cls, stumps: Sequence[tuple], cut_dtype: type = float) -> BoostedModel:
        """Build a model from ``(term, cut, below, above, vote)`` tuples."""
        dtypes = int, cut_dtype, int, int, float
        return cls(
            *[
                np.array([stump[index] for stump in stumps], dtype)
                for index, dtype in enumerate(dtypes)
            ]
        )

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of votes for the positive class (placed), or 0 if there are no stumps."""
        return self.place_votes(terms) / (self.vote.sum() or 1)

    def place_votes(self, terms: np.ndarray) -> np.ndarray:
        """Return the weighted votes for the positive class for each runner (one per column of ``terms``)."""
        above_cut = terms[self.term] > self.cut[:, None]
        return (
            self.vote @ self.below + (self.vote * (self.above - self.below)) @ above_cut
        )

    def first(self, num_stumps: int) -> BoostedModel:
        """Return the model truncated to its first ``num_stumps`` stumps, as if boosting had stopped there."""
        return BoostedModel(*[field[:num_stumps] for field in astuple(self)])


@dataclass(frozen=True)
class Boosting:
    """AdaBoost estimator with up to ``stumps`` Gini stumps and learning rate ``rate``."""

    stumps: int = 50
    rate: float = 1.0

    needs_bins = True

    def __post_init__(self) -> None:
        if self.stumps < 1 or self.rate <= 0:
            raise ValueError("boosting needs at least one stump and a positive rate")

    def fit(self, group: GroupInfo) -> FitGenerator:
        """Fit the group's model, stopping early if a stump has zero error or is no better than chance."""
        stumps, log_total, done = [], np.log(group.rows), not group.design.width
        while not done and len(stumps) < self.stumps:
            stumps, log_total, done = yield _NextStumpsStatistic(
                self, stumps, log_total, _CutGrid.of(stumps, group.max_boxes)
            )
        return BoostedModel.of(
            [(term, group.bin_edges[term, cut], *rest) for term, cut, *rest in stumps]
        )


@dataclass(frozen=True)
class _CutGrid:
    """Grid that partitions the rows into cells by the sorted ``cuts`` of each term."""

    cuts: Mapping[int, Sequence[int]]

    @classmethod
    def of(cls, stumps: Sequence[tuple], max_cells: int) -> _CutGrid:
        """Build a grid of at most ``max_cells`` cells from the stumps' cuts, most recent first."""
        grid = cls({})
        for term, cut, below, above, _ in reversed(stumps):
            refined = cls({**grid.cuts, term: sorted({*grid.cuts.get(term, ()), cut})})
            if below != above and len(refined) <= max_cells:
                grid = refined
        return grid

    def __len__(self) -> int:
        return math.prod(self._shape)

    def place(self, bins: np.ndarray) -> np.ndarray:
        """Return the cell index of each runner."""
        return np.ravel_multi_index(
            [np.searchsorted(cuts, bins[term]) for term, cuts in self.cuts.items()],
            self._shape,
        )

    def predictions(
        self, term: int, cut: int, below: int, above: int
    ) -> np.ndarray | None:
        """Return a stump's predicted label for each cell, or None if the stump would split a cell."""
        if below == above:
            return np.full(len(self), below)
        if cut not in self.cuts.get(term, ()):
            return None
        intervals = np.indices(self._shape)[list(self.cuts).index(term)].ravel()
        return np.where(intervals > self.cuts[term].index(cut), above, below)

    @property
    def _shape(self) -> list[int]:
        return [len(cuts) + 1 for cuts in self.cuts.values()]


@dataclass(frozen=True, eq=False)
class _NextStumpsStatistic(Statistic):
    """Fits the next stumps using the row weights implied by the ``earlier`` ones, normalised to sum to about 1.

    The result is a tuple of all stumps so far, the log of the total weight after them, and whether to stop early.
    """

    boosting: Boosting
    earlier: Sequence[tuple]
    log_total: float
    boxes: _CutGrid

    needs_bins = True

    @classmethod
    def measure_together(
        cls, statistics: Sequence[_NextStumpsStatistic], block: Block
    ) -> Iterable[np.ndarray]:
        if any(statistic.boxes.cuts for statistic in statistics):
            return super().measure_together(statistics, block)
        return label_histograms(
            block, [statistic._row_weights(block) for statistic in statistics]
        )[:, None]

    def measure(self, block: Block) -> np.ndarray:
        cell_ids = (
            self.boxes.place(block.bins)
            if self.boxes.cuts
            else np.zeros(len(block.labels), int)
        )
        return cell_histograms(
            block, self._row_weights(block), cell_ids, len(self.boxes)
        )

    def conclude(
        self, total: np.ndarray, num_rows: int
    ) -> tuple[list[tuple], float, bool]:
        stumps = list(self.earlier)
        log_total = self.log_total
        log_factors = np.zeros((len(self.boxes), 2))
        while (
            len(stumps) < self.boosting.stumps
            and np.abs(log_factors).max() <= _MAX_LOG_FACTOR
        ):
            split = find_best_splits(
                np.einsum("xtbl,xl->tbl", total, np.exp(log_factors))[None], "gini"
            )
            left, right = split.left[0], split.right[0]
            if split.gain[0] < 0:
                left = right = (left + right) / 2
            error = (left.min() + right.min()) / (left.sum() + right.sum())
            if error >= 0.5 - 1e-12:
                return stumps, log_total, True
            vote = (
                self.boosting.rate * (np.log1p(-error) - np.log(error))
                if error > 0
                else 1.0
            )
            stump = split.position[0], split.bin[0], left.argmax(), right.argmax()
            stumps.append((*stump, vote))
            if error == 0:
                return stumps, log_total, True
            log_normaliser = np.logaddexp(np.log1p(-error), np.log(error) + vote)
            log_total += log_normaliser
            if (predictions := self.boxes.predictions(*stump)) is None:
                break
            log_factors += vote * (predictions[:, None] != [0, 1]) - log_normaliser
        return stumps, log_total, False

    @cached_property
    def _model(self) -> BoostedModel:
        return BoostedModel.of(self.earlier, np.uint8)

    def _row_weights(self, block: Block) -> np.ndarray:
        positive_votes = self._model.place_votes(block.bins)
        incorrect_votes = np.where(
            block.labels == 1, self._model.vote.sum() - positive_votes, positive_votes
        )
        return np.exp(np.minimum(incorrect_votes - self.log_total, 0))
