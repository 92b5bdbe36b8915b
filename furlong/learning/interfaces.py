"""Estimator and model protocols, and the group metadata passed to estimators."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np

from furlong.learning.design import Design, Scaling
from furlong.learning.passes import FitGenerator

# The values of a group's key columns, starting with the speciality.
GroupKey = tuple


@dataclass
class GroupInfo:
    """Metadata for the group of rows that one set of models is fitted on."""

    key: GroupKey
    rows: int
    positives: int
    scaling: Scaling
    design: Design | None = None
    bin_edges: np.ndarray | None = None
    max_boxes: int = 1

    @property
    def has_both_labels(self) -> bool:
        """Whether the group contains both placed and unplaced runners."""
        return 0 < self.positives < self.rows


class Estimator(Protocol):
    """A configured classifier family. If ``needs_bins`` is set, it is given bin edges and binned blocks."""

    needs_bins: bool

    def fit(self, group: GroupInfo) -> FitGenerator:
        """Yield each required statistic in turn and return the group's fitted model."""


class Model(Protocol):
    """A fitted classifier; a score above ``threshold`` predicts the positive class (placed)."""

    threshold: float

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Return a score for each runner (one per column of ``terms``)."""
