"""Pairwise distance metrics between two batches of design vectors, for the k-nearest neighbours classifier."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from furlong.functions.distances import boolean_distance_fractions

# Maps each accepted metric name to the distance computed for it. Metrics that are identical or rank candidates
# identically share an implementation. Haversine is only defined for two coordinates, so it maps to None.
METRICS = {
    "euclidean": "euclidean",
    "l2": "euclidean",
    "l1": "manhattan",
    "manhattan": "manhattan",
    "cityblock": "manhattan",
    "braycurtis": "braycurtis",
    "canberra": "canberra",
    "chebyshev": "chebyshev",
    "correlation": "correlation",
    "cosine": "cosine",
    "dice": "jaccard",
    "hamming": "hamming",
    "jaccard": "jaccard",
    "kulsinski": "kulsinski",
    "mahalanobis": "mahalanobis",
    "matching": "matching",
    "minkowski": "euclidean",
    "rogerstanimoto": "matching",
    "russellrao": "russellrao",
    "seuclidean": "seuclidean",
    "sokalmichener": "matching",
    "sokalsneath": "jaccard",
    "sqeuclidean": "euclidean",
    "yule": "yule",
    "wminkowski": "euclidean",
    "nan_euclidean": "euclidean",
    "haversine": None,
}
WHITENED_METRICS = ("seuclidean", "mahalanobis")
EMBEDDED_METRICS = ("euclidean", "cosine", "correlation", *WHITENED_METRICS)
BOOLEAN_METRICS = ("jaccard", "kulsinski", "matching", "russellrao", "yule")
COORDINATE_METRICS = ("manhattan", "chebyshev", "hamming", "canberra", "braycurtis")

_CANDIDATES_PER_CHUNK = 256
_TINY = np.float32(1e-30)


def embed(
    metric: str,
    vectors: np.ndarray,
    inverse_std: np.ndarray | None = None,
    whitening_matrix: np.ndarray | None = None,
) -> np.ndarray:
    """Transform vectors so that Euclidean distance ranks them like ``metric``, one of the `EMBEDDED_METRICS`.

    ``seuclidean`` requires the terms' ``inverse_std``, and ``mahalanobis`` requires ``whitening_matrix``.
    """
    if metric == "seuclidean":
        return vectors * inverse_std
    if metric == "mahalanobis":
        return vectors @ whitening_matrix
    if metric == "correlation":
        vectors = vectors - vectors.sum(axis=1, keepdims=True) / max(
            vectors.shape[1], 1
        )
    if metric in ("cosine", "correlation"):
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), _TINY
        )
    return vectors


@dataclass
class PairwiseDistances:
    """Boolean and coordinate-wise distance matrices from query ``points`` (rows) to candidate ``hosts`` (columns).

    Coordinate-wise distances are expensive, so only those listed in ``wanted`` are available.
    """

    points: np.ndarray
    hosts: np.ndarray
    wanted: Collection[str] = COORDINATE_METRICS

    def __getitem__(self, metric: str) -> np.ndarray:
        if metric in COORDINATE_METRICS:
            return self._by_coordinate[metric]
        numerator, denominator = self._yes_no_fractions[metric]
        return numerator / np.maximum(denominator, _TINY)

    @cached_property
    def _yes_no_fractions(self) -> dict[str, tuple]:
        queries, candidates = (
            (vectors != 0).astype(np.float32) for vectors in (self.points, self.hosts)
        )
        return boolean_distance_fractions(
            queries @ candidates.T,
            queries.sum(axis=1)[:, None],
            candidates.sum(axis=1),
            candidates.shape[1],
        )

    @cached_property
    def _by_coordinate(self) -> dict[str, np.ndarray]:
        """Compute the requested coordinate-wise distances from shared differences, in chunks that fit the CPU cache."""
        queries = self.points.astype(np.float32)
        shape = (len(self.points), len(self.hosts))
        matrices = {
            metric: np.zeros(shape, np.float32)
            for metric in COORDINATE_METRICS
            if metric in self.wanted
        }
        for start in range(0, len(self.hosts), _CANDIDATES_PER_CHUNK):
            chunk = slice(start, start + _CANDIDATES_PER_CHUNK)
            distances = _CoordinateDistances(self.hosts[chunk])
            for row, query in enumerate(queries):
                distances.measure_from(query)
                for metric, matrix in matrices.items():
                    matrix[row, chunk] = getattr(distances, metric)()
        return matrices


class _CoordinateDistances:
    """Computes the `COORDINATE_METRICS` from one query at a time to a chunk of candidates, reusing its buffers."""

    def __init__(self, candidates: np.ndarray):
        self._hosts = np.ascontiguousarray(candidates, np.float32)
        self._host_sizes = np.abs(self._hosts) + _TINY
        self._gaps, self._work = np.empty((2, *candidates.shape), np.float32)
        self._point, self._ones = np.ones((2, candidates.shape[1]), np.float32)

    def measure_from(self, query: np.ndarray) -> None:
        self._point = query
        np.abs(np.subtract(self._hosts, query, out=self._gaps), out=self._gaps)

    def manhattan(self) -> np.ndarray:
        return self._gaps @ self._ones

    def chebyshev(self) -> np.ndarray:
        return self._gaps.max(axis=1, initial=0)

    def hamming(self) -> np.ndarray:
        return np.rint(
            np.minimum(self._gaps, _TINY, out=self._work) @ self._ones / _TINY
        ) / max(len(self._ones), 1)

    def canberra(self) -> np.ndarray:
        denominators = np.add(self._host_sizes, np.abs(self._point), out=self._work)
        return np.divide(self._gaps, denominators, out=denominators) @ self._ones

    def braycurtis(self) -> np.ndarray:
        sums = np.add(self._hosts, self._point, out=self._work)
        return self.manhattan() / (np.abs(sums, out=sums) @ self._ones + _TINY)
