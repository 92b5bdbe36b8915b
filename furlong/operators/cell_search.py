"""Executor-side part of the nearest-neighbour join: searches one cell or region for a bounded batch of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from furlong.operators.arrow import first_value, to_list_array, split_by_keys, values
from furlong.operators.cells import Vectoriser

# Distances that are equal to this many decimals are tied. Ties are broken by the smaller id.
DECIMALS = 9
TIE_WIDTH = 2 * 10.0**-DECIMALS

FOUND_COLUMN = "found array<struct<metric int, neighbour_id long, distance double, neighbour_label int>>"

# Exactly matches the NumPy rounding used in the tasks.
ROUNDED_DISTANCE = f"rint(distance * 1e{DECIMALS}) / 1e{DECIMALS}"

_QUERIES_PER_MATRIX = 512

# High-dimensional vectors are first compared along this many axes, which prunes nearly all pairs beyond a known bound.
_SKETCH_AXES = 64

# Computing one pair's distance individually costs as much as this many entries of a matrix product.
_PAIR_COST = 100

# Given a space, query vectors and candidate vectors, yields one distance matrix per extra metric.
ExtraMetricsFn = Callable[[int, np.ndarray, np.ndarray], Iterable[np.ndarray]]

# Given a metric, returns each query's upper bound on the distance of any additional neighbour.
_BoundsFn = Callable[[int], np.ndarray]


class _CandidatePairs(NamedTuple):
    """Pairs of query and cell member indices, with the distance, metric and rank of each pair."""

    query: np.ndarray
    member: np.ndarray
    distance: np.ndarray
    metric: np.ndarray
    rank: np.ndarray

    def take(self, selection: np.ndarray) -> _CandidatePairs:
        return _CandidatePairs(*[field[selection] for field in self])


class _PcaSketch:
    """Low-dimensional sketches of `_to_centred_float32` vectors: their principal components and residual norm.

    For any choice of axes, the sketch distance is a lower bound on the true distance, so no neighbour is missed.
    """

    def __init__(self, query_sample: np.ndarray, hosts: np.ndarray):
        sample = np.vstack([query_sample, _subsample(hosts)])
        directions = np.nan_to_num(
            sample[:, :-1] / np.sqrt(sample[:, -1:] + np.finfo(np.float32).tiny)
        )
        axes = directions[:: len(directions) // _SKETCH_AXES][:_SKETCH_AXES].T
        for _ in range(2):
            axes = np.linalg.qr(directions.T @ (directions @ axes))[0]
        self._axes = axes
        self.hosts = self.of(hosts)

    def of(self, centred: np.ndarray) -> np.ndarray:
        """Sketch the vectors, inflating the residual by the worst-case rounding error of a product of two sketches."""
        projected = centred[:, :-1] @ self._axes
        sq_norms = centred[:, -1]
        tolerance = (_SKETCH_AXES**0.5 + 3) * _rounding_error(len(self._axes))
        sq_residuals = np.maximum(
            np.float32(1 + tolerance) * sq_norms
            - np.einsum("ij,ij->i", projected, projected),
            0,
        )
        return np.column_stack([projected, np.sqrt(sq_residuals), sq_norms])


@dataclass(frozen=True)
class CellSearch:
    """Finds the ``k`` nearest members of a cell for each query. ``skip_self`` excludes the query's own id."""

    vectors: Vectoriser
    k: int
    skip_self: bool
    further_metrics: ExtraMetricsFn | None

    def at_home(self, queries: pa.Table, members: pa.Table) -> pa.Table:
        """Search the queries' own cell, adding the neighbours ``found`` and the k-th distance per metric as ``bounds``."""
        members = members.sort_by("id")
        pairs = _concat_pairs([])
        if len(queries) and len(members):
            points = self.vectors.of(first_value(members, "space"), queries)
            pairs = _concat_pairs(
                self._hits(
                    points,
                    values(queries, "id"),
                    np.arange(len(queries)),
                    members,
                    None,
                )
            )
            pairs = pairs.take(np.argsort(pairs.query, kind="stable"))
        bounds = np.full((len(queries), pairs.metric.max(initial=0) + 1), np.inf)
        is_kth = pairs.rank == self.k - 1
        bounds[pairs.query[is_kth], pairs.metric[is_kth]] = pairs.distance[is_kth]
        lengths = np.full(len(queries), bounds.shape[1])
        return self._with_found(queries, members, pairs).append_column(
            "bounds", to_list_array(bounds.ravel(), lengths)
        )

    def away(self, queries: pa.Table, members: pa.Table) -> pa.Table:
        """Probe each query's ``cells`` in one region and return the queries that ``found`` neighbours within bounds."""
        members, partial_results = members.sort_by("id"), [_concat_pairs([])]
        if len(queries) and len(members):
            points = self.vectors.of(first_value(members, "space"), queries)
            ids = values(queries, "id")
            bounds = cache(partial(_metric_bound, queries["bounds"].combine_chunks()))
            probe_masks = values(queries, "cells")
            indexed_members = members.append_column(
                "seat", pa.array(np.arange(len(members)))
            )
            for (cell_bit,), cell_members in split_by_keys(indexed_members, "cells"):
                if len(query_indices := np.flatnonzero(probe_masks & cell_bit)):
                    for pairs in self._hits(
                        points, ids, query_indices, cell_members, bounds
                    ):
                        partial_results.append(
                            pairs._replace(
                                member=values(cell_members, "seat")[pairs.member]
                            )
                        )
                if sum(len(pairs.query) for pairs in partial_results[1:]) > max(
                    self.k * len(queries), len(partial_results[0].query)
                ):
                    partial_results = [self._best_of(partial_results)]
                    self._tighten(bounds, partial_results[0])
        pairs = self._best_of(partial_results)
        return self._with_found(queries, members, pairs).take(np.unique(pairs.query))

    def _best_of(self, partial_results: list[_CandidatePairs]) -> _CandidatePairs:
        """Merge the results of several cells, keeping the top ``k`` per query and metric."""
        pairs = _concat_pairs(partial_results)
        group_key = pairs.query * (pairs.metric.max(initial=0) + 1) + pairs.metric
        order = np.lexsort((pairs.member, pairs.distance.round(DECIMALS), group_key))
        rank = _rank_within_key(group_key[order])
        return pairs.take(order[rank < self.k])._replace(rank=rank[rank < self.k])

    def _tighten(self, bounds: _BoundsFn, top_k: _CandidatePairs) -> None:
        kth_pairs = top_k.take(top_k.rank == self.k - 1)
        for metric in np.unique(kth_pairs.metric).tolist():
            metric_pairs = kth_pairs.take(kth_pairs.metric == metric)
            np.minimum.at(bounds(metric), metric_pairs.query, metric_pairs.distance)

    def _with_found(
        self, queries: pa.Table, members: pa.Table, pairs: _CandidatePairs
    ) -> pa.Table:
        fields = {
            "metric": pairs.metric.astype(np.int32),
            "neighbour_id": values(members, "id")[pairs.member],
            "distance": pairs.distance,
            "neighbour_label": values(members, "label")[pairs.member],
        }
        neighbours = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return queries.append_column(
            "found",
            to_list_array(neighbours, np.bincount(pairs.query, minlength=len(queries))),
        )

    def _hits(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        query_indices: np.ndarray,
        members: pa.Table,
        bounds: _BoundsFn | None,
    ) -> Iterator[_CandidatePairs]:
        """Yield the nearest members of one cell, per metric, for the queries at ``query_indices``.

        Here and in the helpers, ``points`` are the query vectors and ``hosts`` are the cell members' vectors.
        """
        space = first_value(members, "space")
        hosts = self.vectors.of(space, members)
        host_ids = values(members, "id")
        centred_hosts = _to_centred_float32(hosts, hosts)
        sketch = None
        if (
            bounds
            and hosts.shape[1] > 2 * _SKETCH_AXES
            and min(len(query_indices), len(hosts)) >= _QUERIES_PER_MATRIX
        ):
            sketch = _PcaSketch(
                _to_centred_float32(points[_subsample(query_indices)], hosts),
                centred_hosts,
            )
        for start in range(0, len(query_indices), _QUERIES_PER_MATRIX):
            chunk = query_indices[start : start + _QUERIES_PER_MATRIX]
            self_pairs = (
                np.nonzero(ids[chunk, None] == host_ids)
                if self.skip_self
                else (chunk[:0], chunk[:0])
            )
            for pairs in self._rank(
                space,
                points[chunk],
                hosts,
                centred_hosts,
                sketch,
                self_pairs,
                bounds,
                chunk,
            ):
                yield pairs._replace(query=chunk[pairs.query])

    def _rank(
        self,
        space: int,
        points: np.ndarray,
        hosts: np.ndarray,
        centred_hosts: np.ndarray,
        sketch: _PcaSketch | None,
        self_pairs: tuple,
        bounds: _BoundsFn | None,
        chunk: np.ndarray,
    ) -> Iterator[_CandidatePairs]:
        bound = None if bounds is None else bounds(0)[chunk]
        find_candidates = (
            partial(self._sketched_shortlist, sketch) if sketch else self._shortlist
        )
        query, member = find_candidates(
            _to_centred_float32(points, hosts), centred_hosts, self_pairs, bound
        )
        distance = _pair_distances(points, hosts, query, member)
        within = slice(None) if bound is None else distance <= bound[query] + TIE_WIDTH
        yield self._best(query[within], member[within], distance[within], 0)

        extra_distances = (
            self.further_metrics(space, points, hosts) if self.further_metrics else []
        )
        for metric, distances in enumerate(extra_distances, 1):
            distances[self_pairs] = np.nan
            bound = self._kth(distances) if bounds is None else bounds(metric)[chunk]
            query, member = np.divmod(
                np.flatnonzero(distances <= bound[:, None]), len(hosts)
            )
            distance = distances[query, member]
            # Binary metrics produce many ties. Members are sorted by id, so only the first k ties matter.
            is_tied = distance == bound[query]
            keep_mask = ~is_tied
            keep_mask[is_tied] = _rank_within_key(query[is_tied]) < self.k
            yield self._best(
                query[keep_mask],
                member[keep_mask],
                distance[keep_mask].astype(float),
                metric,
            )

    def _shortlist(
        self,
        points: np.ndarray,
        hosts: np.ndarray,
        self_pairs: tuple,
        bound: np.ndarray | None,
    ) -> tuple:
        """Return all candidate pairs that may be within the bound, if any, and in the top ``k`` of these ``hosts``.

        A float32 matrix product computes all squared distances quickly. Each is reduced by its worst-case
        rounding error, so no true neighbour is missed.
        """
        error = _rounding_error(points.shape[1] - 1)
        point_sq_norms = points[:, -1]
        partial_sq_dists = _partial_squared_distances(points, hosts, self_pairs)

        def kth_distance(rows: np.ndarray | slice) -> np.ndarray:
            return np.sqrt(
                np.abs(
                    self._kth(partial_sq_dists[rows])
                    + (1 + 8 * error) * point_sq_norms[rows]
                )
            ) * (1 + 4 * error)

        if bound is None:
            return _unpack_pairs(
                _within(
                    partial_sq_dists,
                    _distance_thresholds(points, kth_distance(slice(None))),
                )
            )
        thresholds = _distance_thresholds(points, bound)
        within = _within(partial_sq_dists, thresholds)
        loose_queries = np.flatnonzero(
            _pair_counts(within) > 2 * self.k + len(hosts) // _PAIR_COST
        )
        thresholds = np.fmin(
            thresholds[loose_queries],
            _distance_thresholds(points[loose_queries], kth_distance(loose_queries)),
        )
        within[loose_queries] = _within(partial_sq_dists[loose_queries], thresholds)
        return _unpack_pairs(within)

    def _sketched_shortlist(
        self,
        sketch: _PcaSketch,
        points: np.ndarray,
        hosts: np.ndarray,
        self_pairs: tuple,
        bound: np.ndarray,
    ) -> tuple:
        """Like `_shortlist`, but using sketches. Queries with too few pairs pruned fall back to the full vectors."""
        within = _within(
            _partial_squared_distances(sketch.of(points), sketch.hosts, self_pairs),
            _distance_thresholds(points, bound),
        )
        needs_fallback = _pair_counts(within) * _PAIR_COST > len(hosts)
        within[needs_fallback] = 0
        fallback_indices, (query, member) = np.flatnonzero(
            needs_fallback
        ), _unpack_pairs(within)
        self_query, self_member = (
            indices[needs_fallback[self_pairs[0]]] for indices in self_pairs
        )
        fallback_query, fallback_member = self._shortlist(
            points[fallback_indices],
            hosts,
            (fallback_indices.searchsorted(self_query), self_member),
            bound[fallback_indices],
        )
        query = np.r_[query, fallback_indices[fallback_query]]
        member = np.r_[member, fallback_member]
        order = np.argsort(query, kind="stable")
        return query[order], member[order]

    def _kth(self, distances: np.ndarray) -> np.ndarray:
        if distances.shape[1] <= self.k:
            return np.full(len(distances), np.inf)
        return np.nan_to_num(
            np.partition(distances, self.k - 1, axis=1)[:, self.k - 1].astype(float),
            nan=np.inf,
        )

    def _best(
        self, query: np.ndarray, member: np.ndarray, distance: np.ndarray, metric: int
    ) -> _CandidatePairs:
        """Keep the top ``k`` pairs per query. The input must be sorted by query and member."""
        rank = _rank_within_key(query)
        top_k = np.lexsort((distance.round(DECIMALS), query))[rank < self.k]
        return _CandidatePairs(
            query[top_k],
            member[top_k],
            distance[top_k],
            np.full(len(top_k), metric),
            rank[rank < self.k],
        )


def _concat_pairs(parts: Iterable[_CandidatePairs]) -> _CandidatePairs:
    empty = [np.zeros(0, dtype) for dtype in (int, int, float, int, int)]
    return _CandidatePairs(*map(np.concatenate, zip(empty, *parts, strict=True)))


def _rounding_error(dimensions: int) -> float:
    return 2 * (dimensions + 8) * np.finfo(np.float32).eps


def _to_centred_float32(vectors: np.ndarray, hosts: np.ndarray) -> np.ndarray:
    """Centre vectors on one of ``hosts`` as float32, appending each squared norm reduced by its rounding error."""
    result = np.empty((len(vectors), vectors.shape[1] + 1), np.float32)
    centred = np.subtract(vectors, hosts[len(hosts) // 2], out=result[:, :-1])
    result[:, -1] = (1 - _rounding_error(vectors.shape[1])) * np.einsum(
        "ij,ij->i", centred, centred
    )
    return result


def _partial_squared_distances(
    points: np.ndarray, hosts: np.ndarray, self_pairs: tuple
) -> np.ndarray:
    """Return squared distances between `_to_centred_float32` vectors, minus the squared norms of ``points``.

    Entries at ``self_pairs`` are NaN.
    """
    factors = -2 * points
    factors[:, -1] = 1
    partial_sq_dists = factors @ hosts.T
    partial_sq_dists[self_pairs] = np.nan
    return partial_sq_dists


def _distance_thresholds(points: np.ndarray, bound: np.ndarray) -> np.ndarray:
    return ((bound + TIE_WIDTH) ** 2 - points[:, -1]).astype(np.float32)


def _within(partial_sq_dists: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a packed bitmask of the pairs within the thresholds. It is sparse, so scans skip eight pairs at a time."""
    return np.packbits(partial_sq_dists <= thresholds[:, None], axis=1)


def _pair_counts(within: np.ndarray) -> np.ndarray:
    return np.bitwise_count(within).sum(axis=1, dtype=np.int32)


def _unpack_pairs(within: np.ndarray) -> tuple:
    nonzero_bytes = np.flatnonzero(within != 0)
    set_bits = np.flatnonzero(np.unpackbits(within.take(nonzero_bytes)).view(bool))
    return np.divmod(
        8 * nonzero_bytes[set_bits // 8] + set_bits % 8, 8 * within.shape[1]
    )


def _subsample(rows: np.ndarray) -> np.ndarray:
    return rows[:: max(len(rows) // (4 * _SKETCH_AXES), 1)]


def _rank_within_key(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based row number within its key."""
    counts = np.bincount(sorted_keys)
    return np.arange(len(sorted_keys)) - (counts.cumsum() - counts)[sorted_keys]


def _metric_bound(bounds: pa.ListArray, metric: int) -> np.ndarray:
    """Return each query's bound for a metric, or infinity if the search of its own cell found nothing."""
    offsets = bounds.offsets.to_numpy()
    flat_bounds = np.append(bounds.values.to_numpy(), np.inf)
    return flat_bounds[
        np.where(offsets[:-1] + metric < offsets[1:], offsets[:-1] + metric, -1)
    ]


def _pair_distances(
    points: np.ndarray, hosts: np.ndarray, query: np.ndarray, member: np.ndarray
) -> np.ndarray:
    sq_dists = np.empty(len(query))
    batch_size = 2**14 // max(points.shape[1], 1) + 1
    for start in range(0, len(query), batch_size):
        diffs = (
            points[query[start : start + batch_size]]
            - hosts[member[start : start + batch_size]]
        )
        sq_dists[start : start + batch_size] = np.einsum("ij,ij->i", diffs, diffs)
    return np.sqrt(sq_dists)
