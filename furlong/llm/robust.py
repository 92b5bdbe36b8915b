"""Minimum covariance determinant (MCD) estimation for groups of any size (Rousseeuw and Van Driessen, 1999).

A concentration step (C-step) replaces an estimate with the mean and covariance of the points nearest to it,
which never increases the determinant. Each step needs only the points' moments, aggregated into narrow
distance bins (a ``tally``). Binned moments are additive, so the same algorithm fits a small group in a single
task and a large group across many tasks. All points in a group are used, without subsampling.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm.probability import chi_square_quantile, chi_square_cdf
from furlong.operators.arrow import first_value, split_by_keys
from furlong.operators.bounded import create_local_df
from furlong.operators.skew import broadcast_or_salted_join, group_for_compute
from furlong.session import pin, ship_package

POINTS_PER_TASK = 50_000

# Large groups are fitted in batches of this size to bound the binned moments collected to the driver.
GROUPS_PER_PASS = 128

_BANDS, _BANDS_PER_DOUBLING = 256, 8
_BALL_STEPS = 3
_LEAST_GAIN = 1e-3
_REWEIGHTED_SHARE = 0.975
_ESTIMATE_COLUMNS = "group long, centre array<double>, whitening array<double>"


class GaussianEstimate(NamedTuple):
    """A location vector and scatter (covariance) matrix."""

    centre: np.ndarray
    scatter: np.ndarray

    def whitening(self) -> np.ndarray:
        """Return the lower triangular matrix that transforms Mahalanobis distances into Euclidean distances."""
        return np.linalg.inv(np.linalg.cholesky(self.scatter))

    def log_determinant(self) -> float:
        return np.linalg.slogdet(self.scatter).logabsdet


CandidateEstimates = dict[int, list[GaussianEstimate]]


def fit_robust_covariance(
    points: DataFrame, resolutions: Sequence[float], support: float
) -> DataFrame:
    """Estimate the ``centre`` and row-major ``whitening`` matrix of the ``point`` vectors in each ``group``.

    ``support`` is the fraction of each group that must be inliers. The squared ``resolutions`` are added to
    the variances, so a feature that is identical for most points does not turn all the others into outliers.
    """
    ship_package(points.sparkSession)
    variance_floor = np.diag(np.square(resolutions))
    large_groups = pin(
        points.groupBy("group")
        .count()
        .filter(F.col("count") > POINTS_PER_TASK)
        .select("group")
    )

    def fit_small_group(rows: pa.Table) -> pa.Table:
        matrix = _to_point_matrix(rows)
        group = first_value(rows, "group")
        fitted = _fit_groups(
            [group],
            lambda candidates: {
                group: _compute_binned_moments(matrix, candidates[group])
            },
            variance_floor,
            support,
        )
        return pa.table(
            list(map(list, zip(*fitted, strict=True))), ["group", "centre", "whitening"]
        )

    small_groups = group_for_compute(
        broadcast_or_salted_join(points, large_groups, ["group"], "anti"), ["group"]
    )
    estimates = small_groups.applyInArrow(fit_small_group, _ESTIMATE_COLUMNS)
    pending_groups = (row.group for row in large_groups.coalesce(1).toLocalIterator())
    while groups := list(islice(pending_groups, GROUPS_PER_PASS)):
        fitted = _fit_groups(
            groups,
            _make_distributed_aggregator(points, groups),
            variance_floor,
            support,
        )
        estimates = estimates.union(
            create_local_df(points.sparkSession, fitted, _ESTIMATE_COLUMNS)
        )
    return estimates


def squared_mahalanobis(point: Column, estimate: Column, dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a point, given a struct of ``centre`` and ``whitening``."""
    centred = [point[axis] - estimate["centre"][axis] for axis in range(dimensions)]
    return sum(
        sum(
            estimate["whitening"][row * dimensions + axis] * centred[axis]
            for axis in range(row + 1)
        )
        ** 2
        for row in range(dimensions)
    )


def _run_concentration_steps(
    variance_floor: np.ndarray, support: float
) -> Generator[list[GaussianEstimate], np.ndarray, GaussianEstimate]:
    """Fit one group as a coroutine: yield candidate estimates, receive their binned moments, and return the result.

    Uses two initial estimates (Olive, 2004): the classical estimate from all points, and a fixed-scatter ball
    whose centre first moves towards the dense region. The candidate with the lower final determinant is
    refitted on all inliers (the reweighting step).
    """
    dimensions = len(variance_floor)
    [tally] = yield [GaussianEstimate(np.zeros(dimensions), variance_floor)]
    classical = _estimate_from_moments(tally.sum(axis=0), variance_floor)
    candidates, correction = [
        classical,
        classical._replace(scatter=variance_floor),
    ], _consistency_factor(support, dimensions)
    for step in count():
        tallies = yield candidates
        previous, candidates = candidates, [
            _estimate_from_moments(
                _trimmed_moments(tally, support), variance_floor, correction
            )
            for tally in tallies
        ]
        if step < _BALL_STEPS:
            candidates[1] = candidates[1]._replace(scatter=variance_floor)
        improvements = [
            old.log_determinant() - new.log_determinant()
            for old, new in zip(previous, candidates, strict=True)
        ]
        if step > _BALL_STEPS and max(improvements) < _LEAST_GAIN:
            break
    # Correct for the downward bias of the determinant in small samples (Rousseeuw and van Zomeren, 1990).
    best = min(candidates, key=GaussianEstimate.log_determinant)
    small_sample_factor = 1 + 15 / max(tally[:, 0, 0].sum() - dimensions, 1)
    [tally] = yield [best._replace(scatter=best.scatter * small_sample_factor**2)]
    inlier_moments = tally[
        : _distance_bin(chi_square_quantile(_REWEIGHTED_SHARE, dimensions)) + 1
    ].sum(axis=0)
    return _estimate_from_moments(
        inlier_moments,
        variance_floor,
        _consistency_factor(_REWEIGHTED_SHARE, dimensions) * small_sample_factor**2,
    )


def _fit_groups(
    groups: list[int],
    aggregate_moments: Callable[[CandidateEstimates], dict],
    variance_floor: np.ndarray,
    support: float,
) -> list:
    """Fit several groups in lockstep and return one estimate row per group."""
    coroutines = {
        group: _run_concentration_steps(variance_floor, support) for group in groups
    }
    candidates = {group: next(coroutine) for group, coroutine in coroutines.items()}
    fitted = []
    while candidates:
        for group, tallies in aggregate_moments(candidates).items():
            try:
                candidates[group] = coroutines[group].send(
                    tallies.reshape(
                        -1, _BANDS, len(variance_floor) + 1, len(variance_floor) + 1
                    )
                )
            except StopIteration as stop:
                fitted.append(
                    (
                        group,
                        stop.value.centre.tolist(),
                        stop.value.whitening().ravel().tolist(),
                    )
                )
                del candidates[group]
    return fitted


def _make_distributed_aggregator(
    points: DataFrame, groups: list[int]
) -> Callable[[CandidateEstimates], dict]:
    """Return a function that computes the binned moments of the given groups in one Spark job."""
    group_points = points.filter(F.col("group").isin(groups))
    group_points = pin(
        group_points.repartition(
            2 * group_points.count() // POINTS_PER_TASK
        ).sortWithinPartitions("group")
    )

    def aggregate_moments(candidates: CandidateEstimates) -> dict:
        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                for (group,), rows in split_by_keys(batch, "group"):
                    sums[group] = sums.get(group, 0) + _compute_binned_moments(
                        _to_point_matrix(rows), candidates[group]
                    )
            for group, total in sums.items():
                yield pa.record_batch({"group": [group], "tally": [total.ravel()]})

        partial_sums = group_points.filter(
            F.col("group").isin(list(candidates))
        ).mapInArrow(aggregate_partition, "group long, tally array<double>")
        sparse_sums = (
            partial_sums.select("group", F.posexplode("tally"))
            .filter("col != 0")
            .groupBy("group", "pos")
            .sum("col")
        )
        tallies = {}
        for (group,), rows in split_by_keys(sparse_sums.toArrow(), "group"):
            size = (
                len(candidates[group])
                * _BANDS
                * (len(candidates[group][0].centre) + 1) ** 2
            )
            tallies[group] = np.bincount(rows["pos"], rows["sum(col)"], size)
        return tallies

    return aggregate_moments


def _compute_binned_moments(
    points: np.ndarray, candidates: list[GaussianEstimate]
) -> np.ndarray:
    """Sum the outer products of (1, point) per candidate estimate and distance bin."""
    augmented = np.column_stack([np.ones(len(points)), points])
    tallies = np.zeros(
        (len(candidates), _BANDS, augmented.shape[1], augmented.shape[1])
    )
    for tally, candidate in zip(tallies, candidates, strict=True):
        bin_ids = _distance_bin(
            np.square((points - candidate.centre) @ candidate.whitening().T).sum(axis=1)
        )
        for row, column in zip(*np.triu_indices(augmented.shape[1]), strict=True):
            sums = np.bincount(
                bin_ids, augmented[:, row] * augmented[:, column], _BANDS
            )
            tally[:, row, column] = tally[:, column, row] = sums
    return tallies


def _distance_bin(squared_distance: np.ndarray | float) -> np.ndarray:
    log_distance = np.log2(np.maximum(squared_distance, 1e-300))
    return np.clip(
        log_distance * _BANDS_PER_DOUBLING + _BANDS / 2, 0, _BANDS - 1
    ).astype(int)


def _trimmed_moments(tally: np.ndarray, fraction: float) -> np.ndarray:
    """Return the moments of the nearest ``fraction`` of the points, giving partial weight to the boundary bin."""
    bin_counts = tally[:, 0, 0]
    remaining = fraction * bin_counts.sum() - (np.cumsum(bin_counts) - bin_counts)
    return np.tensordot(np.clip(remaining / np.maximum(bin_counts, 1), 0, 1), tally, 1)


def _estimate_from_moments(
    moments: np.ndarray, variance_floor: np.ndarray, correction: float = 1.0
) -> GaussianEstimate:
    centre = moments[0, 1:] / moments[0, 0]
    return GaussianEstimate(
        centre,
        (moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre)) * correction
        + variance_floor,
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the factor that corrects a covariance estimated from the central ``fraction`` of a normal distribution."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def _to_point_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["point"]).to_numpy().reshape(len(rows), -1)
