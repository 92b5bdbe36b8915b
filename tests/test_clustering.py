"""Clustering tests against brute force and known shapes, using small cells so that each set spans many tasks."""

import heapq
from itertools import combinations

import numpy as np
import pytest
from furlong.clustering.kinds import cluster_by_kind
from furlong.clustering.sets import PointSets
from furlong.operators.bounded import create_local_df
from furlong.queries.clustering_sql import CLUSTER_DBSCAN_SQL
from furlong.sources.tables import read_table
from tests.brute_force import pairwise_distances, argsort_by_distance, to_cluster_sets
from tests.building import blobs, make_df, make_point_rows, rings

CELL_POINTS = 256
BLOBS, FEW_BLOBS, RINGS, CLOUD, BAR, LONE, PAIR, SAME, TWO_SPOTS, LINE = range(1, 11)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    return make_point_rows(
        blobs(5_100),
        blobs(90, seed=1),
        rings(240),
        rng.uniform(size=(60, 2)),
        np.column_stack([xs := np.linspace(0, 30, 900), xs + rng.normal(0, 0.05, 900)]),
        [(1, 1)],
        [(1, 1), (2, 3), (np.nan, 0)],
        [(0.1, 0.1)] * 20,
        [(0.1, 0.3)] * 9 + [(0.7, 0.3)] * 8,
        [(0.1, y**1.1) for y in range(40)],
    )


@pytest.fixture(scope="module")
def sets(spark, rows):
    return PointSets(make_df(spark, "point_sets", rows), CELL_POINTS)


@pytest.fixture(scope="module")
def per_set(sets, rows):
    """Return a function that joins coordinates to a result and splits it by set, in input order."""
    points = sets.points.toPandas().set_index("point_id")[["x", "y"]]
    input_order = {row["point_id"]: index for index, row in enumerate(rows)}

    def split_by_set(result_df):
        joined = result_df.toPandas().join(points, "point_id", lsuffix="_own")
        assert joined.point_id.is_unique
        return dict(
            list(
                joined.sort_values(
                    "point_id", key=lambda ids: ids.map(input_order)
                ).groupby("set_id")
            )
        )

    return split_by_set


def xy(points):
    return points[["x", "y"]].to_numpy()


def assert_nearest_centre_distances(points, centres):
    np.testing.assert_allclose(
        points.sq_distance,
        pairwise_distances(xy(points), centres).min(axis=1) ** 2,
        atol=1e-12,
    )


def assert_recovers_clusters(points, num_clusters, column="cluster"):
    assert to_cluster_sets(points[column]) == to_cluster_sets(
        np.arange(len(points)) % num_clusters
    )


def assert_kmeans_converged(points):
    centres = points.groupby("cluster")[["centre_x", "centre_y"]].first()
    assert list(centres.index) == list(
        range(min(3, len(np.unique(xy(points), axis=0))))
    )
    assert_nearest_centre_distances(points, centres.to_numpy())
    updated_inertia = (
        ((xy(points) - points.groupby("cluster")[["x", "y"]].transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert updated_inertia >= 0.99 * points.sq_distance.sum()


def log_densities(points, weights, means, covariances):
    rows = []
    for weight, mean, covariance in zip(weights, means, covariances, strict=True):
        sq_mahalanobis = (
            (points - mean) @ np.linalg.pinv(covariance) * (points - mean)
        ).sum(axis=1)
        rows.append(
            np.log(weight / (2 * np.pi * np.sqrt(np.linalg.det(covariance))))
            - sq_mahalanobis / 2
        )
    return np.array(rows)


def refitted_log_likelihood(points, responsibilities):
    responsibilities = responsibilities + 1e-300
    means = [
        np.average(points, axis=0, weights=weights) for weights in responsibilities
    ]
    covariances = [
        np.cov(points.T, aweights=weights, ddof=0) + 1e-6 * np.eye(2)
        for weights in responsibilities
    ]
    return np.logaddexp.reduce(
        log_densities(points, responsibilities.mean(axis=1), means, covariances)
    ).mean()


def reference_mean_shift_modes(points, bandwidth):
    candidates = []
    for position in np.unique(np.rint(points / bandwidth), axis=0) * bandwidth:
        for _ in range(300):
            neighbours = points[np.linalg.norm(points - position, axis=1) <= bandwidth]
            previous = position
            position = neighbours.mean(axis=0)
            if np.linalg.norm(position - previous) <= 0.001 * bandwidth:
                break
        candidates.append((len(neighbours), *position))
    modes = []
    for _, *position in sorted(candidates, reverse=True):
        if all(
            np.linalg.norm(np.subtract(position, mode)) > bandwidth for mode in modes
        ):
            modes.append(position)
    return np.array(modes)


def ward_cost(points, left, right):
    return ((points[left].mean(axis=0) - points[right].mean(axis=0)) ** 2).sum() / (
        1 / len(left) + 1 / len(right)
    )


def cityblock_cost(points, left, right):
    return np.abs(points[left][:, None] - points[right]).sum(axis=2).mean()


def reference_agglomerative_clusters(points, num_clusters, cost_fn, adjacency=None):
    clusters = [[index] for index in range(len(points))]
    while len(clusters) > num_clusters:
        pairs = list(combinations(clusters, 2))
        pairs = [
            pair
            for pair in pairs
            if adjacency is not None and adjacency[np.ix_(*pair)].any()
        ] or pairs
        left, right = min(pairs, key=lambda pair: cost_fn(points, *pair))
        clusters = [cluster for cluster in clusters if cluster not in (left, right)] + [
            left + right
        ]
    return set(map(frozenset, clusters))


def build_adjacency_matrix(points):
    adjacency = np.zeros((len(points), len(points)), bool)
    np.put_along_axis(
        adjacency,
        argsort_by_distance(pairwise_distances(points, points))[:, 1:4],
        True,
        axis=1,
    )
    return adjacency | adjacency.T


def test_dbscan_radius_depends_on_set_kind(spark):
    points = np.random.default_rng(3).normal(size=(150, 2))
    identical_sets = PointSets(
        make_df(spark, "point_sets", make_point_rows(points, points, points, points))
    )
    kinds_df = create_local_df(
        spark,
        [(1, "varied"), (2, "Varied "), (3, None), (9, "rings")],
        "set_id long, kind string",
    )
    neighbour_counts = dict(
        cluster_by_kind("dbscan", identical_sets, kinds_df)
        .groupBy("set_id")
        .sum("neighbours")
        .collect()
    )
    distances = pairwise_distances(
        *[(points - points.mean(axis=0)) / points.std(axis=0)] * 2
    )
    assert neighbour_counts == {
        1: (distances <= 0.18).sum(),
        **dict.fromkeys([2, 3, 4], (distances <= 0.3).sum()),
    }


@pytest.fixture(scope="module")
def sample_sets(spark, medium_dir):
    """Return the sample table's point sets plus a 5,000-point set with a connected neighbour graph."""
    large_df = make_df(spark, "point_sets", make_point_rows(blobs(5_000, spread=2.0)))
    large_df = large_df.selectExpr(
        "-1 - point_id as point_id", "-1L as set_id", "x", "y"
    )
    return PointSets(read_table(spark, medium_dir, "point_sets").union(large_df))


def reference_ward_costs(points, edges):
    """Return the within-cluster sum of squares at three and two clusters under greedy Ward merging.

    Adjacent clusters are merged first, lowest cost first. Once no edges remain, any pair may be merged.
    """
    clusters = {row.point_id: (1, complex(row.x, row.y)) for row in points.itertuples()}
    adjacency, heap, inertia = (
        {src: set(dsts) for src, dsts in edges.groupby("src").dst},
        [],
        {len(points): 0.0},
    )

    def push_candidate(left, right):
        (left_size, left_mean), (right_size, right_mean) = (
            clusters[left],
            clusters[right],
        )
        heapq.heappush(
            heap,
            (
                abs(left_mean - right_mean) ** 2 / (1 / left_size + 1 / right_size),
                left,
                right,
            ),
        )

    for edge in edges.itertuples():
        push_candidate(edge.src, edge.dst)
    while len(clusters) > 2:
        if not heap:
            adjacency = {
                cluster_id: set(clusters) - {cluster_id} for cluster_id in clusters
            }
            for pair in combinations(clusters, 2):
                push_candidate(*pair)
        cost, left, right = heapq.heappop(heap)
        if left in clusters and right in clusters:
            (left_size, left_mean), (right_size, right_mean) = clusters.pop(
                left
            ), clusters.pop(right)
            merged_id = 10**15 + len(clusters)
            clusters[merged_id] = left_size + right_size, (
                left_size * left_mean + right_size * right_mean
            ) / (left_size + right_size)
            inertia[len(clusters)] = inertia[len(clusters) + 1] + cost
            adjacency[merged_id] = {
                neighbour
                for neighbour in adjacency[left] | adjacency[right]
                if neighbour in clusters
            }
            for neighbour in adjacency[merged_id]:
                adjacency[neighbour].add(merged_id)
                push_candidate(merged_id, neighbour)
    return np.array([inertia[3], inertia[2]])
