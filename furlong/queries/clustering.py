"""Neighbour graph and clustering queries over the point sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.clustering.affinity import affinity_propagation
from furlong.clustering.bandwidth import bandwidths
from furlong.clustering.comparison import compare_labels, label_by_all
from furlong.clustering.dbscan import dbscan
from furlong.clustering.hdbscan import hdbscan
from furlong.clustering.hierarchy import average_linkage, birch, ward
from furlong.clustering.kinds import cluster_by_kind
from furlong.clustering.kmeans import kmeans
from furlong.clustering.meanshift import mean_shift
from furlong.clustering.mixture import gaussian_mixtures
from furlong.clustering.optics import optics
from furlong.clustering.points import shear_points
from furlong.clustering.radius import RADIUS, close_pairs
from furlong.clustering.sets import PointSets
from furlong.clustering.spectral import spectral
from furlong.sources.tables import read_table
from furlong.sources.workspace import Workspace


def affine_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shear and re-standardise each point set to test clustering on anisotropic data."""
    return shear_points(read_table(spark, data_dir, "point_sets"))


def knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the k-nearest-neighbour graph (k=3) of each point set."""
    return _load_point_sets(spark, data_dir).neighbours()


def symmetric_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetrise the k-NN graph by averaging its adjacency matrix with its transpose."""
    return _load_point_sets(spark, data_dir).links()


def eps_neighbours(
    spark: SparkSession, data_dir: str, radius: float = RADIUS
) -> DataFrame:
    """Find all pairs of points within a radius of each other."""
    return close_pairs(_load_point_sets(spark, data_dir).points, radius)


def bandwidth_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean-shift bandwidth of each point set."""
    return bandwidths(_load_point_sets(spark, data_dir))


def cluster_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each point set with k-means (k=3)."""
    return kmeans(_load_point_sets(spark, data_dir))


def cluster_gmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component Gaussian mixture per point set, write the labels and return the components."""
    mixtures = gaussian_mixtures(_load_point_sets(spark, data_dir))
    Workspace.scratch(spark).cluster_labels.at("gmm").write(
        mixtures.labels, "overwrite"
    )
    return mixtures.components


def cluster_dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each point set with DBSCAN, labelling unassigned points as noise."""
    return dbscan(_load_point_sets(spark, data_dir))


def dbscan_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN with the radius configured for each point set's kind."""
    return cluster_by_kind(
        "dbscan",
        _load_point_sets(spark, data_dir),
        read_table(spark, data_dir, "point_set_kinds"),
    )


def cluster_meanshift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each point set with mean shift, assigning each point to the nearest mode."""
    return mean_shift(_load_point_sets(spark, data_dir))


def cluster_spectral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each point set into three clusters by spectral clustering of its neighbour graph."""
    return spectral(_load_point_sets(spark, data_dir))


def cluster_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Ward hierarchical clustering and cut the dendrogram at three and at two clusters."""
    return ward(_load_point_sets(spark, data_dir))


def cluster_average_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three clusters per point set by average linkage (Manhattan distance) on its neighbour graph."""
    return average_linkage(_load_point_sets(spark, data_dir))


def cluster_birch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each point set as BIRCH subclusters and group them into three clusters."""
    return birch(_load_point_sets(spark, data_dir))


def cluster_hdbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each point set with HDBSCAN, labelling unassigned points as noise."""
    return hdbscan(_load_point_sets(spark, data_dir))


def cluster_optics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each point set with OPTICS, splitting at steep changes in reachability."""
    return optics(_load_point_sets(spark, data_dir))


def cluster_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each point set with affinity propagation, assigning each point to an exemplar."""
    return affinity_propagation(_load_point_sets(spark, data_dir))


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eleven algorithms, write their labels, and compare clusters, noise, agreement and runtime."""
    labels = label_by_all(_load_point_sets(spark, data_dir))
    Workspace.scratch(spark).cluster_labels.replace(labels)
    return compare_labels(labels)


def _load_point_sets(spark: SparkSession, data_dir: str) -> PointSets:
    return PointSets(read_table(spark, data_dir, "point_sets"))
