"""Standardised point sets and the k-nearest-neighbour graph shared by several clustering methods."""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.clustering.points import (
    XY_VECTORS,
    filter_finite_points,
    standardise_points,
)
from furlong.operators.neighbours import nearest_neighbours
from furlong.operators.skew import broadcast_or_salted_join
from furlong.session import pin

DEFAULT_NUM_NEIGHBOURS = 3
POINTS_PER_CELL = 1_024


class PointSets:
    """The finite ``points`` of all sets, standardised per set and annotated with the set size ``n``.

    The neighbour search uses cells of about ``points_per_cell`` points; this affects partitioning, not results.
    """

    def __init__(self, points: DataFrame, points_per_cell: int = POINTS_PER_CELL):
        scaled_df = standardise_points(
            filter_finite_points(points), {"x": "x", "y": "y"}
        )
        self.points = pin(scaled_df.select("point_id", "set_id", "x", "y", "n"))
        self._cell_points = points_per_cell
        self._neighbours, self._neighbours_found = None, 0

    def only(self, set_ids_df: DataFrame) -> PointSets:
        """Return a copy filtered to the sets whose ``set_id`` appears in ``set_ids_df``."""
        subset = copy.copy(self)
        subset.points = pin(
            broadcast_or_salted_join(
                self.points, set_ids_df, ["set_id"], "semi"
            ).select(self.points.columns)
        )
        subset._neighbours, subset._neighbours_found = None, 0
        return subset

    def neighbours(self, k: int = DEFAULT_NUM_NEIGHBOURS) -> DataFrame:
        """Return each point's exact ``k`` nearest neighbours within its set, breaking ties by the smaller id."""
        if k > self._neighbours_found:
            keyed_df = self.points.withColumnsRenamed(
                {"set_id": "space", "point_id": "id"}
            )
            knn_df = nearest_neighbours(
                None, keyed_df, XY_VECTORS, k, cell_rows=self._cell_points
            )
            neighbours_df = knn_df.selectExpr(
                "id as point_id",
                "neighbour_no",
                "space set_id",
                "neighbour_id",
                "distance",
            )
            self._neighbours, self._neighbours_found = pin(neighbours_df), k
        return self._neighbours.filter(F.col("neighbour_no") <= k)

    def links(self, k: int = DEFAULT_NUM_NEIGHBOURS) -> DataFrame:
        """Return the k-NN graph's edges in both directions, with weight 1 for mutual neighbours and 0.5 otherwise."""
        edges_sql = "inline(array(struct(point_id src, neighbour_id dst), struct(neighbour_id src, point_id dst)))"
        symmetric_edges_df = self.neighbours(k).selectExpr(edges_sql, "set_id")
        return symmetric_edges_df.groupBy("src", "dst", "set_id").agg(
            (F.count("*") / 2).alias("weight")
        )
