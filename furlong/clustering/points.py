"""Cleaning, standardisation and shear transforms for point sets, plus column expressions on points."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.numbers import is_finite_sql
from furlong.operators.arrow import values
from furlong.operators.cells import Vectoriser
from furlong.operators.skew import broadcast_or_salted_join

DEFAULT_NUM_CLUSTERS = 3
SEED = 42

# Each point's row vector (x, y) is multiplied by this matrix to stretch the set diagonally.
SHEAR_MATRIX = ((0.6, -0.6), (-0.4, 0.8))

# Standardised coordinates are bounded by sqrt(n), so with this `grid_cell` size even a trillion points
# occupy fewer than 350,000 cells, and typically about 5,000. Smaller sets can use a finer grid.
_SUMMARY_CELL_SIZE_SQL = "0.05d * n / (n + 20000)"

XY_VECTORS = Vectoriser(("x", "y"), 2, lambda _, table: to_coordinate_array(table))


def filter_finite_points(points_df: DataFrame) -> DataFrame:
    """Keep only points whose coordinates are both finite."""
    return points_df.filter(" and ".join(map(is_finite_sql, "xy")))


def standardise_points(
    points_df: DataFrame, output_cols: Mapping[str, str]
) -> DataFrame:
    """Scale axes to zero mean and unit variance per set (constant axes become 0), and add the set size ``n``.

    ``output_cols`` maps each axis to the name of its scaled column.
    """
    moments = [
        F.expr(
            f"struct(avg({axis}) mean, if(min({axis}) < max({axis}), stddev_pop({axis}), 0) spread) of_{axis}"
        )
        for axis in output_cols
    ]
    stats_df = points_df.groupBy("set_id").agg(F.count("*").alias("n"), *moments)
    scaled_cols = {
        name: F.expr(f"nvl(try_divide({axis} - of_{axis}.mean, of_{axis}.spread), 0)")
        for axis, name in output_cols.items()
    }
    return (
        broadcast_or_salted_join(points_df, stats_df, ["set_id"])
        .withColumns(scaled_cols)
        .drop(*[f"of_{axis}" for axis in output_cols])
    )


def shear_points(points_df: DataFrame, matrix: tuple = SHEAR_MATRIX) -> DataFrame:
    """Multiply the finite points by ``matrix`` to get ``u`` and ``v``, then standardise these per set."""
    sheared_df = filter_finite_points(points_df).withColumns(
        {
            name: F.col("x") * matrix[0][axis] + F.col("y") * matrix[1][axis]
            for axis, name in enumerate("uv")
        }
    )
    scaled_df = standardise_points(sheared_df, {"u": "u_scaled", "v": "v_scaled"})
    return scaled_df.select("point_id", "set_id", "u", "v", "u_scaled", "v_scaled")


def grid_cell(cell_size: float | Column) -> Column:
    """Return a point's cell on an asinh-scaled grid: cells are ``cell_size`` wide near the mean and wider further out."""
    return F.struct(*[F.floor(F.asinh(axis) / cell_size).alias(axis) for axis in "xy"])


def summarise_on_grid(points_df: DataFrame, *set_level_cols: str) -> DataFrame:
    """Aggregate each standardised set into a bounded number of grid cells, each with a ``weight`` and mean ``x``, ``y``."""
    grouped_by_cell = points_df.groupBy(
        "set_id",
        *set_level_cols,
        grid_cell(F.expr(_SUMMARY_CELL_SIZE_SQL)).alias("square"),
    )
    return grouped_by_cell.agg(
        F.count("*").alias("weight"), stable_mean("x"), stable_mean("y")
    ).drop("square")


def stable_mean(axis: str) -> Column:
    """Return an axis's mean aggregate, clamped to its min and max so that it is exact for identical points."""
    return F.expr(f"least(greatest(avg({axis}), min({axis})), max({axis})) as {axis}")


def nearest_centre(centres_col: str) -> Column:
    """Return ``sq_distance``, ``cluster`` and ``centre`` for the nearest centre in an array; ties go to the first."""
    return F.expr(
        f"""array_min(transform({centres_col}, (centre, cluster) -> struct(
            (x - centre.x) * (x - centre.x) + (y - centre.y) * (y - centre.y) as sq_distance, cluster, centre)))"""
    )


def to_coordinate_array(table: pa.Table) -> np.ndarray:
    """Return the ``x`` and ``y`` columns as an array of shape ``(n, 2)``."""
    return np.column_stack([values(table, "x"), values(table, "y")])


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances between ``points`` (rows) and ``other_points`` (columns)."""
    return sum(
        (coords[:, None] - other_coords) ** 2
        for coords, other_coords in zip(points.T, other_points.T, strict=True)
    )
