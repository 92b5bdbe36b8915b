"""Pairwise distances between runners in the same race, using the nearest-neighbour search metrics."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from furlong.functions import distances
from furlong.functions.numbers import finite_or_null
from furlong.operators.skew import broadcast_or_salted_join, salted_join
from furlong.plans.features import filter_complete_measures
from furlong.plans.scaling import apply_scaling, unpivot_values, standard_scaling
from furlong.plans.splits import BY_SPECIALITY
from furlong.schemas import MEASURES, NUMERIC_FEATURES, RACE_KEY
from furlong.session import pin, ship_package

_RACE_JOIN_KEYS = ["specialite", *RACE_KEY]

# Races with more rows than this are salted across several tasks in the self-join.
LINES_PER_TASK = 512

# Eigenvalues below this fraction of the largest eigenvalue are treated as zero.
_RANK_TOLERANCE = 1e-11


def numeric_distances(scaled_df: DataFrame) -> DataFrame:
    """Compute pairwise distances on scaled numeric features; ``runner`` must hold the unscaled runner number.

    Means and squared norms are computed once per row. The features are already imputed, and marking them
    non-nullable avoids hundreds of null checks per pair.
    """
    runners = scaled_df.withColumn(
        "mean", F.expr(f"({' + '.join(NUMERIC_FEATURES)}) / {len(NUMERIC_FEATURES)}")
    )
    row_exprs = {
        **{name: F.col(name) for name in (*NUMERIC_FEATURES, "mean")},
        "square": distances.squared_norm(NUMERIC_FEATURES),
        "spread": distances.squared_norm(_subtract_scalar(NUMERIC_FEATURES, "mean")),
    }
    pairs = build_rival_pairs(
        runners,
        "runner",
        {name: F.coalesce(expr, F.lit(0.0)) for name, expr in row_exprs.items()},
    )
    u, v = ([f"{name}_{side}" for name in NUMERIC_FEATURES] for side in "ab")
    metrics = {
        "euclidean": distances.euclidean(u, v),
        "sqeuclidean": distances.sqeuclidean(u, v),
        "manhattan": distances.manhattan(u, v),
        "chebyshev": distances.chebyshev(u, v),
        "cosine": distances.cosine(u, v, (pairs.square_a, pairs.square_b)),
        "correlation": distances.cosine(
            _subtract_scalar(u, "mean_a"),
            _subtract_scalar(v, "mean_b"),
            (pairs.spread_a, pairs.spread_b),
        ),
        "braycurtis": distances.braycurtis(u, v),
        "canberra": distances.canberra(u, v),
        "hamming": distances.hamming(u, v),
    }
    return _select_distances(
        pairs, {name: _force_codegen_split(expr) for name, expr in metrics.items()}
    )


def boolean_distances(cards: DataFrame) -> DataFrame:
    """Compute pairwise boolean distances on a bitmask of each runner's non-zero measures."""
    pairs = build_rival_pairs(
        _with_finite_measures(cards),
        "numero",
        {"mask": distances.nonzero_bitmask(MEASURES)},
    )
    return _select_distances(
        pairs,
        distances.boolean_distances(F.col("mask_a"), F.col("mask_b"), len(MEASURES)),
    )


def whitened_distances(cards: DataFrame, history: DataFrame) -> DataFrame:
    """Compute pairwise standardised Euclidean, Mahalanobis and NaN-aware Euclidean distances.

    Variances and covariances are estimated from the history. Each card row is standardised and whitened
    once, which reduces the first two metrics to Euclidean distances.
    """
    n_measures = len(MEASURES)
    runners = broadcast_or_salted_join(
        _with_finite_measures(cards),
        whitening(history),
        BY_SPECIALITY,
        "left",
        row_bytes=16 * n_measures**2,
    )
    centred = F.zip_with(F.array(*MEASURES), "mean", lambda value, mean: value - mean)
    vectors = {
        "raw": F.array(*MEASURES),
        "unit": F.zip_with(
            "offsets", "inverse_deviation", lambda value, weight: value * weight
        ),
        "white": F.transform("axes", lambda axis: _dot(axis, F.col("offsets"))),
    }
    pairs = build_rival_pairs(runners.withColumn("offsets", centred), "numero", vectors)
    metrics = {
        "seuclidean": distances.euclidean(*_pair_vectors("unit", n_measures)),
        "mahalanobis": distances.euclidean(*_pair_vectors("white", n_measures)),
        "nan_euclidean": distances.nan_euclidean(*_pair_vectors("raw", n_measures)),
    }
    return _select_distances(pairs, metrics)


def whitening(history: DataFrame) -> DataFrame:
    """Fit a whitening transform of the measures per speciality: ``mean``, ``inverse_deviation`` and ``axes``."""
    ship_package(history.sparkSession)
    complete_df = filter_complete_measures(history).select("specialite", *MEASURES)
    scaling_params = pin(standard_scaling(complete_df, BY_SPECIALITY, MEASURES))
    scaled_df = apply_scaling(complete_df, scaling_params, BY_SPECIALITY, MEASURES)
    mean_products_sql = ", ".join(f"avg(value * {name})" for name in MEASURES)
    correlations = (
        unpivot_values(scaled_df, scaled_df.columns, MEASURES)
        .groupBy("specialite", "position")
        .agg(F.count("*").alias("n"), F.expr(f"array({mean_products_sql}) as products"))
        .groupBy("specialite", "n")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, products))).products as correlation"
            )
        )
    )
    whitening_udf = F.udf(
        _fit_whitening,
        "inverse_deviation array<double>, axes array<array<double>>",
        useArrow=False,
    )
    return (
        correlations.filter("n >= 2")
        .join(scaling_params, "specialite")
        .withColumn("whitened", whitening_udf("n", "scale", "correlation"))
        .selectExpr("specialite", "centre as mean", "whitened.*")
    )


def build_rival_pairs(
    df: DataFrame, number_col: str, row_exprs: Mapping[str, Column]
) -> DataFrame:
    """Self-join on the race to pair rows with different runner numbers, the smaller ``line_id`` first.

    Each expression in ``row_exprs`` is evaluated once per row and returned with the suffixes ``_a`` and ``_b``.
    """
    projection = {"line_id": F.col("line_id"), "number": F.col(number_col), **row_exprs}
    numbered_df = df.filter(F.col(number_col).isNotNull())
    runners = pin(
        numbered_df.select(
            *_RACE_JOIN_KEYS, *[expr.alias(name) for name, expr in projection.items()]
        )
    )
    left_df, right_df = [
        runners.toDF(*_RACE_JOIN_KEYS, *[f"{name}_{side}" for name in projection])
        for side in "ab"
    ]
    # The self-join multiplies the row count, so force a sort-merge join even when one side could be broadcast.
    pairs = salted_join(
        left_df, right_df.hint("merge"), _RACE_JOIN_KEYS, rows_per_task=LINES_PER_TASK
    )
    return pairs.filter("line_id_a < line_id_b and number_a != number_b")


def _fit_whitening(
    rows: int, scale: list[float], correlation: list[list[float]]
) -> Row:
    """Factor one speciality's sample covariance matrix so that ``axes.T @ axes`` is its pseudo-inverse.

    The variances of prize money and age differ by twelve orders of magnitude, so for numerical stability
    this decomposes the correlation matrix (the mean products of the standardised measures).
    """
    n_measures = len(MEASURES)
    inverse_std = (np.diag(correlation) > 0) * np.sqrt((rows - 1) / rows) / scale
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
    axes = np.zeros((n_measures, n_measures))
    axes[is_nonzero] = (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    ).T * inverse_std
    null_basis, _ = np.linalg.qr(
        eigenvectors[:, ~is_nonzero]
        * np.where(inverse_std > 0, inverse_std, 1)[:, None]
    )
    return Row(
        inverse_deviation=inverse_std.tolist(),
        axes=(axes - axes @ null_basis @ null_basis.T).tolist(),
    )


def _with_finite_measures(cards: DataFrame) -> DataFrame:
    return cards.withColumns({name: finite_or_null(name) for name in MEASURES})


def _pair_vectors(name: str, length: int) -> tuple[distances.Vector, distances.Vector]:
    return distances.array_elements(f"{name}_a", length), distances.array_elements(
        f"{name}_b", length
    )


def _force_codegen_split(expr: Column) -> Column:
    """Reference the expression twice so that Spark's subexpression elimination generates a separate method for it.

    A single generated method containing all the distances would be too large for the JIT compiler.
    """
    return F.greatest(expr, expr)


def _subtract_scalar(vector: distances.Vector, scalar: str) -> distances.Vector:
    return [f"({element} - {scalar})" for element in vector]


def _dot(u: Column, v: Column) -> Column:
    return F.aggregate(
        F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _select_distances(pairs: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    return pairs.select(
        "line_id_a", "line_id_b", *[expr.alias(name) for name, expr in metrics.items()]
    )
