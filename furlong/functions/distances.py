"""Distance metrics between two vectors in the same row.

A vector is a list of SQL expressions, one per coordinate, such as column names or ``"v[3]"``. The sums
are unrolled, so Spark compiles them to straight-line code instead of looping over arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = Sequence[str]


def array_elements(array_col: str, length: int) -> Vector:
    """Return one SQL expression per element of an array column."""
    return [f"{array_col}[{index}]" for index in range(length)]


def sqeuclidean(u: Vector, v: Vector) -> Column:
    """Return the squared Euclidean distance (sum of squared differences)."""
    return _elementwise_sum("({u} - {v}) * ({u} - {v})", u, v)


def euclidean(u: Vector, v: Vector) -> Column:
    """Return the Euclidean (L2) distance."""
    return F.sqrt(sqeuclidean(u, v))


def manhattan(u: Vector, v: Vector) -> Column:
    """Return the Manhattan distance (sum of absolute differences)."""
    return _elementwise_sum("abs({u} - {v})", u, v)


def chebyshev(u: Vector, v: Vector) -> Column:
    """Return the Chebyshev distance (maximum absolute difference)."""
    return F.expr(
        f"greatest(0d, {', '.join(_elementwise_exprs('abs({u} - {v})', u, v))})"
    )


def squared_norm(u: Vector) -> Column:
    """Return the squared L2 norm."""
    return _dot(u, u)


def cosine(
    u: Vector, v: Vector, squared_norms: tuple[Column, Column] | None = None
) -> Column:
    """Return the cosine distance, or null if either vector is zero. Pass ``squared_norms`` to avoid recomputing them."""
    u_sq_norm, v_sq_norm = squared_norms or (squared_norm(u), squared_norm(v))
    return 1 - F.try_divide(_dot(u, v), F.sqrt(u_sq_norm * v_sq_norm))


def braycurtis(u: Vector, v: Vector) -> Column:
    """Return the Bray-Curtis distance, or null if ``u`` equals ``-v`` within floating-point tolerance."""
    numerator = manhattan(u, v)
    denominator = _elementwise_sum("abs({u} + {v})", u, v)
    return F.when(denominator > 1e-13 * numerator, numerator / denominator)


def canberra(u: Vector, v: Vector) -> Column:
    """Return the Canberra distance, skipping coordinates that are zero in both vectors."""
    return _elementwise_sum(
        "if({u} = {v}, 0d, abs({u} - {v}) / (abs({u}) + abs({v})))", u, v
    )


def hamming(u: Vector, v: Vector) -> Column:
    """Return the Hamming distance (fraction of coordinates that differ)."""
    return _elementwise_sum("double({u} != {v})", u, v) / len(u)


def nan_euclidean(u: Vector, v: Vector) -> Column:
    """Return the Euclidean distance over coordinates that are non-null in both vectors, rescaled to the full dimension."""
    sum_of_squares = _elementwise_sum("coalesce(({u} - {v}) * ({u} - {v}), 0d)", u, v)
    return F.sqrt(
        F.try_divide(
            sum_of_squares * len(u),
            _elementwise_sum("double({u} - {v} is not null)", u, v),
        )
    )


def nonzero_bitmask(u: Vector) -> Column:
    """Pack up to 63 coordinates into a bitmask, with a bit set for each non-null, non-zero coordinate."""
    return F.expr(
        " | ".join(f"if({value} != 0, {1 << bit}L, 0L)" for bit, value in enumerate(u))
    )


def boolean_distances(u: Column, v: Column, length: int) -> dict[str, Column]:
    """Return the boolean distances between two bitmasks, keyed by metric name; division by zero yields 0."""
    counts = [F.bit_count(mask).cast("double") for mask in (u.bitwiseAND(v), u, v)]
    return {
        name: F.coalesce(F.try_divide(numerator, F.lit(denominator)), F.lit(0.0))
        for name, (numerator, denominator) in boolean_distance_fractions(
            *counts, length
        ).items()
    }


def boolean_distance_fractions(
    both_true, u_true, v_true, length: int
) -> dict[str, tuple]:
    """Return the numerator and denominator of each boolean distance metric.

    The arguments count the coordinates that are true in both vectors, in the first and in the second.
    They may be columns or arrays, so the neighbour search can reuse these definitions.
    """
    mismatches = u_true + v_true - 2 * both_true
    both_false = length - both_true - mismatches
    mismatch_product = (u_true - both_true) * (v_true - both_true)
    rogers_tanimoto = (2 * mismatches, length + mismatches)
    return {
        "matching": (mismatches, length),
        "dice": (mismatches, 2 * both_true + mismatches),
        "jaccard": (mismatches, both_true + mismatches),
        "kulsinski": (mismatches - both_true + length, mismatches + length),
        "rogerstanimoto": rogers_tanimoto,
        "sokalmichener": rogers_tanimoto,
        "russellrao": (length - both_true, length),
        "sokalsneath": (2 * mismatches, both_true + 2 * mismatches),
        "yule": (2 * mismatch_product, both_true * both_false + mismatch_product),
    }


def _elementwise_exprs(template: str, u: Vector, v: Vector) -> list[str]:
    return [template.format(u=left, v=right) for left, right in zip(u, v, strict=True)]


def _elementwise_sum(template: str, u: Vector, v: Vector) -> Column:
    return F.expr(" + ".join(_elementwise_exprs(template, u, v)))


def _dot(u: Vector, v: Vector) -> Column:
    return _elementwise_sum("{u} * {v}", u, v)
