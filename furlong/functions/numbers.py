"""Numeric column expressions."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate that is true for finite numbers; NaN fails because Spark orders it above infinity."""
    return f"abs(double({value})) < double('inf')"


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    return F.expr(f"if({is_finite_sql(col_name)}, double({col_name}), null)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform truncating integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Return ``ceil(count * fraction)`` in integer arithmetic to avoid float error: a fifth of 15 is 3, never 4."""
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    return integer_divide(
        count * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )
