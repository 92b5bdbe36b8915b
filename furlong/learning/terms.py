"""Variance report for every candidate term considered during feature selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.learning.design import CONSTANT_FACTOR, FIRST_SHOEING_FACTOR, TRACK_FACTOR
from furlong.learning.training import (
    TrainingSession,
    exceeds_min_variance,
    with_group_numbers,
)
from furlong.operators.ranking import with_row_numbers
from furlong.operators.skew import broadcast_or_salted_join
from furlong.session import pin

# Variances below this threshold are floating-point error and are reported as 0.
_NOISE_TOLERANCE = 1e-9


def build_term_report(train_df: DataFrame) -> DataFrame:
    """Return each term's factors ``i`` and ``j``, variance and, if selected, vector slot, per speciality.

    Factors are indexed from 0 in the order numeric features, tracks, shoeings. Linear terms have ``j`` = -1.
    """
    with TrainingSession(train_df, ["specialite"]) as training:
        variances_df = pin(training.term_variances())
    numbered_df = with_group_numbers(
        training.rows, ["specialite"], [group.key for group in training.groups]
    )
    row_factors = F.array(
        *map(F.lit, range(TRACK_FACTOR + 1)), F.col("deferre") + FIRST_SHOEING_FACTOR
    )
    distinct_factors_df = (
        numbered_df.select(
            "group", "specialite", F.col("hippo_code").alias("track"), "deferre"
        )
        .distinct()
        .withColumn("number", F.explode(row_factors))
        .select("group", "specialite", _factor_sort_key("number").alias("factor"))
        .distinct()
    )
    factors_df = pin(
        with_row_numbers(distinct_factors_df, ["group"], ["factor"]).withColumn(
            "index", F.expr("int(row_no - 1)")
        )
    )
    for factor_col, index_col in ("first", "i"), ("second", "j"):
        index_df = factors_df.selectExpr("group", "factor", f"index as {index_col}")
        variances_df = broadcast_or_salted_join(
            variances_df.withColumn("factor", _factor_sort_key(factor_col)),
            index_df,
            ["group", "factor"],
            "left",
        )
    second_factor_expr = f"explode(array({CONSTANT_FACTOR}) || sequence(index, int(group_size - 1))) as j"
    terms_df = (
        factors_df.selectExpr("group", "specialite", "index as i", second_factor_expr)
        .join(
            variances_df.fillna(CONSTANT_FACTOR, ["j"]).select(
                "group", "i", "j", "variance"
            ),
            ["group", "i", "j"],
            "left",
        )
        .withColumn(
            "variance",
            F.when(F.col("variance") >= _NOISE_TOLERANCE, F.col("variance")).otherwise(
                0.0
            ),
        )
        .withColumn("kept", exceeds_min_variance(F.col("variance")))
    )
    ranked_df = with_row_numbers(
        terms_df, ["group", "kept"], [F.col("j") != CONSTANT_FACTOR, "i", "j"]
    )
    return ranked_df.selectExpr(
        "specialite",
        "i",
        "j",
        "variance",
        "kept",
        "if(kept, int(row_no - 1), null) slot",
    )


def _factor_sort_key(factor_col: str) -> Column:
    """Return a struct that identifies a factor and sorts by factor number, then by track with nulls last."""
    track = F.when(F.col(factor_col) == TRACK_FACTOR, F.col("track"))
    return F.struct(
        F.col(factor_col).alias("number"),
        track.isNull().alias("missing"),
        track.alias("track"),
    )
