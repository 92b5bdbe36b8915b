"""Data profiling and summary statistics for the runner history and race cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.codes import FOURTH_POSITIONS, finish_label
from furlong.functions.form import form_score
from furlong.functions.numbers import finite_or_null
from furlong.operators.ranking import (
    quantiles_of_running_total,
    with_row_numbers,
    with_running_total,
)
from furlong.plans.scaling import QUARTILES, unpivot_values, value_counts
from furlong.schemas import MEASURES, RACE_KEY

BY_TRACK = ("specialite", "hippo_code")

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000


def races_to_predict(cards: DataFrame) -> DataFrame:
    """Return the races on the cards with row and runner counts, numbered by race key within each speciality."""
    races = cards.groupBy(*BY_TRACK, *RACE_KEY).agg(
        F.count("*").alias("n_lines"), F.countDistinct("numero").alias("runners")
    )
    numbered_df = with_row_numbers(
        races, ["specialite"], [*RACE_KEY, F.asc_nulls_last("hippo_code")]
    )
    return numbered_df.selectExpr(
        "specialite", "row_no as race_no", *RACE_KEY, "hippo_code", "n_lines", "runners"
    )


def label_counts(history: DataFrame) -> DataFrame:
    """Count runners, races and labels per speciality and track, with the mean form score."""
    finish_position = F.col("ordre_arrivee")
    placed_count = F.sum(finish_label(finish_position))
    return history.groupBy(*BY_TRACK).agg(
        F.count("*").alias("runners"),
        F.countDistinct(*RACE_KEY).alias("races"),
        placed_count.alias("placed"),
        F.sum(finish_label(finish_position, FOURTH_POSITIONS)).alias("fourth"),
        F.count_if(F.coalesce(finish_position, F.lit(0)) == 0).alias("unranked"),
        (placed_count / F.count("*")).alias("place_rate"),
        F.avg(form_score(F.col("musique"))).alias("mean_form"),
    )


def describe_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return count, sum, mean, sample standard deviation, min, max and exact quartiles per group and measure."""
    group_cols = [*keys, "position"]
    measures_df = _finite_measures(df, keys, measures)
    stats = (
        unpivot_values(measures_df, keys, measures)
        .groupBy(group_cols)
        .agg(
            F.count("value").alias("n"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
    counts = value_counts(measures_df, keys, measures).filter("value is not null")
    quartiles = (
        with_running_total(counts, group_cols, ["value"], "copies")
        .groupBy(F.struct(*group_cols).alias("series"))
        .agg(*quantiles_of_running_total("value", "copies", QUARTILES))
    )
    return (
        stats.withColumn("series", F.struct(*group_cols))
        .join(quartiles, "series", "left")
        .withColumn("measure", F.lit(list(measures))[F.col("position")])
        .select(
            *keys,
            "measure",
            "n",
            "total",
            "mean",
            "std",
            "minimum",
            *QUARTILES,
            "maximum",
        )
    )


def approx_quartiles(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate the quartiles per group and measure in one pass, shuffling only small quantile sketches."""
    probabilities_sql = f"array({', '.join(map(str, QUARTILES.values()))})"
    sketches_sql = ", ".join(
        f"struct('{name}' measure, count({name}) n, percentile_approx({name}, {probabilities_sql}, {SKETCH_ACCURACY}) q)"
        for name in measures
    )
    return (
        _finite_measures(df, keys, measures)
        .groupBy(*keys)
        .agg(F.expr(f"array({sketches_sql})").alias("sketches"))
        .select(*keys, F.inline("sketches"))
        .selectExpr(
            *keys,
            "measure",
            "n",
            *[f"q[{index}] as {name}" for index, name in enumerate(QUARTILES)],
        )
    )


def _finite_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.select(*keys, *[finite_or_null(name).alias(name) for name in measures])
