"""Feature engineering: convert runner rows into model features and labels."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.codes import finish_label, sex_code, shoeing_code
from furlong.functions.form import NARROW_TOKEN, form_score, form_tokens
from furlong.functions.numbers import finite_or_null, is_finite_sql
from furlong.operators.ranking import with_row_numbers
from furlong.operators.skew import ensure_min_parallelism
from furlong.plans.splits import TEST_SHARE, hold_out_at_random, hold_out_last
from furlong.schemas import FEATURES, MEASURES, RACE_KEY, SPECIALITIES
from furlong.session import pin


def filter_specialities(
    runners: DataFrame, specialities: Collection[str] = SPECIALITIES
) -> DataFrame:
    """Filter runners to the given specialities."""
    return runners.filter(F.col("specialite").isin(list(specialities)))


def with_label(runners: DataFrame) -> DataFrame:
    """Add ``label``: 1 for a runner that finished first or second, else 0."""
    return runners.withColumn("label", finish_label(F.col("ordre_arrivee")))


def with_features(runners: DataFrame) -> DataFrame:
    """Cast the measures to finite doubles and encode sex, form and shoeing as numbers, replacing the columns."""
    return runners.withColumns(
        {
            **{name: finite_or_null(name) for name in MEASURES},
            "sexe": sex_code(F.col("sexe")).cast("double"),
            "musique": form_score(F.col("musique")),
            "deferre": shoeing_code(F.col("deferre")),
        }
    )


def labelled_features(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the features, label and ``extra_cols`` for every runner in the four supported specialities."""
    features_df = with_features(with_label(filter_specialities(history)))
    return features_df.select("line_id", "specialite", *FEATURES, "label", *extra_cols)


def materialise_features(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialise `labelled_features` for reuse, with enough partitions to use all cores."""
    return pin(
        labelled_features(ensure_min_parallelism(history, "line_id"), *extra_cols)
    )


def split_features(
    history: DataFrame,
    *extra_cols: str,
    test_share: float = TEST_SHARE,
    seed: int | None = None,
) -> DataFrame:
    """Return materialised features with a ``held_out`` flag marking the test set.

    The test set is the last rows of each speciality, or a random sample if ``seed`` is given.
    """
    filtered_df = filter_specialities(history)
    split_df = (
        hold_out_last(filtered_df, test_share)
        if seed is None
        else hold_out_at_random(filtered_df, test_share, seed)
    )
    return materialise_features(split_df, "held_out", *extra_cols)


def numbered_card_features(cards: DataFrame) -> DataFrame:
    """Return race card features, with ``card_no`` ranking the runners of each race by runner number."""
    race_keys = ["specialite", *RACE_KEY]
    runners = filter_specialities(cards).select("line_id", *race_keys, "nom", *FEATURES)
    numbered_df = with_row_numbers(
        runners, race_keys, [F.asc_nulls_last("numero"), "line_id"]
    )
    return with_features(numbered_df).selectExpr(
        "line_id",
        *race_keys,
        "int(row_no) as card_no",
        "int(group_size) as field_size",
        "nom",
        *FEATURES,
    )


def filter_complete_measures(runners: DataFrame) -> DataFrame:
    """Keep runners with finite values for all 15 measures, and cast the measures to double."""
    complete_df = runners.filter(" and ".join(map(is_finite_sql, MEASURES)))
    return complete_df.withColumns(
        {name: F.col(name).cast("double") for name in MEASURES}
    )


def degree_two_terms(columns: Sequence[str]) -> Column:
    """Return an array of degree-2 polynomial features: the bias, the columns, and their squares and interactions."""
    products = [
        f"{left} * {right}" for left, right in combinations_with_replacement(columns, 2)
    ]
    return F.expr(f"array({', '.join(['1d', *columns, *products])})")


def explode_form_tokens(runners: DataFrame, pattern: str = NARROW_TOKEN) -> DataFrame:
    """Explode each runner's form string into one row per token, numbered from the most recent race."""
    tokens = F.posexplode(form_tokens(F.col("musique"), pattern)).alias(
        "index", "token"
    )
    return runners.select("line_id", tokens).selectExpr(
        "line_id",
        "index + 1 as token_no",
        "token",
        "upper(left(token, 1)) as finish",
        "lower(substr(token, 2)) as discipline",
    )
