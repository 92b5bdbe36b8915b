"""Train/test splits and cross-validation folds.

Splits are deterministic in ``line_id``, so they do not depend on partitioning or physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions.numbers import ceil_fraction, integer_divide
from furlong.operators.ranking import with_row_numbers
from furlong.operators.runs import with_run_ids
from furlong.operators.skew import first_per_key

BY_SPECIALITY = ("specialite",)
TEST_SHARE = 0.2
SHUFFLED_TEST_SHARE = 0.05
SEED = 200
FOLDS = 5

# The largest limit for which Spark applies a window group limit before the shuffle.
_SMALL_LIMIT = 1_000


def parse_row_limit(text: str | None) -> int | None:
    """Parse the row-limit option, returning ``None`` (no limit) if it is ``max`` or unset."""
    if text is None or text == "max":
        return None
    if not (text.isascii() and text.isdigit()):
        raise ValueError(f"the row limit must be a whole number or 'max', not {text!r}")
    return int(text)


def take_first_rows(df: DataFrame, limit: str | None) -> DataFrame:
    """Keep the first ``limit`` rows per speciality in append order, numbered by ``row_no``."""
    max_rows = parse_row_limit(limit)
    if max_rows is not None and max_rows <= _SMALL_LIMIT:
        return first_per_key(df, BY_SPECIALITY, ["line_id"], max_rows, "row_no")
    numbered_df = with_row_numbers(df, BY_SPECIALITY, ["line_id"]).drop("group_size")
    return (
        numbered_df
        if max_rows is None
        else numbered_df.filter(F.col("row_no") <= max_rows)
    )


def limit_rows(df: DataFrame, limit: str | None) -> DataFrame:
    """Apply the row limit per speciality; this is a no-op when there is no limit."""
    return (
        df
        if parse_row_limit(limit) is None
        else take_first_rows(df, limit).drop("row_no")
    )


def numbered_split(df: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Return each row's ``row_no`` within its speciality, with ``held_out`` true for the last ``test_share``."""
    numbered_df = with_row_numbers(
        df.select("line_id", "specialite"), BY_SPECIALITY, ["line_id"]
    )
    is_held_out = _is_held_out(F.col("row_no"), F.col("group_size"), test_share)
    return numbered_df.select(
        "line_id", "specialite", "row_no", is_held_out.alias("held_out")
    )


def hold_out_last(df: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``held_out``, true for the last ``test_share`` of each speciality's rows in append order."""
    return _hold_out(df, BY_SPECIALITY, F.col("line_id"), test_share)


def hold_out_at_random(
    df: DataFrame,
    test_share: float = SHUFFLED_TEST_SHARE,
    seed: int = SEED,
    keys: Sequence[str] = BY_SPECIALITY,
) -> DataFrame:
    """Add ``held_out``, true for an exact fraction of each group, sampled uniformly and reproducibly."""
    # For a fixed seed, xxhash64 is collision-free on 64-bit integers, so the ordering has no ties.
    return _hold_out(df, keys, F.xxhash64(F.lit(seed), "line_id"), test_share)


def with_folds(df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` for stratified k-fold cross-validation.

    Each speciality and label is split into contiguous folds of near-equal size, with the larger folds first.
    """

    def assign_fold(row_no: Column, group_size: Column) -> Column:
        base_size = integer_divide(group_size, n_folds)
        remainder = group_size % n_folds
        in_large_fold = row_no <= remainder * (base_size + 1)
        large_fold = integer_divide(row_no - 1, base_size + 1)
        small_fold = integer_divide(row_no - 1 - remainder, base_size)
        return F.when(in_large_fold, large_fold).otherwise(small_fold).cast("int")

    return with_run_ids(
        df, ["specialite", "label"], F.col("line_id"), assign_fold, "fold"
    )


def expand_training_folds(df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Build each fold's training set by replicating every row into each ``fold`` except its own."""
    return df.withColumn(
        "fold", F.explode(F.array_remove(F.lit(list(range(n_folds))), F.col("fold")))
    )


def groups_with_both_labels(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Return the keys of the groups that have at least ``min_rows`` rows of each label."""
    minority_count = F.least(F.sum("label"), F.sum(1 - F.col("label"))).alias("rarer")
    return (
        df.groupBy(*keys)
        .agg(minority_count)
        .filter(F.col("rarer") >= min_rows)
        .drop("rarer")
    )


def _hold_out(
    df: DataFrame, keys: Sequence[str], order_by: Column, test_share: float
) -> DataFrame:
    return with_run_ids(
        df,
        keys,
        order_by,
        lambda row_no, group_size: _is_held_out(row_no, group_size, test_share),
        "held_out",
    )


def _is_held_out(row_no: Column, group_size: Column, test_share: float) -> Column:
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    return row_no > group_size - ceil_fraction(group_size, test_share)
