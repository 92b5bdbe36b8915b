"""Binary classification metrics for scores and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.ranking import with_running_total


def evaluate_predictions(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute classification metrics per group from the ``label``, ``score`` and ``prediction`` columns.

    The classes are imbalanced (five in six runners are unplaced), so ``accuracy`` is reported alongside the
    majority-class baseline. ``hit_rate`` is precision (the fraction of tips that placed), ``recall`` is the
    fraction of placed runners that were tipped, and ``roc_area`` is the exact ROC AUC.
    """
    counts_by_score = predictions.groupBy(*group_cols, "score").agg(
        F.expr("count_if(label = 1) as placed"),
        F.expr("count_if(label = 0) as unplaced"),
        F.expr("count_if(prediction = 1) as tips"),
        F.expr("count_if(prediction = 1 and label = 1) as hits"),
    )
    totals = (
        with_running_total(counts_by_score, group_cols, ["score"], "unplaced")
        .groupBy(*group_cols)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("placed", "unplaced", "tips", "hits")
            ],
            F.expr("sum(placed * (running_total - unplaced / 2)) as pairs_won"),
        )
    )
    return totals.withColumn("runners", F.expr("placed + unplaced")).selectExpr(
        *group_cols,
        *("runners", "placed", "tips", "hits"),
        "(unplaced - tips + 2 * hits) / runners as accuracy",
        "greatest(placed, unplaced) / runners as baseline_accuracy",
        "try_divide(hits, tips) as hit_rate",
        "try_divide(hits, placed) as recall",
        "try_divide(pairs_won, double(placed) * unplaced) as roc_area",
    )
