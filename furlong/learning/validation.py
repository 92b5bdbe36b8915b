"""Cross-validation and learning curves. All folds and steps are fitted as groups of one training session."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions.numbers import integer_divide
from furlong.learning.families import standard_estimator
from furlong.learning.interfaces import GroupInfo, Model
from furlong.learning.models import ModelSet, fit_models, predict_placed
from furlong.learning.passes import Block, FitGenerator, Statistic
from furlong.learning.training import MAX_GROUPS, TrainingSession
from furlong.operators.bounded import collect_bounded, create_local_df
from furlong.operators.runs import with_run_ids
from furlong.operators.skew import broadcast_or_salted_join, limit_partition_rows
from furlong.plans.splits import FOLDS, expand_training_folds, with_folds
from furlong.session import pin

FOLD_KEYS = ["specialite", "fold"]
CURVE_STEPS = 5

# With fewer rows, a fold or a learning curve step could be empty.
MIN_FOLDED_ROWS = FOLDS * CURVE_STEPS

_EVAL_ROWS_PER_TASK = 100_000


def assign_folds(split_df: DataFrame, min_rows: int = 0) -> DataFrame:
    """Return the training rows with a ``fold`` column, dropping specialities with fewer than ``min_rows`` of them."""
    train_df = split_df.filter("not held_out").drop("held_out")
    if min_rows:
        counts_df = train_df.groupBy("specialite").count()
        train_df = broadcast_or_salted_join(
            train_df,
            counts_df.filter(F.col("count") >= min_rows),
            ["specialite"],
            "left_semi",
        )
    return pin(with_folds(train_df))


def cross_validate(split_df: DataFrame, classifier: str) -> DataFrame:
    """Evaluate a classifier on each fold, fitting both the preprocessing and the model on the other folds."""
    folds_df = assign_folds(split_df)
    model_set = fit_models(
        expand_training_folds(folds_df),
        FOLD_KEYS,
        partial(standard_estimator, classifier),
    )
    mean_accuracy = (
        F.avg("accuracy").over(Window.partitionBy("specialite")).alias("mean_accuracy")
    )
    return (
        model_set.tally(folds_df)
        .withColumnRenamed("rows", "n_valid")
        .join(model_set.sizes(), FOLD_KEYS)
        .select(
            *FOLD_KEYS,
            "n_fit",
            "n_valid",
            "n_terms",
            "picked",
            "correct",
            "accuracy",
            mean_accuracy,
        )
    )


def learning_curve(split_df: DataFrame, classifier: str) -> DataFrame:
    """Evaluate a classifier on each fold after training on 20%, 40%, ..., 100% of the other folds."""

    def compute_first_step(row_no: Column, size: Column) -> Column:
        return integer_divide(row_no * CURVE_STEPS + size - 1, size).cast("int")

    keys = [*FOLD_KEYS, "step"]
    folds_df = assign_folds(split_df, MIN_FOLDED_ROWS)
    steps_df = with_run_ids(
        expand_training_folds(folds_df),
        FOLD_KEYS,
        F.col("line_id"),
        compute_first_step,
        "step",
    )
    train_df, strata_df = _assign_curve_strata(
        folds_df, steps_df.groupBy(keys).agg(F.max("line_id").alias("last"))
    )
    with TrainingSession(train_df, keys, strata=strata_df) as training:
        models = training.fit(
            {
                group.key: standard_estimator(classifier, group)
                for group in training.groups
            }
        )
        model_set = ModelSet(keys, training.learn_designs(), models, training.rows)
        train_metrics_df = _compute_train_accuracy(training, model_set)
    steps = F.explode(F.sequence(F.lit(1), F.lit(CURVE_STEPS)))
    valid_metrics_df = model_set.tally(
        limit_partition_rows(folds_df, "line_id", _EVAL_ROWS_PER_TASK).withColumn(
            "step", steps
        )
    )
    metrics_df = train_metrics_df.join(
        valid_metrics_df.selectExpr(
            *keys, "rows as n_valid", "accuracy as valid_accuracy"
        ),
        keys,
    )
    return metrics_df.select(
        *keys, "n_fit", "n_valid", "train_accuracy", "valid_accuracy"
    )


def _assign_curve_strata(
    folds_df: DataFrame, step_bounds_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``stratum`` per fold and ``line_id`` range between step bounds, and map it to the steps that train on it."""
    bounds, ranges, memberships = (
        sorted(collect_bounded(step_bounds_df, MAX_GROUPS, "steps of the curve")),
        [],
        [],
    )
    for specialite in sorted({bound.specialite for bound in bounds}):
        speciality_bounds = [
            bound for bound in bounds if bound.specialite == specialite
        ]
        last_ids = sorted({bound.last for bound in speciality_bounds})
        for fold, (lower, upper) in product(
            range(FOLDS), zip([None, *last_ids], last_ids, strict=False)
        ):
            memberships += [
                (len(ranges), *bound[:3])
                for bound in speciality_bounds
                if bound.fold != fold and bound.last >= upper
            ]
            ranges.append((len(ranges), specialite, fold, lower, upper))
    spark = folds_df.sparkSession
    ranges = create_local_df(
        spark,
        ranges,
        "stratum long, specialite string, fold int, after long, last long",
    )
    stratified_df = broadcast_or_salted_join(folds_df, ranges, FOLD_KEYS).filter(
        "(after is null or line_id > after) and line_id <= last"
    )
    return stratified_df, create_local_df(
        spark, memberships, "stratum long, specialite string, fold int, step int"
    )


def _compute_train_accuracy(
    training: TrainingSession, model_set: ModelSet
) -> DataFrame:
    """Return each step's ``n_fit`` and ``train_accuracy``, using the cached blocks unless a model needs neighbour voting."""
    if model_set.only(model_set.votes).models:
        return model_set.tally(model_set.rows).selectExpr(
            *model_set.keys, "rows as n_fit", "accuracy as train_accuracy"
        )
    evaluators = {
        key: {name: _Accuracy(model) for name, model in models.items()}
        for key, models in model_set.models.items()
    }
    metric_rows = [
        (*key, *metrics)
        for key, results in training.fit(evaluators).items()
        for metrics in results.values()
    ]
    schema = "specialite string, fold int, step int, n_fit long, train_accuracy double"
    return create_local_df(training.spark, metric_rows, schema)


@dataclass(frozen=True, eq=False)
class _Accuracy(Statistic):
    """The fraction of a group's rows that a model classifies correctly."""

    model: Model

    needs_bins = False

    def fit(self, group: GroupInfo) -> FitGenerator:
        return group.rows, float((yield self))

    def measure(self, block: Block) -> np.ndarray:
        return (predict_placed(self.model, block.terms) == block.labels).sum()
