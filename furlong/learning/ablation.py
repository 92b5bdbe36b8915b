"""Measure feature importance by ablation: retrain the model without each feature."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.learning.design import NUM_FACTORS, FIRST_SHOEING_FACTOR, TRACK_FACTOR
from furlong.learning.families import standard_estimator
from furlong.learning.interfaces import Estimator, GroupInfo
from furlong.learning.models import ModelSet
from furlong.learning.passes import Block, FitGenerator, Statistic
from furlong.learning.training import TrainingSession, with_group_numbers
from furlong.operators.bounded import create_local_df
from furlong.operators.skew import broadcast_or_salted_join, limit_partition_rows
from furlong.plans.evaluation import evaluate_predictions
from furlong.plans.splits import BY_SPECIALITY
from furlong.schemas import NUMERIC_FEATURES
from furlong.session import checkpoint_to_parquet

NOTHING = "none"

# Maps each feature to the factors removed from the design matrix when it is dropped.
FACTORS_OF = {
    NOTHING: (),
    **{name: (factor,) for factor, name in enumerate(NUMERIC_FEATURES)},
    "hippo_code": (TRACK_FACTOR,),
    "deferre": tuple(range(FIRST_SHOEING_FACTOR, NUM_FACTORS)),
}

_VARIANT = ["specialite", "dropped"]
_SCORES_PER_TASK = 500_000


def evaluate_feature_ablation(
    rows: DataFrame, classifier: str, features: Sequence[str] = tuple(FACTORS_OF)
) -> DataFrame:
    """Refit a classifier without each feature and its interaction terms, and evaluate it on the held-out rows.

    ``rows`` is a history with a train/test split. The feature ``none`` is the baseline and drops nothing.
    All variants share one copy of the training data.
    """
    if unknown_features := set(features) - set(FACTORS_OF):
        raise ValueError(f"there are no features named {sorted(unknown_features)}")
    features = list(dict.fromkeys(features))

    def build_variants(group: GroupInfo) -> dict[str, Estimator]:
        base_estimators = standard_estimator(classifier, group).values()
        return {
            name: _AblatedEstimator(FACTORS_OF[name], estimator)
            for estimator in base_estimators
            for name in features
        }

    def explode_variants(df: DataFrame) -> DataFrame:
        return df.withColumn("dropped", F.explode(F.lit(features)))

    with TrainingSession(rows.filter("not held_out"), BY_SPECIALITY) as training:
        models = training.fit(
            {group.key: build_variants(group) for group in training.groups}
        )
    model_set = ModelSet(
        _VARIANT,
        {
            (*group.key, name): group.design.without(FACTORS_OF[name])
            for group in training.groups
            for name in features
        },
        {
            (*key, name): {classifier: model}
            for key, group_models in models.items()
            for name, model in group_models.items()
        },
        explode_variants(training.rows),
    )
    term_counts = [
        (group_id, *key, design.width)
        for group_id, (key, design) in enumerate(model_set.designs.items())
    ]
    term_counts = create_local_df(
        rows.sparkSession,
        term_counts,
        "group long, specialite string, dropped string, n_terms int",
    )
    test_df = limit_partition_rows(
        rows.filter("held_out"), "line_id", _SCORES_PER_TASK // max(len(features), 1)
    )
    scored_df = with_group_numbers(
        model_set.score(explode_variants(test_df), [*_VARIANT, "label"]),
        _VARIANT,
        model_set.designs,
    )
    metrics_df = evaluate_predictions(
        checkpoint_to_parquet(
            scored_df.select("group", "label", "score", "prediction")
        ),
        ["group"],
    )
    return broadcast_or_salted_join(metrics_df, term_counts, ["group"]).selectExpr(
        *_VARIANT,
        "n_terms",
        "runners as n_test",
        "tips as picked",
        "hits",
        "accuracy",
        "roc_area as auc",
    )


@dataclass(frozen=True)
class _AblatedEstimator:
    """Estimator wrapper that excludes all terms involving the given factors."""

    factors: tuple[int, ...]
    estimator: Estimator

    @property
    def needs_bins(self) -> bool:
        return self.estimator.needs_bins

    def fit(self, group: GroupInfo) -> FitGenerator:
        bin_edges = (
            None
            if group.bin_edges is None
            else group.bin_edges[group.design.free_of(self.factors)]
        )
        ablated_group = replace(
            group, design=group.design.without(self.factors), bin_edges=bin_edges
        )
        fit_generator = self.estimator.fit(ablated_group)
        result = None
        while True:
            try:
                statistic = fit_generator.send(result)
            except StopIteration as stop:
                return stop.value
            result = yield _AblatedStatistic(self.factors, statistic)


@dataclass(frozen=True)
class _AblatedStatistic(Statistic):
    """Statistic wrapper that excludes all terms involving the given factors."""

    factors: tuple[int, ...]
    statistic: Statistic

    @property
    def needs_bins(self) -> bool:
        return self.statistic.needs_bins

    def measure(self, block: Block) -> np.ndarray:
        (partial_sum,) = self.statistic.measure_together(
            [self.statistic], _AblatedBlock(block, self.factors)
        )
        return partial_sum

    def conclude(self, total: np.ndarray, rows: int) -> object:
        return self.statistic.conclude(total, rows)


class _AblatedBlock(Block):
    """A block that excludes the given factors, slicing its terms and their products from the full block."""

    def __init__(self, full_block: Block, factors: Sequence[int]):
        self._whole = full_block
        self._kept = full_block.design.free_of(factors)
        bins = None if full_block.bins is None else full_block.bins[self._kept]
        super().__init__(
            full_block.line_ids,
            full_block.labels,
            full_block.examples,
            bins,
            full_block.design.without(factors),
        )

    @cached_property
    def terms(self) -> np.ndarray:
        return self._whole.terms[self._kept]

    @cached_property
    def products(self) -> np.ndarray:
        return self._whole.products[np.ix_(self._kept, self._kept)]
