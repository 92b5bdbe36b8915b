"""Fitted models per group, and batch inference on runners."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.learning.design import Design
from furlong.learning.examples import Examples
from furlong.learning.interfaces import Estimator, GroupInfo, GroupKey, Model
from furlong.learning.neighbours import (
    REACH,
    NeighbourModel,
    cumulative_neighbour_votes,
)
from furlong.learning.training import ScalingMethod, TrainingSession, with_group_numbers
from furlong.learning.trees import ForestModel
from furlong.operators.arrow import to_list_array, split_by_keys, values
from furlong.operators.bounded import broadcast_model, create_local_df
from furlong.operators.skew import broadcast_or_salted_join
from furlong.operators.unions import union_all
from furlong.plans.scaling import standard_scaling
from furlong.schemas import FEATURES
from furlong.session import ship_package

# Scores are rounded to this many decimals so that identical runners get the same score regardless of batching.
_SCORE_DECIMALS = 11

# Above this many groups, sort each partition by group so that Arrow batches don't split into many small slices.
_MIXED_GROUPS = 8

# Takes a group's models, design matrix and pass-through columns, and yields the output batches.
_EvaluationFn = Callable[
    [Mapping[str, Model], np.ndarray, pa.RecordBatch], Iterable[pa.RecordBatch]
]


@dataclass(frozen=True)
class ModelSet:
    """The feature preprocessing and named models of each group, where ``keys`` are the grouping columns.

    ``rows`` holds the training data, which k-NN models need for inference. Input DataFrames must already have
    their features converted. Rows whose group is not in the set are dropped.
    """

    keys: Sequence[str]
    designs: Mapping[GroupKey, Design]
    models: Mapping[GroupKey, Mapping[str, Model | NeighbourModel]]
    rows: DataFrame | None = None

    def only(self, predicate: Callable[[GroupKey, str], bool]) -> ModelSet:
        """Return the subset of models whose group key and name satisfy ``predicate``."""
        selected = {
            key: {name: model for name, model in models.items() if predicate(key, name)}
            for key, models in self.models.items()
        }
        selected = {key: models for key, models in selected.items() if models}
        return replace(
            self, designs={key: self.designs[key] for key in selected}, models=selected
        )

    def votes(self, key: GroupKey, name: str) -> bool:
        """Return whether the named model is a k-NN model."""
        return isinstance(self.models[key][name], NeighbourModel)

    def sizes(self) -> DataFrame:
        """Return each group's training row count (``n_fit``) and number of design terms (``n_terms``)."""
        widths = F.lit(
            np.array(
                [design.width for design in self.designs.values()] or [0], np.int32
            )
        )
        counts_df = self.rows.groupBy(*self.keys).agg(F.count("*").alias("n_fit"))
        indexed_df = with_group_numbers(counts_df, self.keys, self.designs)
        return indexed_df.withColumn("n_terms", widths[F.col("group")]).drop("group")

    def vectors(self, df: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Return the ``carry`` columns and each row's design vector as ``features``."""

        def append_features(
            _: Mapping, terms: np.ndarray, carried: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            yield carried.append_column(
                "features", to_list_array(terms.T.ravel(), [len(terms)] * len(carried))
            )

        return self._map(df, carry, append_features, "features array<double>")

    def score(
        self, df: DataFrame, carry: Sequence[str], reach: float = REACH
    ) -> DataFrame:
        """Return the ``carry`` columns, ``model``, ``score`` and ``prediction`` for each row and model.

        For single-tree models, ``leaf`` is the row's leaf node.
        """

        def score_batch(
            models: Mapping, terms: np.ndarray, carried: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            for name, model in models.items():
                score = model.score(terms).round(_SCORE_DECIMALS)
                is_tree = isinstance(model, ForestModel) and model.trees == 1
                output_cols = [
                    pa.repeat(name, len(score)),
                    score,
                    (score > model.threshold).astype(np.int32),
                    (
                        model.leaves(terms)[0].astype(np.int32)
                        if is_tree
                        else pa.nulls(len(score), pa.int32())
                    ),
                ]
                yield pa.record_batch(
                    carried.columns + output_cols,
                    [*carry, "model", "score", "prediction", "leaf"],
                )

        non_knn = self.only(lambda key, name: not self.votes(key, name))
        knn = self.only(self.votes)
        scored_dfs = [
            non_knn._map(
                df,
                carry,
                score_batch,
                "model string, score double, prediction int, leaf int",
            )
        ]
        return union_all(
            scored_dfs + ([knn._vote(df, carry, reach)] if knn.models else [])
        )

    def tally(self, df: DataFrame) -> DataFrame:
        """Count labelled ``rows``, positive predictions (``picked``) and ``correct`` ones per group and ``model``.

        Counts are pre-aggregated in each task, so evaluating a hundred candidate models shuffles very little data.
        """
        if self.only(self.votes).models:
            scored_df = self.score(df, [*self.keys, "label"])
            counts_df = scored_df.selectExpr(
                "*",
                "1 as rows",
                "prediction as picked",
                "int(prediction = label) correct",
            )
        else:
            output_ddl = "model string, rows long, picked long, correct long"
            counts_df = self._map(
                df, [*self.keys, "label"], _count_predictions, output_ddl
            )
        agg_exprs = [F.sum(name).alias(name) for name in ("rows", "picked", "correct")]
        return (
            counts_df.groupBy(*self.keys, "model")
            .agg(*agg_exprs)
            .withColumn("accuracy", F.expr("correct / rows"))
        )

    def _map(
        self,
        df: DataFrame,
        carry: Sequence[str],
        evaluate: _EvaluationFn,
        output_ddl: str,
    ) -> DataFrame:
        spark, carry = df.sparkSession, list(carry)
        schema = StructType(
            [df.schema[name] for name in carry] + StructType.fromDDL(output_ddl).fields
        ).toNullable()
        ship_package(spark)
        models_bc = broadcast_model(
            spark,
            [
                (design, dict(self.models.get(key, {})))
                for key, design in self.designs.items()
            ],
        )

        def evaluate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (group,), group_batch in split_by_keys(batch, "group"):
                    design, models = models_bc.value[group]
                    yield from evaluate(
                        models,
                        design.terms(Examples.from_arrow(group_batch)),
                        group_batch.select(carry),
                    )

        required_cols = dict.fromkeys(["group", *carry, *FEATURES])
        indexed_df = with_group_numbers(df, self.keys, self.designs).select(
            *required_cols
        )
        if len(self.designs) > _MIXED_GROUPS:
            indexed_df = indexed_df.sortWithinPartitions("group")
        return indexed_df.mapInArrow(evaluate_partition, schema)

    def _vote(self, df: DataFrame, carry: Sequence[str], reach: float) -> DataFrame:
        """Score the k-NN models from one search per group, using its largest ``k`` and all of its metrics."""
        search_models, metrics, model_params = {}, {}, []
        for group, key in enumerate(self.designs):
            models = self.models[key]
            base_models = [
                model for model in models.values() if model.axes is not None
            ] or list(models.values())
            search_models[group] = replace(
                base_models[0], k=max(model.k for model in models.values())
            )
            metrics[group] = {model.metric for model in models.values()}
            model_params += [
                (group, model.metric, model.k, name) for name, model in models.items()
            ]
        query_df, train_df = (
            with_group_numbers(side, self.keys, self.designs)
            for side in (df, self.rows)
        )
        votes_df = cumulative_neighbour_votes(
            query_df,
            train_df,
            list(self.designs.values()),
            search_models,
            metrics,
            carry,
            reach,
        )
        model_params = create_local_df(
            df.sparkSession,
            model_params,
            "group long, metric string, k int, model string",
        )
        return (
            broadcast_or_salted_join(votes_df, model_params, ["group", "metric"])
            .filter("neighbour_no <= k")
            .groupBy("group", "id", "metric", "model", *carry)
            .agg(F.avg("neighbour_label").alias("score"))
            .selectExpr(
                *carry,
                "model",
                "score",
                f"int(score > {NeighbourModel.threshold}) as prediction",
            )
        )


def fit_models(
    df: DataFrame,
    keys: Sequence[str],
    get_estimators: Callable[[GroupInfo], Mapping[str, Estimator]],
    scaling: ScalingMethod = standard_scaling,
) -> ModelSet:
    """Fit each group's feature preprocessing and estimators on labelled features."""
    with TrainingSession(df, keys, scaling) as training:
        models = training.fit(
            {group.key: get_estimators(group) for group in training.groups}
        )
        return ModelSet(keys, training.learn_designs(), models, training.rows)


def predict_placed(model: Model, terms: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the runners (columns of ``terms``) predicted to place."""
    return model.score(terms).round(_SCORE_DECIMALS) > model.threshold


def _count_predictions(
    models: Mapping, terms: np.ndarray, carried: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    placed = values(carried, "label") == 1
    predictions = [predict_placed(model, terms) for model in models.values()]
    counts = {
        "model": pa.array(list(models), pa.string()),
        "rows": np.full(len(models), len(placed)),
        "picked": np.array([predicted.sum() for predicted in predictions], np.int64),
        "correct": np.array(
            [(predicted == placed).sum() for predicted in predictions], np.int64
        ),
    }
    keys = carried.take(np.zeros(len(models), int))
    yield pa.record_batch(
        keys.columns + list(counts.values()), keys.column_names + list(counts)
    )
