"""Hinge-loss baseline and k-means clustering on degree-2 polynomial features of the raw measures."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from furlong.learning.design import CONSTANT_FACTOR, RescaledDesign, Scaling
from furlong.learning.linear import Linear
from furlong.learning.models import ModelSet
from furlong.learning.training import TrainingSession
from furlong.operators.bounded import create_local_df
from furlong.operators.skew import limit_partition_rows
from furlong.operators.unions import union_with_source
from furlong.plans.features import (
    degree_two_terms,
    labelled_features,
    filter_specialities,
    split_features,
    filter_complete_measures,
)
from furlong.plans.splits import BY_SPECIALITY, SEED
from furlong.schemas import MEASURES, NUMERIC_FEATURES
from furlong.session import cached, pin

STUDIED_SPECIALITY = "trot_attele"

# Each vector is about 1 KB, and k-means caches all of a task's vectors as a single block.
VECTORS_PER_TASK = 50_000

_KMEANS_ATTEMPTS = 10
_CLUSTERED_SCHEMA = "line_id long, held_out boolean, cluster int, sq_distance double, holdout_score double"


def run_hinge_baseline(
    history: DataFrame, cards: DataFrame, specialite: str = STUDIED_SPECIALITY
) -> DataFrame:
    """Fit a linear hinge-loss model on min-max scaled polynomial features, then score holdout rows and race cards."""
    runners = split_features(_filter_complete_runners(history, specialite))
    with TrainingSession(runners.filter("not held_out"), BY_SPECIALITY) as training:
        for group in training.groups:
            mins, maxs = (
                stat.toArray() for stat in _summarise_terms(training.rows, "min", "max")
            )
            group.design = _build_measure_design(mins, maxs - mins)
        estimators = {
            group.key: {"hinge": Linear("hinge")}
            for group in training.groups
            if group.has_both_labels
        }
        model_set = ModelSet(
            BY_SPECIALITY, training.learn_designs(), training.fit(estimators)
        )
    cards = labelled_features(_filter_complete_runners(cards, specialite)).drop("label")
    scoring_dfs = {"holdout": runners.filter("held_out"), "card": cards}
    return model_set.score(
        union_with_source(scoring_dfs, "source"), ["source", "line_id", "label"]
    ).drop("model", "leaf")


def runner_clusters(
    history: DataFrame, clusters: int = 3, specialite: str = STUDIED_SPECIALITY
) -> DataFrame:
    """Cluster runners with k-means on standardised polynomial features, and score the holdout set."""
    runners = split_features(_filter_complete_runners(history, specialite))
    train_df = runners.filter("not held_out")
    if len(train_df.select(*MEASURES).distinct().take(clusters)) < clusters:
        return create_local_df(history.sparkSession, [], _CLUSTERED_SCHEMA)
    count, mean, sample_variance = _summarise_terms(
        train_df, "count", "mean", "variance"
    )
    design = _build_measure_design(
        mean.toArray(), np.sqrt(sample_variance.toArray() * (count - 1) / count)
    )
    runners = limit_partition_rows(runners, "line_id", VECTORS_PER_TASK)
    vectors = ModelSet(BY_SPECIALITY, {(specialite,): design}, {}).vectors(
        runners, ["line_id", "held_out"]
    )
    centres = _kmeans_centres(vectors.filter("not held_out"), clusters)

    def squared_distance(centre: np.ndarray) -> Column:
        squared_diffs = F.zip_with(
            "features", F.lit(centre), lambda x, c: (x - c) * (x - c)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    distances = [
        F.struct(
            squared_distance(centre).alias("sq_distance"),
            F.lit(cluster).alias("cluster"),
        )
        for cluster, centre in enumerate(centres)
    ]
    nearest_df = vectors.withColumn("nearest", F.array_min(F.array(*distances)))
    assignments_df = pin(
        nearest_df.select(
            "line_id", "held_out", "nearest.cluster", "nearest.sq_distance"
        )
    )
    holdout_cost = (
        assignments_df.filter("held_out").agg(F.sum("sq_distance")).first()[0]
    )
    return assignments_df.withColumn("holdout_score", F.lit(-holdout_cost))


def _filter_complete_runners(runners: DataFrame, specialite: str) -> DataFrame:
    return filter_complete_measures(filter_specialities(runners, [specialite]))


def _summarise_terms(rows: DataFrame, *metrics: str) -> Row:
    terms_df = rows.select(array_to_vector(degree_two_terms(MEASURES)).alias("terms"))
    return terms_df.agg(Summarizer.metrics(*metrics).summary(F.col("terms"))).first()[0]


def _build_measure_design(centre: np.ndarray, scale: np.ndarray) -> RescaledDesign:
    """Build a design with the same terms as `degree_two_terms`, centred and scaled."""
    factors = [NUMERIC_FEATURES.index(name) for name in MEASURES]
    pairs = [
        (factor, CONSTANT_FACTOR) for factor in [CONSTANT_FACTOR, *factors]
    ] + list(combinations_with_replacement(factors, 2))
    zeros = np.zeros(len(NUMERIC_FEATURES))
    identity_scaling = Scaling(fill=zeros, centre=zeros, scale=zeros + 1)
    return RescaledDesign(
        identity_scaling,
        *np.transpose(pairs),
        [None] * len(pairs),
        centre,
        np.where(scale > 0, scale, 1),
    )


def _kmeans_centres(vectors: DataFrame, clusters: int) -> list[np.ndarray]:
    """Return the k-means cluster centres, retrying with a new seed in the rare case that a cluster is empty."""
    with cached(
        vectors.select(array_to_vector("features").alias("features"))
    ) as features_df:
        for attempt in range(_KMEANS_ATTEMPTS):
            model = KMeans(
                k=clusters, seed=SEED + attempt, maxIter=300, tol=0.02, solver="block"
            ).fit(features_df)
            if np.count_nonzero(model.summary.clusterSizes) == clusters:
                return model.clusterCenters()
    raise RuntimeError(
        f"k-means found no {clusters} clusters in {_KMEANS_ATTEMPTS} attempts"
    )
