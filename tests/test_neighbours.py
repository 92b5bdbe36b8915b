"""Test runner similarity search and k-NN classification against brute-force search."""

from functools import partial

import numpy as np
import pytest
from furlong.jobs.training import TrainingOptions
from furlong.learning import neighbours as voting
from furlong.learning.metrics import (
    COORDINATE_METRICS,
    EMBEDDED_METRICS,
    BOOLEAN_METRICS,
    PairwiseDistances,
    embed,
)
from furlong.learning.models import fit_models
from furlong.operators.neighbours import nearest_neighbours
from furlong.plans.features import split_features
from furlong.plans.splits import BY_SPECIALITY
from furlong.sources.tables import read_table
from tests.brute_force import (
    cards_of,
    pairwise_distances,
    history_of,
    argsort_by_distance,
    fit_preprocessor,
    fit_scaler,
)


def iter_card_distances(data_dir):
    """Yield each speciality's cards, its candidates, and the distances between them."""
    cards = cards_of(data_dir)
    for specialite, candidates in (
        history_of(data_dir).query("not held_out").groupby("specialite")
    ):
        speciality_cards = cards[cards.specialite == specialite]
        scale = fit_scaler(candidates)
        yield speciality_cards, candidates, pairwise_distances(
            scale(speciality_cards), scale(candidates)
        )


def neighbour_labels(train_rows, query_rows):
    """Return all training labels for each query row, ordered by ascending distance."""
    preprocess = fit_preprocessor(train_rows)
    return train_rows.label.to_numpy()[
        argsort_by_distance(
            pairwise_distances(preprocess(query_rows), preprocess(train_rows))
        )
    ]


def test_knn_scores_approximate_brute_force_for_every_metric_across_many_cells(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(
        voting, "nearest_neighbours", partial(nearest_neighbours, cell_rows=256)
    )
    metrics = *EMBEDDED_METRICS, *BOOLEAN_METRICS, *COORDINATE_METRICS
    features_df = split_features(
        read_table(spark, medium_dir, "runner_history").where("specialite = 'plat'")
    )
    estimators = {metric: voting.Neighbours(3, metric) for metric in metrics}
    fitted = fit_models(
        features_df.where("not held_out"), BY_SPECIALITY, lambda _: estimators
    )
    scored = (
        fitted.score(features_df.where("held_out"), ["line_id"])
        .toPandas()
        .sort_values("line_id")
    )

    history = history_of(medium_dir).query("specialite == 'plat'")
    train_rows = history.query("not held_out")
    holdout_rows = history.query("held_out")
    assert len(train_rows) > 8 * 256
    queries, candidates = map(fit_preprocessor(train_rows), (holdout_rows, train_rows))
    model = fitted.models["plat",]["mahalanobis"]
    matrices = PairwiseDistances(queries, candidates)
    for metric in metrics:
        if metric in EMBEDDED_METRICS:
            query_embeddings, candidate_embeddings = (
                embed(metric, vectors, model.inverse_deviation, model.axes)
                for vectors in (queries, candidates)
            )
            matrix = (candidate_embeddings**2).sum(
                axis=1
            ) - 2 * query_embeddings @ candidate_embeddings.T
            min_match_rate = 0.9
        else:
            matrix = matrices[metric].astype(float)
            min_match_rate = 0.995
        expected, actual = (
            train_rows.label.to_numpy()[argsort_by_distance(matrix)[:, :3]].mean(
                axis=1
            ),
            scored[scored.model == metric],
        )
        assert np.isclose(actual.score, expected).mean() >= min_match_rate, metric
        accuracies = [
            ((np.asarray(scores) > 0.5) == holdout_rows.label).mean()
            for scores in (actual.score, expected)
        ]
        assert accuracies[0] == pytest.approx(accuracies[1], abs=0.01), metric


def test_distance_matrices_match_metric_definitions():
    rng = np.random.default_rng(0)
    queries, candidates = (rng.integers(-2, 3, (count, 12)) * 0.7 for count in (4, 300))

    def compute_reference_distances(u, v):
        both, only_u, only_v, neither = (
            np.sum(((u != 0) == a) & ((v != 0) == b)) for a in (1, 0) for b in (1, 0)
        )
        mismatch = u != v
        return {
            "euclidean": np.linalg.norm(u - v),
            "manhattan": np.abs(u - v).sum(),
            "chebyshev": np.abs(u - v).max(),
            "hamming": mismatch.mean(),
            "canberra": (
                np.abs(u - v)[mismatch] / (np.abs(u) + np.abs(v))[mismatch]
            ).sum(),
            "braycurtis": np.abs(u - v).sum() / np.abs(u + v).sum(),
            "cosine": 1 - u @ v / np.linalg.norm(u) / np.linalg.norm(v),
            "correlation": 1 - np.corrcoef(u, v)[0, 1],
            "matching": (only_u + only_v) / 12,
            "jaccard": (only_u + only_v) / (12 - neither),
            "kulsinski": (only_u + only_v - both + 12) / (only_u + only_v + 12),
            "russellrao": (12 - both) / 12,
            "yule": 2 * only_u * only_v / (both * neither + only_u * only_v or 1),
        }

    expected = [
        [compute_reference_distances(u, v) for v in candidates] for u in queries
    ]
    matrices = PairwiseDistances(queries, candidates)
    for metric in expected[0][0]:
        if metric in EMBEDDED_METRICS:
            matrix = pairwise_distances(
                embed(metric, queries), embed(metric, candidates)
            )
            matrix = matrix if metric == "euclidean" else matrix**2 / 2
        else:
            matrix = matrices[metric]
        np.testing.assert_allclose(
            matrix, [[pair[metric] for pair in row] for row in expected], 1e-5, 1e-6
        )
