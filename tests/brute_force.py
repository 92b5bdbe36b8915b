"""Single-machine reference implementations used to verify the library's results."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache

import numpy as np
import pandas as pd

from furlong.queries.features_sql import (
    CONVERTED_CARDS_SQL,
    SPLIT_HISTORY_SQL,
    STRATIFIED_FOLDS_SQL,
)
from furlong.schemas import NUMERIC_FEATURES
from tests.comparing import run_sql

Preprocessor = Callable[[pd.DataFrame], np.ndarray]


@cache
def history_of(data_dir: str) -> pd.DataFrame:
    """Return the history features ordered by ``line_id``, with the ``held_out`` and ``fold`` columns."""
    folds_sql = f"select line_id, fold from ({STRATIFIED_FOLDS_SQL})"
    sql = f"select * from ({SPLIT_HISTORY_SQL}) left join ({folds_sql}) using (line_id) order by line_id"
    return run_sql(sql, data_dir).to_pandas()


@cache
def cards_of(data_dir: str) -> pd.DataFrame:
    return run_sql(
        f"select * from ({CONVERTED_CARDS_SQL}) order by line_id", data_dir
    ).to_pandas()


def fit_scaler(train_df: pd.DataFrame, robust: bool = False) -> Preprocessor:
    numeric_df = train_df[list(NUMERIC_FEATURES)]
    fill_value = numeric_df.mean().fillna(0) if robust else -999.0
    imputed = numeric_df.fillna(fill_value).to_numpy()
    q1, median, q3 = np.percentile(imputed, [25, 50, 75], axis=0)
    centre, scale = (
        (median, q3 - q1) if robust else (imputed.mean(axis=0), imputed.std(axis=0))
    )
    scale = np.where(scale > 1e-12, scale, 1)
    return (
        lambda df: (df[list(NUMERIC_FEATURES)].fillna(fill_value).to_numpy() - centre)
        / scale
    )


def add_polynomial_terms(features: np.ndarray) -> np.ndarray:
    left_idx, right_idx = np.triu_indices(features.shape[1])
    return np.hstack([features, features[:, left_idx] * features[:, right_idx]])


def fit_polynomial_features(
    train_df: pd.DataFrame, robust: bool = False, without: Collection[str] = ()
) -> Preprocessor:
    scale = fit_scaler(train_df, robust)
    tracks = sorted(
        set(train_df.hippo_code), key=lambda track: (track is None, track or "")
    )

    def transform(df: pd.DataFrame) -> np.ndarray:
        indicators = [
            [code == track for code in df.hippo_code]
            for track in tracks
            if "hippo_code" not in without
        ]
        indicators += [
            df.deferre == shoeing
            for shoeing in sorted(set(train_df.deferre))
            if "deferre" not in without
        ]
        return add_polynomial_terms(
            np.hstack([scale(df), np.array(indicators, float).T])
        )

    return transform


def fit_preprocessor(
    train_df: pd.DataFrame, robust: bool = False, without: Collection[str] = ()
) -> Preprocessor:
    transform = fit_polynomial_features(train_df, robust, without)
    variance_mask = transform(train_df).var(axis=0) > 0.05
    return lambda df: transform(df)[:, variance_mask]


def ridge(
    train_df: pd.DataFrame, intercept: bool, without: Collection[str] = ()
) -> Preprocessor:
    """Fit a ridge classifier by least squares on an augmented design matrix and return its decision function."""
    preprocess = fit_preprocessor(train_df, without=without)
    features = preprocess(train_df)
    targets = 2.0 * train_df.label.to_numpy() - 1
    feature_mean = features.mean(axis=0) * intercept
    target_mean = targets.mean() * intercept
    augmented = np.vstack([features - feature_mean, np.eye(features.shape[1])])
    weights = np.linalg.lstsq(
        augmented, np.r_[targets - target_mean, np.zeros(features.shape[1])]
    )[0]
    return lambda df: (preprocess(df) - feature_mean) @ weights + target_mean


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array(
        [np.sqrt(((other_points - point) ** 2).sum(axis=1)) for point in points]
    ).reshape(-1, len(other_points))


def argsort_by_distance(distances: np.ndarray) -> np.ndarray:
    """Return each row's column indices sorted by distance, breaking ties by index."""
    return np.argsort(distances.round(9), axis=1, kind="stable")


def roc_area(scored_df: pd.DataFrame) -> float:
    ranks = scored_df.score.rank().to_numpy()
    is_positive = scored_df.label.to_numpy() == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def to_cluster_sets(labels) -> set[frozenset]:
    """Convert cluster labels to sets of indices, so that comparisons are invariant to label permutation."""
    labels = np.asarray(labels)
    return {
        frozenset(np.flatnonzero(labels == label).tolist())
        for label in np.unique(labels)
    }
