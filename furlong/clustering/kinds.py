"""Cluster each point set with the hyperparameters configured for its kind."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.clustering.comparison import METHODS
from furlong.clustering.sets import PointSets
from furlong.operators.unions import union_all
from furlong.session import run_concurrently, pin


class ClusteringSettings(NamedTuple):
    """Hyperparameters for the clustering methods; the defaults apply to sets of unknown kind."""

    clusters: int = 3
    neighbours: int = 3
    radius: float = 0.3
    quantile: float = 0.3
    preference: float = -200.0
    steepness: float = 0.05
    min_cluster_share: float = 0.1


KIND_SETTINGS = {
    "rings": ClusteringSettings(2, 3, 0.3, 0.2, -240.0, 0.08, 0.1),
    "arcs": ClusteringSettings(2, 3, 0.3, 0.3, -220.0, 0.1, 0.1),
    "varied": ClusteringSettings(3, 2, 0.18, 0.3, -200.0, 0.01, 0.2),
    "stretched": ClusteringSettings(3, 2, 0.15, 0.3, -200.0, 0.1, 0.2),
    "blobs": ClusteringSettings(3, 3, 0.3, 0.3, -200.0, 0.1, 0.2),
}

_SETTINGS_BY_METHOD = {
    "affinity": ("preference",),
    "meanshift": ("quantile",),
    "average_linkage": ("clusters", "neighbours"),
    "dbscan": ("radius",),
    "hdbscan": (),
    "optics": ("steepness", "min_cluster_share"),
}


def cluster_by_kind(
    method: str,
    point_sets: PointSets,
    kinds_df: DataFrame,
    settings: Mapping[str, ClusteringSettings] = KIND_SETTINGS,
    **overrides: float,
) -> DataFrame:
    """Run a clustering method with the settings for each set's kind; ``overrides`` apply to all sets.

    ``kinds_df`` maps each ``set_id`` to a ``kind``. Sets whose kind is missing, null or not an exact key of
    ``settings`` use the defaults. Kinds that resolve to the same parameters for the method run as one group.
    """

    def resolve_params(kind_settings: ClusteringSettings) -> tuple:
        return tuple(
            (
                {
                    name: getattr(kind_settings, name)
                    for name in _SETTINGS_BY_METHOD.get(method, ("clusters",))
                }
                | overrides
            ).items()
        )

    kinds_by_params = defaultdict(list, {resolve_params(ClusteringSettings()): [""]})
    for kind, kind_settings in settings.items():
        kinds_by_params[resolve_params(kind_settings)].append(kind)
    known_kinds_df = kinds_df.filter(F.col("kind").isin(list(settings)))
    set_kinds_df = pin(
        point_sets.points.select("set_id")
        .distinct()
        .join(known_kinds_df, "set_id", "left")
        .fillna("", ["kind"])
    )

    def cluster_group(params: tuple) -> DataFrame:
        return METHODS[method](
            point_sets.only(
                set_kinds_df.filter(F.col("kind").isin(kinds_by_params[params]))
            ),
            **dict(params),
        )

    return union_all(
        run_concurrently(
            kinds_df.sparkSession,
            *[partial(cluster_group, params) for params in kinds_by_params],
        )
    )
