"""k-nearest neighbours (k-NN) classification of runners."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.learning.descent import second_moments
from furlong.learning.design import Design
from furlong.learning.examples import Examples
from furlong.learning.interfaces import GroupInfo
from furlong.learning.metrics import (
    COORDINATE_METRICS,
    EMBEDDED_METRICS,
    METRICS,
    WHITENED_METRICS,
    BOOLEAN_METRICS,
    PairwiseDistances,
    embed,
)
from furlong.learning.passes import Block, FitGenerator, Statistic
from furlong.operators.arrow import ArrowRows, split_by_keys
from furlong.operators.bounded import broadcast_model, create_local_df
from furlong.operators.cells import RowFilter, Vectoriser
from furlong.operators.neighbours import EXACT, RANKING_KEY, nearest_neighbours
from furlong.operators.skew import broadcast_or_salted_join, first_per_key
from furlong.operators.unions import union_all
from furlong.schemas import FEATURES
from furlong.session import pin

# On design vectors, approximate search at this reach gives the same vote as exact search 96-98% of the time.
REACH = 0.3


@dataclass(frozen=True)
class NeighbourModel:
    """The parameters of a k-NN model. Its training rows are stored separately."""

    k: int
    metric: str
    inverse_deviation: np.ndarray | None = None
    axes: np.ndarray | None = None

    threshold = 0.5


@dataclass(frozen=True)
class Neighbours:
    """A k-NN estimator. The score is the fraction of positive labels among the ``k`` nearest training rows."""

    k: int = 3
    metric: str = "euclidean"

    needs_bins = False

    def __post_init__(self) -> None:
        if self.k < 1 or METRICS.get(self.metric) is None:
            raise ValueError(
                f"cannot vote among {self.k} neighbours by the distance {self.metric!r}"
            )

    def fit(self, group: GroupInfo) -> FitGenerator:
        """Fit the group's model. Only whitened metrics need a pass over the data."""
        whitening = (yield _Whitening()) if self.metric in WHITENED_METRICS else ()
        return NeighbourModel(self.k, METRICS[self.metric], *whitening)


class _Whitening(Statistic):
    """The terms' inverse standard deviations and whitening matrix, computed from their sample covariance."""

    def measure(self, block: Block) -> np.ndarray:
        return second_moments(block)

    def conclude(self, total: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        sums = total[-1, :-1]
        covariance = (total[:-1, :-1] - np.outer(sums, sums) / rows) / max(rows - 1, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        nonzero = eigenvalues > 1e-10 * eigenvalues.max(initial=0)
        return np.diag(covariance) ** -0.5, eigenvectors[:, nonzero] / np.sqrt(
            eigenvalues[nonzero]
        )


def cumulative_neighbour_votes(
    query_df: DataFrame,
    train_df: DataFrame,
    designs: Sequence[Design],
    models: Mapping[int, NeighbourModel],
    metrics: Mapping[int, Collection[str]],
    carry: Sequence[str],
    reach: float = REACH,
    keep: RowFilter = pin,
) -> DataFrame:
    """Return the running count of positive labels (``votes``) per query, ``metric`` and ``neighbour_no``.

    Both DataFrames hold converted features and a ``group`` column that indexes designs, models and metrics.
    Metrics with a Euclidean embedding are searched in that space with the given ``reach``. The others use exact
    search: boolean metrics over the distinct nonzero masks, and the rest over all cells of training rows.
    """
    search = _NeighbourSearch(query_df, train_df, designs, models, carry, keep)
    vote_dfs = []
    for family in EMBEDDED_METRICS, BOOLEAN_METRICS, COORDINATE_METRICS:
        group_metrics = {
            group: names
            for group in models
            if (names := [name for name in family if name in metrics[group]])
        }
        if group_metrics and family is EMBEDDED_METRICS:
            vote_dfs.append(search.embedded(group_metrics, reach))
        elif group_metrics:
            vote_dfs.append(
                search.exhaustive(group_metrics, by_mask=family is BOOLEAN_METRICS)
            )
    return union_all(vote_dfs)


class _NeighbourSearch:
    """Nearest-neighbour joins on design vectors. Results include ``group`` and ``metric`` columns."""

    def __init__(
        self,
        query_df: DataFrame,
        train_df: DataFrame,
        designs: Sequence[Design],
        models: Mapping[int, NeighbourModel],
        carry: Sequence[str],
        keep: RowFilter,
    ):
        self._sides = [
            side.withColumn("id", F.col("line_id")) for side in (query_df, train_df)
        ]
        self._shared = broadcast_model(query_df.sparkSession, (designs, models))
        self._width = max(design.width for design in designs)
        self._k = max(model.k for model in models.values())
        self._join = partial(nearest_neighbours, k=self._k, carry=carry, keep=keep)

    def embedded(
        self, group_metrics: Mapping[int, Sequence[str]], reach: float
    ) -> DataFrame:
        """Search a separate Euclidean embedding for each (group, metric) pair."""
        shared = self._shared
        spaces = [
            (group, metric)
            for group, names in group_metrics.items()
            for metric in names
        ]

        def embed_rows(space: int, rows: ArrowRows) -> np.ndarray:
            group, metric = spaces[space]
            model = shared.value[1][group]
            return embed(
                metric,
                _design_vectors(shared, group, rows),
                model.inverse_deviation,
                model.axes,
            )

        lookup_df = self._names(
            [(space, 0, group, metric) for space, (group, metric) in enumerate(spaces)]
        )
        sides = [
            broadcast_or_salted_join(
                side, lookup_df.select("group", "space"), ["group"]
            )
            for side in self._sides
        ]
        vectoriser = Vectoriser(FEATURES, self._width, embed_rows)
        return _accumulate_and_label_votes(
            self._join(*sides, vectoriser, reach=reach, toll=reach < EXACT), lookup_df
        )

    def exhaustive(
        self, group_metrics: Mapping[int, Sequence[str]], by_mask: bool
    ) -> DataFrame:
        """Run a brute-force search, computing all of a group's metrics in one scan of each cell."""
        shared = self._shared

        def compute_distances(
            group: int, query_vectors: np.ndarray, train_vectors: np.ndarray
        ) -> list[np.ndarray]:
            distances = PairwiseDistances(
                query_vectors, train_vectors, group_metrics[group]
            )
            return [distances[metric] for metric in group_metrics[group]]

        query_df, train_df = (
            side.filter(F.col("group").isin(*group_metrics)).withColumn(
                "space", F.col("group")
            )
            for side in self._sides
        )
        train_df = self._first_per_mask(train_df) if by_mask else train_df
        vectoriser = Vectoriser(FEATURES, self._width, partial(_design_vectors, shared))
        neighbours_df = self._join(
            query_df,
            train_df,
            vectoriser,
            reach=np.inf,
            further_metrics=compute_distances,
        )
        lookup_rows = [
            (group, index, group, name)
            for group, names in group_metrics.items()
            for index, name in enumerate(names, 1)
        ]
        return _accumulate_and_label_votes(neighbours_df, self._names(lookup_rows))

    def _first_per_mask(self, train_df: DataFrame) -> DataFrame:
        """Keep the first ``k`` rows per nonzero mask, since rows with equal masks tie under every boolean metric."""
        shared = self._shared
        projected_df = train_df.select("space", "id", "label", *FEATURES)

        def add_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for (group,), rows in split_by_keys(batch, "space"):
                    masks = np.packbits(
                        _design_vectors(shared, group, rows) != 0, axis=1
                    )
                    yield rows.append_column(
                        "mask", pa.array(map(bytes, masks), pa.binary())
                    )

        masked_df = projected_df.mapInArrow(
            add_masks, projected_df.schema.toNullable().add("mask", "binary")
        )
        return first_per_key(
            masked_df, ["space", "mask"], ["id"], self._k, "copy"
        ).drop("copy")

    def _names(self, rows: list[tuple]) -> DataFrame:
        return create_local_df(
            self._sides[0].sparkSession,
            rows,
            "space long, metric int, group long, name string",
        )


def _design_vectors(shared: Broadcast, group: int, rows: ArrowRows) -> np.ndarray:
    return np.ascontiguousarray(
        shared.value[0][group].terms(Examples.from_arrow(rows)).T
    )


def _accumulate_and_label_votes(
    neighbours_df: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Add a running vote count, and resolve the space and metric indices to the group and metric name."""
    window = Window.partitionBy(RANKING_KEY).orderBy("neighbour_no")
    votes_df = neighbours_df.withColumn(
        "votes",
        F.sum("neighbour_label").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        broadcast_or_salted_join(votes_df, lookup_df, ["space", "metric"])
        .drop("space", "metric")
        .withColumnRenamed("name", "metric")
    )
