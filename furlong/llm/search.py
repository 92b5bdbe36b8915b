"""Exact top-k inner product search as a Voronoi nearest-neighbour join (Lu et al., 2012).

An extra coordinate maps all candidates onto a sphere, where a higher inner product means a smaller distance.
Queries and candidates are assigned to the cell of their nearest pivot. Per-cell statistics bound the distance
from any query in a cell to its neighbours, and a candidate is replicated only to the cell groups where it could
be a neighbour. Groups are split into tiles of bounded size, each searched by matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm.frames import prepare_workers
from furlong.llm.texts import lengths_to_offsets, extend_hash, segment_positions
from furlong.operators.arrow import ArrowRows, values
from furlong.operators.bounded import broadcast_model
from furlong.operators.skew import first_per_key, group_for_compute
from furlong.session import pin

MAX_PIVOTS = 1_024
QUERIES_PER_TILE = 4_096
CANDIDATES_PER_TILE = 8_192

_SAMPLE_PER_PIVOT = 8
_LLOYD_STEPS = 5
_ROWS_PER_PRODUCT = 256

# Tolerance for rounding error in distances (which lie between 0 and 2), so ties at the bound are never pruned.
_SLACK = 1e-6


def quantise_vector(vector_col: str, scale: int) -> Column:
    """Quantise each component x to floor(scale * x); null if the vector is null or has a null or non-finite value."""
    components = F.col(vector_col).cast("array<double>")
    is_valid = F.forall(
        components, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    limit = F.lit(math.nextafter(2.0**63, 0))
    return F.when(
        is_valid,
        F.transform(
            components, lambda x: F.floor(F.greatest(F.least(x * scale, limit), -limit))
        ),
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    its own id. Ties are broken by the smaller id, and a query gets all candidates if there are fewer
    than ``k``. Rows with a null id, vector or component are dropped; duplicate ids keep the smallest
    vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range. The result is
    empty if either input is empty.
    """
    tile_matches = group_for_compute(
        build_search_tiles(queries, candidates, k), ["tile"]
    ).applyInArrow(
        lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
    )
    ranked = first_per_key(
        tile_matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def build_search_tiles(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Replicate queries and candidates to their search tiles, returning vec_id, vector, is_query and tile."""
    spark = queries.sparkSession
    prepare_workers(spark)
    vectors = pin(
        _prepare_vectors(queries, True).union(_prepare_vectors(candidates, False))
    )
    space = broadcast_model(spark, _PivotSpace.fitted_to(vectors))
    assigned = pin(
        vectors.mapInArrow(
            lambda batches: map(space.value.place, batches), _PivotSpace.PLACED
        )
    )
    router = broadcast_model(
        spark, _TileRouter.derived_from(assigned, space.value.pivots, k)
    )
    return assigned.mapInArrow(
        lambda batches: router.value.deal(batches),
        "vec_id long, vector array<long>, is_query boolean, tile long",
    )


@dataclass(frozen=True)
class _PivotSpace:
    """The mapping of vectors onto the unit sphere, and the pivots that partition it into cells."""

    dimensions: int
    radius: float
    pivots: np.ndarray

    PLACED = (
        "vec_id long, vector array<long>, is_query boolean, cell long, distance double"
    )

    @classmethod
    def fitted_to(cls, rows: DataFrame) -> _PivotSpace:
        """Fit pivots with k-means on a sample. They affect only the amount of replication, never the result."""
        squared_norm = F.expr(
            "if(is_query, null, aggregate(vector, 0d, (sum, x) -> sum + pow(x, 2)))"
        )
        num_candidates, max_squared_norm, width = rows.agg(
            F.count_if(~F.col("is_query")), F.max(squared_norm), F.max(F.size("vector"))
        ).first()
        space = cls(
            width or 0,
            math.sqrt(max_squared_norm or 1.0),
            np.zeros((1, (width or 0) + 1)),
        )
        if not num_candidates:
            return space
        num_pivots = min(math.isqrt(num_candidates), MAX_PIVOTS)
        sample = (
            rows.filter("not is_query")
            .orderBy(F.xxhash64("vec_id"))
            .limit(num_pivots * _SAMPLE_PER_PIVOT)
        )
        points = space.lift(sample.toArrow())
        pivots = points[:num_pivots]
        for _ in range(_LLOYD_STEPS):
            cell_ids, _ = _find_nearest_pivot(points, pivots)
            pivots = np.array(
                [
                    points[cell_ids == cell_id].mean(axis=0)
                    for cell_id in np.unique(cell_ids)
                ]
            )
        return cls(space.dimensions, space.radius, pivots)

    def lift(self, rows: ArrowRows) -> np.ndarray:
        """Normalise queries; scale candidates by ``radius`` and append the coordinate that gives them unit norm."""
        vectors = _to_vector_matrix(rows, self.dimensions).astype(float)
        is_query = values(rows, "is_query")
        vectors /= np.where(
            is_query, np.maximum(np.linalg.norm(vectors, axis=1), 1), self.radius
        )[:, None]
        extra_coordinate = (
            np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0)) * ~is_query
        )
        return np.column_stack([vectors, extra_coordinate])

    def place(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Append each row's cell and its distance to that cell's pivot."""
        cell_ids, distances = _find_nearest_pivot(self.lift(rows), self.pivots)
        return rows.append_column("cell", pa.array(cell_ids)).append_column(
            "distance", pa.array(distances)
        )


@dataclass(frozen=True)
class _TileRouter:
    """Routes rows to tiles. A group's tiles are the cross product of its query blocks and candidate blocks.

    ``least_distance[group, cell]`` is the minimum distance from its pivot at which the group needs a candidate.
    """

    group_of_cell: np.ndarray
    least_distance: np.ndarray
    query_blocks: np.ndarray
    candidate_blocks: np.ndarray

    @classmethod
    def derived_from(
        cls, assigned: DataFrame, pivots: np.ndarray, k: int
    ) -> _TileRouter:
        """Build a router from per-cell statistics: row count, radius, and the candidates nearest the pivot."""
        sizes, radii = np.zeros((2, 2, len(pivots)))
        for row in (
            assigned.groupBy("is_query", "cell")
            .agg(F.count("*"), F.max("distance"))
            .collect()
        ):
            sizes[int(row.is_query), row.cell], radii[int(row.is_query), row.cell] = (
                row[2:]
            )
        (candidate_counts, query_counts), (candidate_radius, query_radius) = (
            sizes,
            radii,
        )
        candidate_distances = assigned.filter("not is_query").select("cell", "distance")
        nearest = first_per_key(
            candidate_distances, ["cell"], ["distance"], k + 1, "place"
        ).toArrow()
        cell_ids = values(nearest, "cell")
        distances = values(nearest, "distance")
        pivot_distances = _pivot_distances(pivots, pivots)
        # Use k + 1 candidates, since one of them may be the query itself.
        kth_distances = [
            (
                np.partition(row[cell_ids] + distances, k)[k]
                if len(cell_ids) > k
                else np.inf
            )
            for row in pivot_distances
        ]
        search_radius = query_radius + np.array(kth_distances)
        lower_bounds = (
            pivot_distances - (query_radius + search_radius + _SLACK)[:, None]
        )
        groups = _group_neighbouring_cells(pivot_distances, query_counts)
        group_of_cell = np.zeros(len(pivots), int)
        for group_id, cells in enumerate(groups):
            group_of_cell[cells] = group_id
        lower_bounds = np.array(
            [lower_bounds[cells].min(axis=0) for cells in groups]
        ).reshape(-1, len(pivots))
        query_blocks = np.ceil(
            [query_counts[cells].sum() / QUERIES_PER_TILE for cells in groups]
        )
        candidate_blocks = np.ceil(
            (candidate_radius >= lower_bounds) @ candidate_counts / CANDIDATES_PER_TILE
        )
        return cls(
            group_of_cell,
            lower_bounds,
            query_blocks.astype(int),
            candidate_blocks.astype(int),
        )

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate queries to their group's candidate blocks, and candidates to the query blocks that need them."""
        tile_offsets = lengths_to_offsets(self.query_blocks * self.candidate_blocks)
        for batch in batches:
            ids, is_query, cell_ids, distances = (
                values(batch, name)
                for name in ("vec_id", "is_query", "cell", "distance")
            )
            id_hashes = (
                extend_hash(np.zeros(len(ids), np.uint64), ids) >> np.uint64(1)
            ).astype(np.int64)
            rows = batch.select(["vec_id", "vector", "is_query"])
            for group in np.flatnonzero(self.candidate_blocks):
                height = self.query_blocks[group]
                width = self.candidate_blocks[group]
                first_tile = tile_offsets[group]
                query_idx = np.flatnonzero(
                    is_query & (self.group_of_cell[cell_ids] == group)
                )
                candidate_idx = np.flatnonzero(
                    ~is_query & (distances >= self.least_distance[group, cell_ids])
                )
                yield from _replicate_to_tiles(
                    rows.take(query_idx),
                    first_tile + id_hashes[query_idx] % height * width,
                    range(width),
                )
                yield from _replicate_to_tiles(
                    rows.take(candidate_idx),
                    first_tile + id_hashes[candidate_idx] % width,
                    range(0, height * width, width),
                )


def _prepare_vectors(rows: DataFrame, is_query: bool) -> DataFrame:
    non_null = rows.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    typed = non_null.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return (
        typed.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("is_query", F.lit(is_query))
    )


def _replicate_to_tiles(
    rows: pa.RecordBatch, base_tiles: np.ndarray, offsets: range
) -> Iterator[pa.RecordBatch]:
    return (
        rows.append_column("tile", pa.array(base_tiles + offset))
        for offset in (offsets if len(rows) else ())
    )


def _group_neighbouring_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray
) -> list[np.ndarray]:
    """Greedily pack neighbouring cells that have queries into groups of about one query block each."""
    remaining = np.flatnonzero(query_counts)
    groups = []
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        group_size = max(
            np.searchsorted(
                np.cumsum(query_counts[remaining]), QUERIES_PER_TILE, side="right"
            ),
            1,
        )
        groups.append(remaining[:group_size])
        remaining = remaining[group_size:]
    return groups


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top k + 1 candidates for each query in a tile, with self-matches then removed."""
    queries = tile.filter(pc.field("is_query"))
    candidates = tile.filter(~pc.field("is_query")).sort_by("vec_id")
    query_ids = values(queries, "vec_id")
    candidate_ids = values(candidates, "vec_id")
    width = pc.max(pc.list_value_length(tile["vector"])).as_py()
    query_matrix = _to_vector_matrix(queries, width)
    candidate_matrix = _to_vector_matrix(candidates, width)
    score_bound = (
        width
        * int(np.abs(query_matrix).max(initial=0))
        * int(np.abs(candidate_matrix).max(initial=0))
    )
    exact_dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    query_matrix = query_matrix.astype(exact_dtype)
    candidate_matrix = candidate_matrix.T.astype(exact_dtype)
    top_n = min(k + 1, len(candidate_ids))
    matches = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(query_matrix) if top_n else 0, _ROWS_PER_PRODUCT):
        scores = query_matrix[start : start + _ROWS_PER_PRODUCT] @ candidate_matrix
        if exact_dtype is object:
            scores = np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
        query_idx, candidate_idx = np.nonzero(
            scores >= np.partition(scores, -top_n, axis=1)[:, -top_n, None]
        )
        pair_scores = scores[query_idx, candidate_idx].astype(np.int64)
        top_idx = np.lexsort((candidate_idx, ~pair_scores, query_idx))[
            segment_positions(np.bincount(query_idx)) < top_n
        ]
        matches.append(
            np.array(
                [
                    query_ids[start + query_idx[top_idx]],
                    candidate_ids[candidate_idx[top_idx]],
                    pair_scores[top_idx],
                ]
            )
        )
    columns = np.concatenate(matches, axis=1)
    return pa.table(
        list(columns[:, columns[0] != columns[1]]), ["query_id", "vec_id", "score"]
    )


def _to_vector_matrix(rows: ArrowRows, width: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ pivots.T
        + np.square(pivots).sum(axis=1)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _find_nearest_pivot(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    chunks = np.array_split(points, len(points) // _ROWS_PER_PRODUCT + 1)
    cell_ids = np.concatenate(
        [_pivot_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    )
    return cell_ids, np.linalg.norm(points - pivots[cell_ids], axis=1)
