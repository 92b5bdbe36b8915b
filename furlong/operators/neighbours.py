"""Distributed k-nearest-neighbour join.

Candidates are partitioned into cells. A query first searches its home cell. The distance to the k-th neighbour
found there is an upper bound on the true one, so only cells within that distance are probed next. The query is
shuffled once to each region containing such cells, and each region returns only its best matches.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.operators.cell_search import (
    FOUND_COLUMN,
    ROUNDED_DISTANCE,
    TIE_WIDTH,
    CellSearch,
    ExtraMetricsFn,
)
from furlong.operators.cells import (
    CELL_KEY,
    ROWS_PER_CALL,
    CellIndex,
    RowFilter,
    Vectoriser,
)
from furlong.operators.skew import (
    NARROW_ROW_BYTES,
    apply_cogrouped,
    first_per_key,
    fits_broadcast,
    repartition_for_compute,
    temp_column_name,
)
from furlong.session import run_concurrently, pin, count_rows

CELL_ROWS = 2_048
EXACT = 1.0

# Spark sorts much faster when the leading column has high cardinality.
RANKING_KEY = ["id", "space", "metric"]

# Approximate number of values in memory per call on a region: the query vectors, plus a few per neighbour.
_NUMBERS_PER_CALL = 2**24
_NUMBERS_PER_NEIGHBOUR = 10

# Some regions get 30x the probes of others. Extra tasks make it unlikely that hot regions share a task.
_TASKS_PER_REGION = 2


def nearest_neighbours(
    queries: DataFrame | None,
    candidates: DataFrame,
    vectors: Vectoriser,
    k: int,
    reach: float = EXACT,
    carry: Sequence[str] = (),
    further_metrics: ExtraMetricsFn | None = None,
    cell_rows: int = CELL_ROWS,
    toll: bool = False,
    keep: RowFilter = pin,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates in its ``space``. On both sides, ``id`` is unique within a space.

    If ``queries`` is None, self-join the candidates, excluding self-matches. Returns ``space``, ``id``,
    the query's ``carry`` columns, ``metric``, ``neighbour_no``, ``neighbour_id``, ``distance`` and the
    candidate's ``label``, if it has one, as ``neighbour_label``.

    Metric 0 is the Euclidean distance, and ``further_metrics`` are numbered from 1. Cells are probed up to ``reach``
    times the Euclidean bound. At 1 the Euclidean result is exact; below 1 the k-th distance found is at most
    the true one divided by ``reach``. An infinite ``reach`` is exact for every metric. With ``toll``, the
    distances to all planes crossed on the path to a cell are summed. This drops the guarantee, but in hundreds of
    dimensions the number of probes then grows only with about the square root of the number of cells. ``keep``
    materializes intermediate results.
    """
    search = CellSearch(vectors, k, queries is None, further_metrics)
    query_cols = ["space", "id", *carry]
    queries = (candidates if queries is None else queries).select(
        *dict.fromkeys([*query_cols, *vectors.columns])
    )
    cell_index = CellIndex(
        _prune_duplicate_candidates(candidates, vectors, k, keep),
        vectors,
        cell_rows,
        keep,
    )
    indexed_candidates, located_queries = run_concurrently(
        candidates.sparkSession,
        lambda: keep(cell_index.members),
        lambda: keep(cell_index.locate(queries)),
    )

    result_schema = StructType.fromDDL(f"{FOUND_COLUMN}, bounds array<double>")
    schema = StructType(
        located_queries.schema.fields + result_schema.fields
    ).toNullable()
    results = apply_cogrouped(
        located_queries,
        indexed_candidates,
        CELL_KEY,
        search.at_home,
        schema,
        ROWS_PER_CALL,
        unique="id",
    )
    if cell_index.any_space_is_cut and reach > 0:
        home_results = keep(results)
        results = home_results.select(*query_cols, "found")
        probes = _replicate_to_regions(home_results, cell_index, reach, toll)
        min_tasks = (
            _TASKS_PER_REGION * cell_index.regions if cell_index.region_bits else 1
        )
        results = results.unionByName(
            _search_other_cells(
                probes,
                cell_index.with_region(indexed_candidates),
                search,
                results.schema,
                min_tasks,
            )
        )
    # Shuffle each query's matches as one row per region, and explode them only in the partition that ranks them.
    matches = repartition_for_compute(
        results.select(*query_cols, "found"), ["id", "space"]
    ).select(*query_cols, F.inline("found"))
    return first_per_key(
        matches,
        RANKING_KEY,
        [F.expr(ROUNDED_DISTANCE), "neighbour_id"],
        k,
        "neighbour_no",
    )


def _prune_duplicate_candidates(
    candidates: DataFrame, vectors: Vectoriser, k: int, keep: RowFilter
) -> DataFrame:
    """Keep only the first ``k + 1`` copies of identical candidates, since later ones can never be neighbours.

    Hashes are counted first, so that only candidates with a frequent hash are shuffled and compared.
    """
    label = F.col("label") if "label" in candidates.columns else F.lit(0)
    labelled = candidates.select(
        "space", "id", label.cast("int").alias("label"), *vectors.columns
    )
    hash_col = temp_column_name()
    content_cols = ["space", *vectors.columns]
    hashed = labelled.withColumn(hash_col, F.xxhash64(*content_cols))
    frequent_hashes = pin(
        hashed.groupBy(hash_col).count().filter(F.col("count") > k + 1).select(hash_col)
    )

    def limit_duplicates(df: DataFrame) -> DataFrame:
        return first_per_key(df, [hash_col, *content_cols], ["id"], k + 1, "copy").drop(
            "copy"
        )

    if not count_rows(frequent_hashes):
        return keep(labelled)
    if not fits_broadcast(count_rows(frequent_hashes) * NARROW_ROW_BYTES):
        return keep(limit_duplicates(hashed).drop(hash_col))
    rare_df, frequent_df = (
        hashed.join(F.broadcast(frequent_hashes), hash_col, how)
        for how in ("anti", "semi")
    )
    return keep(rare_df.unionByName(limit_duplicates(frequent_df)).drop(hash_col))


def _replicate_to_regions(
    home_results: DataFrame, cells: CellIndex, reach: float, toll: bool
) -> DataFrame:
    """Replicate each query to every region that has a cell within its search radius, excluding its home cell."""
    radius = (F.col("bounds")[0] + TIE_WIDTH) * reach
    queries = (
        home_results.drop("found")
        .withColumnRenamed("cell", "home")
        .withColumn("radius", radius)
    )
    return cells.visit(queries, toll).drop("home", "radius")


def _search_other_cells(
    probes: DataFrame,
    indexed_candidates: DataFrame,
    search: CellSearch,
    schema: StructType,
    min_tasks: int,
) -> DataFrame:
    def search_region(
        region_queries: pa.Table, region_candidates: pa.Table
    ) -> pa.Table:
        return search.away(region_queries, region_candidates).select(schema.names)

    batch_size = max(
        _NUMBERS_PER_CALL
        // (search.vectors.max_dimensions + _NUMBERS_PER_NEIGHBOUR * search.k),
        1,
    )
    batch_size = (
        min(batch_size, ROWS_PER_CALL) if search.further_metrics else batch_size
    )
    return apply_cogrouped(
        probes,
        indexed_candidates,
        ["space", "region"],
        search_region,
        schema,
        batch_size,
        unique="id",
        least_tasks=min_tasks,
    )
