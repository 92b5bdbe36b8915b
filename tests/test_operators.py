"""Test the generic operators against brute-force references on skewed inputs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from furlong.operators import cells, skew
from furlong.operators.arrow import values
from furlong.operators.bounded import TooManyRowsError, collect_bounded, create_local_df
from furlong.operators.cells import CellIndex, Vectoriser
from furlong.operators.components import connected_components
from furlong.operators.neighbours import nearest_neighbours
from furlong.operators.ranking import with_row_numbers, with_running_total
from furlong.operators.runs import with_run_ids
from furlong.operators.skew import (
    apply_cogrouped,
    broadcast_or_salted_join,
    many_to_many_join,
    salted_join,
)
from tests.brute_force import pairwise_distances, argsort_by_distance
from tests.comparing import assert_same_rows

AXES = ("a", "b", "c")
VECTOR_SPACE = Vectoriser(
    AXES, 3, lambda _, rows: np.column_stack([values(rows, axis) for axis in "abc"])
)


@pytest.fixture
def skewed(spark):
    key_expr = "case when id % 3 = 0 then 'hot' when id % 7 = 0 then null else string(id % 50) end as key"
    return spark.range(1_500, numPartitions=5).selectExpr(
        "id", key_expr, "nullif(hash(id) % 20, 3) value", "id % 4 weight"
    )


def make_points_df(spark, points, spaces=0):
    columns = {
        "space": np.zeros(len(points), int) + spaces,
        "id": np.arange(len(points)),
    }
    return spark.createDataFrame(
        pa.table(columns | dict(zip(AXES, points.T, strict=True)))
    )


def make_skewed_points(count, seed):
    """Return random 3D points, a third of them identical, with many ties and one extreme outlier."""
    points = np.random.default_rng(seed).normal(size=(count, 3)).round(1)
    points[::3] = 0.5
    points[-1] = 1e3
    return points


def test_row_numbers_and_running_totals_match_window_functions(skewed):
    order = [F.asc_nulls_last("value"), F.desc("id")]
    window = Window.partitionBy("key")
    row_number_cols = {
        "row_no": F.row_number().over(window.orderBy(order)).cast("long"),
        "group_size": F.count("*").over(window),
    }
    assert_same_rows(
        with_row_numbers(skewed, ["key"], order), skewed.withColumns(row_number_cols)
    )
    total_cols = {
        "running_total": F.sum("weight").over(window.orderBy(order)),
        "group_size": F.sum("weight").over(window),
    }
    assert_same_rows(
        with_running_total(skewed, ["key"], order, "weight"),
        skewed.withColumns(total_cols),
    )


@pytest.mark.parametrize(
    "order", ["id * id * id", "-id", "xxhash64(id)", "9223372036854770000 + id"]
)
def test_run_ids_from_small_histograms_match_window_functions(skewed, order):
    df = skewed.where("key is not null")

    def tercile(row_no, group_size):
        return F.floor((row_no - 1) * 3 / group_size)

    window = Window.partitionBy("key")
    row_no = F.row_number().over(window.orderBy(F.expr(order)))
    expected = df.withColumn("third", tercile(row_no, F.count("*").over(window)))
    assert_same_rows(
        with_run_ids(df, ["key"], F.expr(order), tercile, "third", bucket_bits=2),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_fallback_matches_plain_join(spark, skewed, as_if_huge, how):
    lookup_df = create_local_df(
        spark,
        [("hot", 1), ("hot", 2), ("4", 3), ("absent", 4), (None, 5)],
        "key string, fact int",
    )
    assert_same_rows(
        broadcast_or_salted_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_hot_key_with_duplicate_rows_is_split_across_tasks(spark):
    duplicates_df = spark.range(4_000).select(F.lit("hot").alias("key"))
    lookup_df = create_local_df(spark, [("hot",)], "key string")

    def count_rows(left, right):
        return pa.table({"rows": [len(left)], "side": [len(right)]})

    group_sizes = apply_cogrouped(
        duplicates_df, lookup_df, ["key"], count_rows, "rows long, side long", 100
    ).collect()
    assert sum(size.rows for size in group_sizes) == 4_000
    assert max(size.rows for size in group_sizes) < 160
    assert {size.side for size in group_sizes} == {1}
    assert (
        salted_join(duplicates_df, lookup_df, ["key"], rows_per_task=100).count()
        == 4_000
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(6), 5, "rows")


def test_cell_size_is_bounded_with_duplicate_points(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_DEPTH_PER_LEVEL", 3)
    members = CellIndex(
        make_points_df(spark, make_skewed_points(3_000, 0)), VECTOR_SPACE, 40
    ).members.collect()
    assert sorted(row.id for row in members) == list(range(3_000))
    assert max(Counter(row.cell for row in members).values()) <= 40


def assert_exact_neighbours(actual, distances, k):
    actual = actual.toPandas().sort_values(["id", "neighbour_no"])
    expected_ids = argsort_by_distance(distances)[:, :k]
    expected_distances = np.take_along_axis(distances, expected_ids, axis=1)
    finite_mask = np.isfinite(expected_distances)
    np.testing.assert_array_equal(actual.neighbour_id, expected_ids[finite_mask])
    np.testing.assert_allclose(
        actual.distance, expected_distances[finite_mask], atol=1e-12
    )


def test_neighbours_within_spaces_are_exact(spark):
    points = make_skewed_points(900, 1)
    spaces = np.r_[1, 2, 2, np.zeros(897, int)]
    distances = np.where(
        spaces[:, None] == spaces, pairwise_distances(points, points), np.inf
    )
    np.fill_diagonal(distances, np.inf)
    assert_exact_neighbours(
        nearest_neighbours(
            None, make_points_df(spark, points, spaces), VECTOR_SPACE, 4, cell_rows=32
        ),
        distances,
        4,
    )


def test_neighbours_are_exact_with_multilevel_index_without_broadcast(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(cells, "MAX_DEPTH_PER_LEVEL", 3)
    queries = make_skewed_points(200, 2)
    candidates = make_skewed_points(500, 3)
    actual = nearest_neighbours(
        make_points_df(spark, queries),
        make_points_df(spark, candidates),
        VECTOR_SPACE,
        12,
        cell_rows=10,
    )
    assert_exact_neighbours(actual, pairwise_distances(queries, candidates), 12)


def test_approximate_search_meets_error_bound_and_exhaustive_search_is_exact_for_custom_metric(
    spark,
):
    queries = make_skewed_points(150, 4)
    candidates = make_skewed_points(600, 5)
    input_dfs = make_points_df(spark, queries), make_points_df(spark, candidates)
    approximate = (
        nearest_neighbours(*input_dfs, VECTOR_SPACE, 5, reach=0.5, cell_rows=32)
        .where("neighbour_no = 5")
        .sort("id")
        .toPandas()
    )
    assert (
        approximate.distance
        <= 2 * np.sort(pairwise_distances(queries, candidates))[:, 4] + 1e-9
    ).all()

    def hamming_distances(_, query_points, candidate_points):
        return [(query_points[:, None] != candidate_points).sum(axis=2).astype(float)]

    actual = nearest_neighbours(
        *input_dfs,
        VECTOR_SPACE,
        5,
        np.inf,
        further_metrics=hamming_distances,
        cell_rows=32,
    )
    assert_exact_neighbours(
        actual.where("metric = 1"), hamming_distances(0, queries, candidates)[0], 5
    )


def test_connected_components_of_path_and_star_graphs_across_chunks(spark):
    shuffled_nodes = (1_000 + np.random.default_rng(0).permutation(300)).tolist()
    components = [list(range(200)), shuffled_nodes]
    edges = [
        edge
        for component in components
        for edge in zip(component, component[1:], strict=False)
    ]
    edges += [(5_000, leaf) for leaf in range(4_700, 5_000)] + [(9_000, 9_000)]
    components += [list(range(4_700, 5_001)), [9_000]]
    actual = connected_components(
        create_local_df(spark, edges, "src long, dst long"), links_per_chunk=60
    )
    assert dict(actual.collect()) == {
        node: min(component) for component in components for node in component
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_splits_hot_keys_on_either_side_across_partitions(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 2_500)
    left_df = spark.range(300).selectExpr(
        "case when id < 200 then 'both' when id = 200 then 'side' end as key", "id"
    )
    right_df = spark.range(30_000).selectExpr(
        "if(id < 100, 'both', 'side') as key", "md5(string(id)) as paid"
    )
    joined_df = many_to_many_join(left_df, right_df.hint("merge"), ["key"], how)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))
    partition_ids_by_key = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .groupby("key")
        .task
    )
    assert partition_ids_by_key.value_counts(normalize=True).max() < 0.7


@pytest.mark.parametrize("depth_per_level", [3, 8])
def test_queries_are_replicated_once_per_region_and_neighbours_are_exact(
    spark, monkeypatch, depth_per_level
):
    monkeypatch.setattr(cells, "MAX_DEPTH_PER_LEVEL", depth_per_level)
    monkeypatch.setattr(cells, "_REGIONS_PER_CORE", 1e-6)
    queries = make_skewed_points(100, 6)
    candidates = make_skewed_points(900, 7)
    index = CellIndex(make_points_df(spark, candidates), VECTOR_SPACE, 10)
    probes_df = index.visit(
        make_points_df(spark, queries).selectExpr(
            "*", "0L as home", "double('inf') as radius"
        )
    )
    num_replicas, num_cell_probes = probes_df.selectExpr(
        "count(*)", "sum(bit_count(cells))"
    ).first()
    assert (
        num_cell_probes
        == 100 * index.members.select("cell").distinct().count()
        >= 4 * num_replicas
    )
    actual = nearest_neighbours(
        make_points_df(spark, queries),
        make_points_df(spark, candidates),
        VECTOR_SPACE,
        12,
        cell_rows=10,
    )
    assert_exact_neighbours(actual, pairwise_distances(queries, candidates), 12)
