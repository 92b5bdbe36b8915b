"""Test the shuffle behaviour of the nearest-neighbour join."""

import re

import numpy as np

from furlong.operators import cells, neighbours
from tests.brute_force import pairwise_distances
from tests.test_operators import VECTOR_SPACE, assert_exact_neighbours, make_points_df


def test_neighbours_are_shuffled_as_arrays_then_exploded(spark, capsys):
    queries, candidates = np.random.default_rng(0).normal(size=(2, 60, 3)).round(1)
    neighbours_df = neighbours.nearest_neighbours(
        make_points_df(spark, queries),
        make_points_df(spark, candidates),
        VECTOR_SPACE,
        19,
        cell_rows=30,
    )
    neighbours_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate inline") < plan.index("Exchange")
    assert_exact_neighbours(neighbours_df, pairwise_distances(queries, candidates), 19)


def test_only_frequent_candidates_are_deduplicated(spark, monkeypatch):
    queries, candidates = np.random.default_rng(1).normal(size=(2, 60, 3))
    candidates[10:30] = queries[0]
    dedup_inputs = []
    original_first_per_key = neighbours.first_per_key
    monkeypatch.setattr(
        neighbours,
        "first_per_key",
        lambda df, *args: dedup_inputs.append(df) or original_first_per_key(df, *args),
    )
    neighbours_df = neighbours.nearest_neighbours(
        make_points_df(spark, queries),
        make_points_df(spark, candidates),
        VECTOR_SPACE,
        3,
    )
    assert dedup_inputs[0].count() == 20
    assert_exact_neighbours(neighbours_df, pairwise_distances(queries, candidates), 3)


def test_search_over_many_regions_uses_more_tasks_than_shuffle_partitions(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(cells, "_region_bits", lambda *_: 2)
    queries, candidates = np.split(np.random.default_rng(2).normal(size=(460, 3)), [60])
    neighbours_df = neighbours.nearest_neighbours(
        make_points_df(spark, queries),
        make_points_df(spark, candidates),
        VECTOR_SPACE,
        3,
        cell_rows=10,
    )
    neighbours_df.explain()
    assert set(
        re.findall(
            r"hashpartitioning\(space#\w+, region#\w+, (\d+)\)", capsys.readouterr().out
        )
    ) == {"32"}
    assert_exact_neighbours(neighbours_df, pairwise_distances(queries, candidates), 3)
