"""Tests for the Voronoi-partitioned top-k join against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from furlong.llm import search
from furlong.llm.search import quantise_vector, build_search_tiles, top_inner_products
from furlong.operators.bounded import create_local_df
from tests.llm.corpus import documents

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(search, "QUERIES_PER_TILE", 8)
    monkeypatch.setattr(search, "CANDIDATES_PER_TILE", 200)


def test_clustered_search_is_exact_and_prunes_most_pairs(spark, small_tiles):
    rng = np.random.default_rng(0)
    centres = np.r_[np.eye(4), -np.eye(4)] * 1_000
    rows = list(
        enumerate(
            (rng.choice(centres, 1_600) + rng.normal(0, 8, (1_600, 4)))
            .astype(int)
            .tolist()
        )
    )
    inputs = documents(spark, rows[::16], VECTOR_SCHEMA), documents(
        spark, rows, VECTOR_SCHEMA
    )
    assert sorted(top_inner_products(*inputs, 5).collect()) == brute_force_top_k(
        rows[::16], rows, 5
    )
    tiles = (
        build_search_tiles(*inputs, 5)
        .groupBy("tile")
        .pivot("is_query", [True, False])
        .count()
        .fillna(0)
        .collect()
    )
    assert (
        sum(num_queries * num_candidates for _, num_queries, num_candidates in tiles)
        < 100 * 1_600 / 2
    )


def test_handles_ties_and_skew_from_duplicate_vectors(spark, small_tiles):
    vectors = np.random.default_rng(1).integers(-2, 3, (900, 6))
    vectors[::3], vectors[10] = 2, 0
    rows = list(enumerate(vectors.tolist()))
    result_df = top_inner_products(
        documents(spark, rows[::10], VECTOR_SCHEMA),
        documents(spark, rows, VECTOR_SCHEMA),
        20,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(rows[::10], rows, 20)


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [3, 1]),
        (2, [5]),
        (3, []),
        (-4, [2**30 + 1, 0, 7]),
        (5, [2**30 + 3, 1]),
    ]
    df = documents(
        spark,
        [
            *valid_rows,
            (1, [3, 1]),
            (1, [9, 9]),
            (None, [1, 1]),
            (6, None),
            (7, [1, None]),
        ],
        VECTOR_SCHEMA,
    )
    assert sorted(top_inner_products(df, df, 20).collect()) == brute_force_top_k(
        valid_rows, valid_rows, 20
    )


def test_empty_queries_or_candidates(spark):
    non_empty_df = documents(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = documents(spark, [], VECTOR_SCHEMA)
    assert (
        top_inner_products(non_empty_df, empty_df, 3).collect()
        == top_inner_products(empty_df, non_empty_df, 3).collect()
        == []
    )


def test_quantisation_scales_values_and_nulls_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_local_df(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [
        row[0] for row in df.select(quantise_vector("embedding", 64)).collect()
    ] == [[32, -1], [], *[None] * 4]
