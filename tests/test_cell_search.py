"""Tests that nearest-neighbour search in a probed cell stays exact while pruning most candidate pairs."""

import numpy as np
import pyarrow as pa
import pytest

from furlong.operators import cell_search
from furlong.operators.arrow import to_list_array, values
from furlong.operators.cell_search import CellSearch
from furlong.operators.cells import Vectoriser
from tests.brute_force import argsort_by_distance


@pytest.mark.parametrize("main_axes", [10, 200])
@pytest.mark.parametrize("within_bound", [2, 300])
def test_high_dimensional_search_is_exact_with_few_distance_computations(
    monkeypatch, main_axes, within_bound
):
    rng = np.random.default_rng(0)
    ones = np.ones(600, int)
    points = (
        rng.standard_t(4, (600, main_axes)) @ rng.normal(size=(main_axes, 200)) + 1e3
    )
    points += rng.normal(0, 0.1, points.shape)
    points[:6] = points[0]
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    pair_counts = []
    original_pair_distances = cell_search._pair_distances
    monkeypatch.setattr(
        cell_search,
        "_pair_distances",
        lambda *args: pair_counts.append(len(args[2]))
        or original_pair_distances(*args),
    )

    members = pa.table(
        {
            "space": ones,
            "id": np.arange(600),
            "label": ones.astype(np.int32),
            "cells": ones,
        }
    )
    bounds = np.sort(distances)[:, within_bound - 1].copy()
    queries = members.append_column("bounds", to_list_array(bounds, ones))
    search = CellSearch(
        Vectoriser(["id"], 200, lambda _, rows: points[values(rows, "id")]),
        3,
        True,
        None,
    )
    actual = [
        [hit["neighbour_id"] for hit in hits]
        for hits in search.away(queries, members)["found"].to_pylist()
    ]
    nearest = argsort_by_distance(distances)[:, :3]
    assert actual == [
        top_k[distances[query, top_k] <= bounds[query]].tolist()
        for query, top_k in enumerate(nearest)
    ]
    assert sum(pair_counts) < 10 * len(points)


def test_search_scans_small_fraction_of_pairs(monkeypatch):
    points = np.random.default_rng(0).normal(size=(600, 20))
    ones = np.ones(600, int)
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    scan_sizes = []
    original_flatnonzero = np.flatnonzero
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: scan_sizes.append(mask.size) or original_flatnonzero(mask),
    )

    members = pa.table(
        {
            "space": ones,
            "id": np.arange(600),
            "label": ones.astype(np.int32),
            "cells": ones,
        }
    )
    queries = members.append_column("bounds", to_list_array(np.full(600, np.inf), ones))
    search = CellSearch(
        Vectoriser(["id"], 20, lambda _, rows: points[values(rows, "id")]),
        3,
        False,
        None,
    )
    actual = search.away(queries, members.slice(0, 595))["found"].to_pylist()
    assert [
        [hit["neighbour_id"] for hit in hits] for hits in actual
    ] == argsort_by_distance(distances[:, :595])[:, :3].tolist()
    assert sum(scan_sizes) < distances.size / 4
