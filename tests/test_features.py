"""Brute-force checks for train/test splits, data profiles and distances that have no reference SQL."""

import math
import re

import numpy as np
import pytest

from furlong.plans.profiles import BY_TRACK, approx_quartiles
from furlong.plans.rivals import whitened_distances
from furlong.plans.scaling import QUARTILES
from furlong.plans.splits import take_first_rows, hold_out_at_random, hold_out_last
from furlong.queries import features
from furlong.queries.features_sql import MEASURE_VALUES_SQL
from furlong.schemas import MEASURES
from furlong.sources.tables import read_table
from tests.building import make_arrow_table, make_df, runners
from tests.comparing import assert_same_rows, run_sql


def test_shuffled_split_is_exact_uniform_and_deterministic(spark, medium_dir):
    split = features.shuffled_split(spark, medium_dir).toArrow()
    for _, rows in split.to_pandas().sort_values("line_id").groupby("specialite"):
        num_held_out = rows.held_out.sum()
        assert num_held_out == math.ceil(len(rows) / 20)
        for decile in np.array_split(rows.held_out.to_numpy(), 10):
            assert abs(decile.sum() - num_held_out / 10) <= 2 + 5 * math.sqrt(
                num_held_out / 10
            )
    rows = read_table(spark, medium_dir, "runner_history").select(
        "line_id", "specialite"
    )
    assert_same_rows(hold_out_at_random(rows.repartition(7)), split)
    assert (
        not hold_out_at_random(rows, seed=1)
        .exceptAll(spark.createDataFrame(split))
        .isEmpty()
    )


@pytest.mark.parametrize(("share", "held"), [(0, 0), (0.15, 3), (1, 20)])
def test_holdout_fraction_is_configurable(spark, share, held):
    split_df = hold_out_last(make_df(spark, "runner_history", runners(20)), share).sort(
        "line_id"
    )
    assert [row.held_out for row in split_df.collect()] == [False] * (20 - held) + [
        True
    ] * held


def test_take_first_rows_with_large_limit_and_no_limit(spark):
    df = spark.range(3_000).selectExpr(
        "-id as line_id", "if(id % 3 = 0, 'plat', 'obstacle') as specialite"
    )
    limited_df = (
        take_first_rows(df, "1500").groupBy("specialite").agg({"row_no": "max"})
    )
    assert dict(limited_df.collect()) == {"plat": 1_000, "obstacle": 1_500}
    assert take_first_rows(df, "max").count() == 3_000


def assert_approx_quantile(estimate, sorted_values, quantile):
    left_rank, right_rank = (
        np.searchsorted(sorted_values, estimate, side) for side in ("left", "right")
    )
    assert left_rank < right_rank, "the estimate is none of the values"
    target_rank = quantile * len(sorted_values)
    tolerance = 0.001 * len(sorted_values) + 1
    assert left_rank + 1 - tolerance <= target_rank <= right_rank + tolerance


def test_approx_quartiles_of_small_and_empty_groups(spark, awkward_dir):
    sql = f"select specialite, hippo_code, measure, list(value) as values {MEASURE_VALUES_SQL} group by all"
    groups = {
        tuple(row.values())[:3]: row["values"]
        for row in run_sql(sql, awkward_dir).to_pylist()
    }
    estimates = features.measure_quartiles_approx(spark, awkward_dir).collect()
    assert {row[:3] for row in estimates} == set(groups)
    for row in estimates:
        non_null_values = sorted(
            value for value in groups[row[:3]] if value is not None
        )
        assert row.n == len(non_null_values)
        for name, quantile in QUARTILES.items():
            if non_null_values:
                assert_approx_quantile(row[name], non_null_values, quantile)
            else:
                assert row[name] is None


def test_approx_quartiles_of_large_group_merged_across_partitions(spark):
    df = spark.range(300_000, numPartitions=16).selectExpr(
        "'plat' specialite", "'A' hippo_code", "sqrt(id) age"
    )
    (quartiles,) = approx_quartiles(df, BY_TRACK, ["age"]).collect()
    for name, quantile in QUARTILES.items():
        assert_approx_quantile(quartiles[name], np.sqrt(np.arange(300_000)), quantile)


@pytest.mark.parametrize("singular", [False, True])
def test_whitened_distances_match_reference_formulas(spark, singular):
    history = runners(80)
    cards = [*runners(8, seed=1), *runners(2, "obstacle", 100)]
    for row in history + cards:
        row.update(
            {name: row[name] / 1e5 for name in MEASURES if name.startswith("gain")}
        )
    for row in history if singular else []:
        row.update(handicap_distance=2 * row["distance"], age=5)
    history[0]["rapport"], cards[0]["age"], cards[1]["rapport"] = None, None, math.inf
    pairs = whitened_distances(
        make_df(spark, "race_cards", cards), make_df(spark, "runner_history", history)
    ).collect()

    complete_rows = (
        make_arrow_table("runner_history", history)
        .to_pandas()[list(MEASURES)]
        .dropna()
        .to_numpy(float)
    )
    has_variance = complete_rows.std(axis=0) > 0
    covariance = np.cov(complete_rows[:, has_variance].T)
    vectors = {
        row["line_id"]: np.array([row[name] for name in MEASURES], float)
        for row in cards
    }
    assert len(pairs) == 28 + 1
    for pair in pairs:
        diffs = vectors[pair.line_id_a] - vectors[pair.line_id_b]
        finite_diffs = diffs[np.isfinite(diffs)]
        assert pair.nan_euclidean == pytest.approx(
            math.sqrt(15 * (finite_diffs**2).mean())
        )
        if len(finite_diffs) < 15 or pair.line_id_a >= 100:
            assert pair.seuclidean is None and pair.mahalanobis is None
            continue
        diffs = diffs[has_variance]
        assert pair.seuclidean == pytest.approx(
            math.sqrt((diffs**2 / np.diag(covariance)).sum())
        )
        assert pair.mahalanobis == pytest.approx(
            math.sqrt(diffs @ np.linalg.pinv(covariance, 1e-12) @ diffs)
        )


def test_rival_distances_codegen_stays_under_jit_method_size_limit(
    spark, awkward_dir, capsys
):
    pairs_df = features.rival_distances(spark, awkward_dir)
    pairs_df.collect()
    pairs_df.explain("codegen")
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+).*\n.* AS chebyshev", capsys.readouterr().out
    )
    assert method_sizes and max(map(int, method_sizes)) < 8_000
