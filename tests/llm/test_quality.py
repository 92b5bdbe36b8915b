"""Tests for text statistics against a pure-Python reference, and robust covariance against a sort-based one."""

import random
from collections import Counter

import numpy as np
import pytest

from furlong.llm import robust
from furlong.llm.probability import chi_square_quantile, chi_square_cdf
from furlong.llm.quality import judge_quality, with_text_statistics
from furlong.operators.bounded import create_local_df
from furlong.session import pin
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "A ",
        "é#\t",
        "\n",
        "\n",
        " \n",
        "<\r",
        "\u00a0",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 40)), "aa", "web") for i in range(400)
    ] + make_edge_case_rows()
    results = with_text_statistics(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    for row in results:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert actual == reference_statistics(row.text)


def reference_robust_estimate(points: np.ndarray, support_fraction: float) -> tuple:
    def fit_subset(subset, fraction):
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, 2), 4
        )
        centre = subset.mean(axis=0)
        covariance = np.cov(subset.T, bias=True) * consistency_factor
        return (
            centre,
            covariance,
            ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(
                axis=1
            ),
        )

    rng, fits = np.random.default_rng(0), []
    for _ in range(30):
        fit = fit_subset(rng.choice(points, 4, replace=False), support_fraction)
        for _ in range(20):
            fit = fit_subset(
                points[np.argsort(fit[2])[: int(support_fraction * len(points))]],
                support_fraction,
            )
        fits.append(fit)
    distances = min(fits, key=lambda fit: np.linalg.det(fit[1]))[2]
    return fit_subset(points[distances <= chi_square_quantile(0.975, 2)], 0.975)[:2]


def test_estimates_are_robust_to_outliers_and_independent_of_task_count(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    samples = np.r_[
        rng.multivariate_normal([1, 2], [[1, 0.8], [0.8, 1]], 2_100),
        rng.normal([9, -6], 1, (900, 2)),
    ]
    rows = [
        (group, point)
        for group, size in [(1, 3_000), (2, 300)]
        for point in samples[:size].tolist()
    ]
    points_df = create_local_df(spark, rows, "group long, point array<double>")
    single_task_fits = sorted(
        robust.fit_robust_covariance(points_df, [1e-3, 1e-3], 0.6).collect()
    )
    monkeypatch.setattr(robust, "POINTS_PER_TASK", 1_000)
    multi_task_fits = sorted(
        robust.fit_robust_covariance(points_df, [1e-3, 1e-3], 0.6).collect()
    )
    for single, multi in zip(single_task_fits, multi_task_fits, strict=True):
        np.testing.assert_allclose(
            single.centre + single.whitening, multi.centre + multi.whitening, atol=1e-9
        )
    centre, covariance = reference_robust_estimate(samples, 0.6)
    whitening = np.reshape(single_task_fits[0].whitening, (2, 2))
    np.testing.assert_allclose(single_task_fits[0].centre, centre, atol=0.02)
    np.testing.assert_allclose(
        np.linalg.inv(whitening.T @ whitening), covariance, atol=0.03
    )


def test_quality_outliers_are_detected_per_source(spark):
    rng = random.Random(0)

    def generate_table_text():
        return generate_text(rng, 100).replace(" ", "| ")

    cases = {
        "clean": [(generate_text(rng, 150), "web") for _ in range(90)],
        "table among prose": [(generate_table_text(), "web") for _ in range(15)],
        "shouting": [(generate_text(rng, 100).upper(), "web") for _ in range(10)],
        "table among tables": [(generate_table_text(), None) for _ in range(41)],
        "clean in another source": [
            (generate_text(rng, 150), "books") for _ in range(60)
        ],
        "clean in a tiny source": [(generate_text(rng, 150), "tiny")],
        "shouting in a tiny source": [(generate_text(rng, 100).upper(), "tiny")],
        "short": [(generate_text(rng, 49), "web")],
        "looping": [("a b c " * 40, "web")],
    }
    rows = [
        (doc_id, text, "aa", source)
        for doc_id, samples in enumerate(cases.values())
        for text, source in samples
    ]
    results = judge_quality(
        pin(with_text_statistics(documents(spark, rows + make_edge_case_rows())))
    ).collect()
    kept_by_case = {
        case: {row.kept for row in results if row.doc_id == doc_id}
        for doc_id, case in enumerate(cases)
    }
    assert kept_by_case == {
        case: {case.startswith("clean") or case == "table among tables"}
        for case in cases
    }
    assert len(results) == len(rows + make_edge_case_rows())
    for row in results:
        assert (
            row.base_failed
            == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
            == (row.distance is None)
        )
        assert not (row.base_failed and row.kept)
    assert_extra_columns_preserved(results, "distance")


@pytest.mark.parametrize(
    ("copies", "distance"), [(0, None), (3, None), (50, pytest.approx(0, abs=1e-6))]
)
def test_empty_small_and_zero_variance_inputs(spark, copies, distance):
    docs = documents(
        spark, [(1, generate_text(random.Random(0), 80), None, None)] * copies
    )
    assert (
        judge_quality(with_text_statistics(docs)).select("kept", "distance").collect()
        == [(True, distance)] * copies
    )
