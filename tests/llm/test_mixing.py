"""Tests for source mixing: water-filling for per-source targets and systematic sampling for copy counts."""

import math
import random
from collections import Counter

import pytest

from furlong.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from furlong.operators.bounded import create_local_df
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 200 + ["Zoo"] * 5 + ["é"] * 60 + [""] * 40 + [None] * 90
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 900)), "aa", source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, *make_edge_case_rows(), (8000, "", "aa", "wordless")]


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        level = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if level * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    docs = documents(spark, make_corpus())
    return plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2).collect()


def test_each_source_is_within_one_document_of_target(plan):
    sizes = Counter()
    for _, text, _, source in make_corpus():
        sizes[source] += len(split_words(text))
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (r[0], len(split_words(r[1]))) for r in make_corpus()
    )
    targets = reference_targets(sizes)
    assert (
        1
        < sum(targets[source] == 2 * size for source, size in sizes.items())
        < len(sizes) - 1
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        rate = target / max(sizes[source], 1)
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.copies in ((math.floor(rate), math.ceil(rate)) if row.size else (0,))
            for row in source_rows
        )
        assert abs(sum(row.copies - rate for row in source_rows if row.size)) < 1
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(
    spark, plan, as_if_huge
):
    docs = documents(spark, make_corpus()[::-1]).repartition(3)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2)
    assert mixed_df.columns == docs.columns
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert_extra_columns_preserved(rows)


def test_excludes_unweighted_sources_and_caps_copies_when_budget_is_unreachable(spark):
    docs = documents(
        spark, [(doc_id, "a b", "aa", source) for doc_id, source in enumerate("xyz")]
    )
    weights_df = create_local_df(
        spark, [("x", 1.0), ("y", 0.0), ("absent", 5.0)], "source string, weight double"
    )
    plan_df = plan_mix(docs, weights_df, 10, 3).select("source", "target", "copies")
    assert sorted(plan_df.collect()) == [("x", 6, 3), ("y", 0, 0), ("z", 0, 0)]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,)), 1.5, 2).collect() == []
