"""Tests for the prefix-tree Jaccard similarity join against a brute-force all-pairs reference."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furlong.llm import jaccard
from furlong.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    jaccard_components,
    find_similar_pairs,
)
from furlong.llm.prefix_tree import find_similar_sets
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_similar_pairs(
    rows: list[tuple], width: int, threshold: str
) -> dict[tuple, float]:
    sets = [shingles(row[1], width) for row in rows]
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            threshold
        ):
            similarities[i, j] = overlap / len(left | right)
    return similarities


def reference_components(rows: list[tuple], width: int, threshold: str) -> list:
    components = [{i} for i in range(len(rows))]
    for i, j in reference_similar_pairs(rows, width, threshold):
        if components[i] is not components[j]:
            components[i] |= components[j]
            for member in components[j]:
                components[member] = components[i]
    return [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build a large near-duplicate cluster, edit chains, texts sharing a passage, and short small-vocabulary texts."""
    rng = random.Random(3)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 2), "bb"
            ).split()
        return words

    base_words = generate_text(rng, 150).split()
    passage = generate_text(rng, 60).split()
    texts = [apply_random_edits(base_words, rng.randint(0, 5)) for _ in range(120)]
    for size in 20, 60, 100, 300:
        texts.append(generate_text(rng, size).split())
        for _ in range(12):
            texts.append(apply_random_edits(texts[-1], rng.randint(1, 2)))
    texts += [
        passage + generate_text(rng, rng.randint(0, 30)).split() for _ in range(40)
    ]
    texts += [
        rng.choices(["a", "A", "b", "É", "é"], k=rng.randint(1, 7)) for _ in range(60)
    ]
    texts += [passage[:size] for size in (11, 12, 14)]
    rng.shuffle(texts)
    return [
        (doc_id, " ".join(words), "aa", "web") for doc_id, words in enumerate(texts)
    ]


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12),
    st.sampled_from(["1/2", "4/5", "1"]),
)
def test_prefix_tree_matches_brute_force(seed_sets, threshold):
    sets = [
        {seed * 100 + offset for seed in seeds for offset in range(30)}
        for seeds in seed_sets
    ]
    indices = np.arange(len(sets))
    sizes = np.array([len(items) for items in sets])
    actual = find_similar_sets(
        np.concatenate([sorted(items) for items in sets]),
        sizes,
        indices,
        indices,
        Fraction(threshold),
    )
    assert {
        (i, *pair) for i, *matches in actual for pair in zip(*matches, strict=True)
    } == {
        (i, j, len(left & right))
        for i, left in enumerate(sets)
        for j, right in enumerate(sets)
        if i != j
        and Fraction(len(left & right), len(left | right)) >= Fraction(threshold)
    }


@pytest.mark.parametrize(
    ("width", "threshold", "tile_texts"),
    [(3, "0.9", 512), (3, "0.9", 12), (5, "0.8", 12)],
)
def test_components_match_brute_force(spark, monkeypatch, width, threshold, tile_texts):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", tile_texts)
    monkeypatch.setattr(jaccard, "CROWDED_LEVEL", tile_texts // 4)
    rows = make_near_duplicate_rows() + make_edge_case_rows()
    actual = jaccard_components(
        documents(spark, rows), width, float(threshold)
    ).collect()
    expected = zip(rows, reference_components(rows, width, threshold), strict=True)
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id) for row in actual
    ) == Counter(
        (row[0], len(shingles(row[1], width)), component) for row, component in expected
    )
    assert_extra_columns_preserved(actual)


def test_finds_all_similar_pairs_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 25)
    rows = make_near_duplicate_rows()
    first_ids = {row[1]: row[0] for row in reversed(rows)}.values()
    expected = {
        pair: value
        for pair, value in reference_similar_pairs(rows, 3, "0.9").items()
        if set(pair) <= set(first_ids)
    }
    assert 0.9 in expected.values()
    actual = find_similar_pairs(documents(spark, rows), 3, 0.9).collect()
    assert sorted(actual) == sorted((*pair, value) for pair, value in expected.items())


def test_counts_each_link_once_per_endpoint(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 25)
    rows = (
        make_near_duplicate_rows()
        + make_near_duplicate_rows()[:30]
        + make_edge_case_rows()
    )
    link_counts = Counter(
        endpoint
        for pair in reference_similar_pairs(rows, 3, "0.9")
        for endpoint in pair
    )
    actual = count_links(documents(spark, rows), 3, 0.9).collect()
    expected = Counter((row[0], link_counts[i]) for i, row in enumerate(rows))
    assert Counter((row.doc_id, row.n_links) for row in actual) == expected
    assert_extra_columns_preserved(actual)


def test_deduplication_keeps_one_row_per_component(spark):
    deduped_df = drop_near_duplicates(
        documents(
            spark,
            make_edge_case_rows()
            + [(9010, make_edge_case_rows()[6][1] + " more", None, None)],
        )
    )
    rows = deduped_df.collect()
    assert deduped_df.columns == documents(spark, []).columns
    assert Counter(row.doc_id for row in rows) == dict.fromkeys(
        range(9001, 9009), 1
    ) | {9009: 2, None: 2}
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("operator", [jaccard_components, count_links])
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
