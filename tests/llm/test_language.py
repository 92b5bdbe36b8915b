"""Tests for cross-parsing against a substring-search reference, and for accuracy on held-out synthetic texts."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furlong.llm.language import (
    BLOCK_BYTES,
    SuffixAutomaton,
    cross_parsing_bits,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
    normalise_texts,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)


def reference_bits(text: bytes, reference: bytes) -> float:
    bits = 0.0
    for start in range(0, len(text), BLOCK_BYTES):
        remaining = text[start : start + BLOCK_BYTES]
        while remaining:
            match_length = max(
                size
                for size in range(len(remaining) + 1)
                if remaining[:size] in reference
            )
            bits += math.log2(len(reference)) + 8 * (match_length == 0)
            remaining = remaining[max(match_length, 1) :]
    return bits


@settings(max_examples=200)
@given(
    st.text("abc", min_size=2, max_size=60),
    st.lists(st.text("abcd", min_size=1, max_size=30), min_size=1),
)
def test_suffix_automaton_finds_longest_matches(reference, texts):
    texts = [text.encode() for text in [*texts, texts[0] * 20]]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    [bits] = cross_parsing_bits(
        data, lengths, {"aa": SuffixAutomaton.of(reference.encode())}
    )
    assert list(bits) == pytest.approx(
        [reference_bits(text, reference.encode()) for text in texts]
    )


def test_normalisation_lowercases_and_collapses_non_letters():
    data, lengths = normalise_texts(pa.array(["Él, 12 b!", "", "\x00c"]))
    assert (data.tobytes().decode(), list(lengths)) == (
        " él b " + " " + " c ",
        [7, 1, 3],
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    languages = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 3
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang, "web")
        for doc_id, lang in enumerate(languages)
    ]
    return fit_language_model(
        documents(spark, [*rows, *make_edge_case_rows(), (1, "1234", "digits", "web")])
    )


def test_identifies_unseen_texts_despite_class_imbalance(spark, model):
    rng = random.Random(9)
    rows = [
        (doc_id, generate_text(rng, 4, lang), lang, "web")
        for doc_id, lang in enumerate(list(SYLLABLES) * 100)
    ]
    rows.append(
        (
            0,
            generate_text(rng, 3_000, "aa") + " " + generate_text(rng, 9_000, "bb"),
            "bb",
            "web",
        )
    )
    assert list(model) == list(SYLLABLES)
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(documents(spark, rows), model).collect()
    )


def test_edge_case_rows(spark, model):
    rows = identify_languages(documents(spark, make_edge_case_rows()), model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in model
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert_extra_columns_preserved(rows, "Score")


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "kalo mita", lang, None) for lang in ("zz", "mm")])
    for row in identify_languages(docs, fit_language_model(docs)).collect():
        assert (row.lang_pred, row.score) == ("mm", pytest.approx(0.5, abs=1e-3))


def test_filter_drops_unidentified_texts_and_fills_missing_labels(spark, model):
    texts = [
        generate_text(random.Random(4), 30, "bb"),
        None,
        "1 2 3",
        "ξένη γλώσσα " * 9,
        "xqfy hxxq yfqh " * 9,
    ]
    docs = documents(
        spark, [(doc_id, text, None, "web") for doc_id, text in enumerate(texts)]
    )
    filtered_df = filter_identified_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.lang, row.Score) for row in filtered_df.collect()] == [
        (0, "bb", "extra")
    ]


def test_empty_model_predicts_undetermined_and_keeps_non_null_texts(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs = documents(spark, [(1, "kalo", None, None), (2, None, None, None)])
    assert (
        identify_languages(docs, empty_model).select("lang_pred", "score").collect()
        == [("und", 0)] * 2
    )
    assert [
        row.doc_id for row in filter_identified_languages(docs, empty_model).collect()
    ] == [1]
