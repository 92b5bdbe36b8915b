"""Tests for the subword toxicity classifier. All texts and insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from furlong.llm.toxicity import (
    BUCKET_BITS,
    fit_toxicity,
    score_toxicity,
    hash_subwords,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = ["blorfhead", "zwibbler", "grunkface"]
MISSPELLED_INSULTS = ["bl0rfhead", "ZWIBBLERZ", "grunnkface"]


def generate_text_with_insults(rng: random.Random, insults: list[str]) -> str:
    words = generate_text(rng, rng.randint(40, 90)).split() + (
        rng.choices(insults, k=3) if insults else []
    )
    return " ".join(rng.sample(words, len(words)))


def make_training_rows() -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (generate_text_with_insults(rng, INSULTS * toxic), toxic)
        for toxic in [0, 0, 0, 1] * 100
    ]
    return [*rows, (None, 1), ("", 1), ("?!", 0), (INSULTS[0], None), (INSULTS[1], 7)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(documents(spark, make_training_rows(), LABELLED_SCHEMA))


@pytest.mark.parametrize(
    ("insults", "toxic"), [([], False), (INSULTS, True), (MISSPELLED_INSULTS, True)]
)
def test_classifies_unseen_texts_and_misspellings(model, insults, toxic):
    rng = random.Random(5)
    scores = model.score(
        pa.array([generate_text_with_insults(rng, insults) for _ in range(200)])
    )
    assert np.mean((scores >= 0.5) == toxic) >= 0.95


def test_score_is_softmax_of_mean_embedding(model):
    embedding_table = np.zeros((2**BUCKET_BITS, model.embeddings.shape[1]), np.float32)
    embedding_table[model.buckets] = model.embeddings
    words = ["kalo"] * 150 + ["zwibbler"]
    ngram_buckets, counts = hash_subwords(pa.array(words))
    assert list(counts[-2:]) == [4 + 3 + 2 + 1, 8 + 7 + 6 + 5]
    exp_logits = np.exp(
        embedding_table[ngram_buckets].mean(axis=0) @ model.weights + model.bias
    )
    assert model.score(pa.array([", ".join(words)]))[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_training_ignores_row_order_and_duplicates(spark, model):
    retrained = fit_toxicity(
        documents(spark, make_training_rows()[::-1] * 2, LABELLED_SCHEMA).repartition(3)
    )
    np.testing.assert_array_equal(retrained.embeddings, model.embeddings)


def test_scores_edge_case_rows_and_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(1), 50_000) + " zwibbler" * 4_000
    rows = score_toxicity(
        documents(spark, [*make_edge_case_rows(), (1, long_text, None, None)]), model
    ).collect()
    assert [row.doc_id for row in rows if row.predicted] == [1]
    assert len(rows) == len(make_edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert_extra_columns_preserved(rows, "Score")


@pytest.mark.parametrize("rows", [[], [("zwibbler", 1)], [("?", 1), ("!", 0)]])
def test_predicts_non_toxic_without_usable_training_data(spark, rows):
    docs = documents(spark, rows, LABELLED_SCHEMA)
    assert [
        row.predicted for row in score_toxicity(docs, fit_toxicity(docs)).collect()
    ] == [0] * len(rows)
