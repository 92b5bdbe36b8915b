"""Tests for the byte-level text functions against pure Python, and for the batching and probability helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from furlong.llm.frames import iter_text_slices, rebatch_by_key
from furlong.llm.probability import chi_square_quantile, fit_calibration, sigmoid
from furlong.llm.texts import EncodedWords, word_counts, word_hashes
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "B",
        "é",
        "\x00",
        " ",
        "\n",
        "\t",
        "\x0b",
        "\x1c",
        "\u00a0",
        "abcdefgh",
        "z" * 39,
    ]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=6)


@settings(max_examples=300)
@given(TEXTS)
def test_word_encoding_counts_and_hashes_match_reference(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [word for text in texts for word in split_words(text)]
    words, (hashes, counts) = EncodedWords.of(array), word_hashes(array)
    assert words.vocabulary.take(words.codes).to_pylist() == expected
    assert (
        list(counts)
        == list(words.counts)
        == list(word_counts(array))
        == [len(split_words(text)) for text in texts]
    )
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = ["x" * size for size in (5, 0, 300, 7, 90, 90, 1)]
    slices = [
        text_slice.to_pylist()
        for _, text_slice in iter_text_slices(
            [pa.record_batch({"text": [*texts, None]})], size=100
        )
    ]
    assert len(slices) > 2
    assert sum(slices, []) == [*texts, ""]


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys})
        for keys in ([1, 1], [1], [1, 2, 3], [4, 4], [4, 5])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1, 1, 2],
        [3],
        [4] * 3,
        [5],
    ]


def test_chi_square_quantiles_match_published_values():
    actual = [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.975, 6),
        chi_square_quantile(0.5, 10),
    ]
    np.testing.assert_allclose(actual, [3.841, 14.449, 9.342], atol=1e-3)


def test_calibration_recovers_log_odds_of_two_gaussian_classes():
    is_positive = np.arange(40_000) % 4 == 0
    scores = np.random.default_rng(0).normal(is_positive * 2.0, 1)
    np.testing.assert_allclose(fit_calibration(scores, is_positive), [2, -2], atol=0.1)
    slope, intercept = fit_calibration(np.array([-1.0, 1.0]), np.array([False, True]))
    assert abs(sigmoid(slope + intercept) - 2 / 3) < 1e-4
