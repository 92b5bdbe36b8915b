"""Quality filtering with two fixed thresholds and robust outlier detection per language and source.

Each document's statistics are transformed into an approximately normal feature vector. A minimum covariance
determinant estimate, which low-quality outliers cannot bias, is fitted per language and source. A document
is rejected if its Mahalanobis distance from that estimate is too large.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm.frames import with_text_metrics
from furlong.llm.probability import chi_square_quantile
from furlong.llm.robust import fit_robust_covariance, squared_mahalanobis
from furlong.llm.texts import (
    GOLDEN_RATIO_64,
    count_per_segment,
    in_ascii_range,
    is_whitespace,
    split_lines,
    segment_ids,
    to_utf8_buffer,
    word_counts,
    word_hashes,
)
from furlong.operators.skew import broadcast_or_salted_join, temp_column_name
from furlong.session import pin

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Maps each feature expression to its resolution, the smallest meaningful difference in its value.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_non_letters / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.1,
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full text; all are 0 if the text is null or has no words.

    ``word_chars`` counts the code points in words. Of these, ``n_symbols`` counts those in `SYMBOLS`,
    ``n_capitals`` A to Z, and ``n_non_letters`` ASCII characters other than letters. ``n_lines`` counts non-blank
    lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    a word trigram that occurs more than once in the text.
    """
    return with_text_metrics(
        docs, "text", _measure, ", ".join(f"{name} long" for name in STATISTICS)
    )


def judge_quality(
    stats_df: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.6,
    confidence: float = 0.9999,
    min_group: int = 40,
) -> DataFrame:
    """Add ``base_failed``, the robust ``distance`` and ``kept`` to the output of `with_text_statistics`.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of
    them are repeated. The rest are grouped by the ``by`` columns and kept if their distance is within the
    ``confidence`` region of a normal distribution. ``support`` is the fraction of each group that must be inliers.

    Null is treated as a regular language or source. A group with fewer than ``min_group`` documents falls back
    to a coarser group by dropping trailing ``by`` columns; if the whole table is that small, the distance is
    null and only the base rules apply. The distance is also null for documents that fail the base rules.
    Duplicate rows each count, identical documents get identical results, and empty input returns no rows.

    The input is read twice.
    """
    base_failed = (F.col("n_words") < max(min_words, 1)) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    point_col = temp_column_name()
    group_col = temp_column_name()
    estimate_col = temp_column_name()
    feature_vector = F.when(~base_failed, F.array(*map(F.expr, FEATURES)))
    with_features = stats_df.withColumns(
        {
            "base_failed": base_failed,
            point_col: feature_vector,
            group_col: _group_key(by),
        }
    )
    rollup_keys = F.array(*[_group_key(by[:size]) for size in range(len(by), -1, -1)])
    passed = pin(
        with_features.filter("not base_failed").select(
            rollup_keys.alias("circles"), F.col(point_col).alias("point")
        )
    )
    peer_groups = pin(_find_narrowest_peer_groups(passed, min_group))
    group_points = passed.select(F.explode("circles").alias("group"), "point")
    group_points = broadcast_or_salted_join(
        group_points, peer_groups.select("group").distinct(), ["group"], "semi"
    )
    estimates = peer_groups.join(
        fit_robust_covariance(group_points, list(FEATURES.values()), support), "group"
    )
    estimates = estimates.select(
        F.col("own_group").alias(group_col),
        F.struct("centre", "whitening").alias(estimate_col),
    )
    distance = F.sqrt(
        squared_mahalanobis(F.col(point_col), F.col(estimate_col), len(FEATURES))
    )
    is_inlier = (
        F.col("distance") <= chi_square_quantile(confidence, len(FEATURES)) ** 0.5
    )
    return (
        broadcast_or_salted_join(
            with_features, estimates, [group_col], "left", row_bytes=512
        )
        .withColumn("distance", distance)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(is_inlier, F.lit(True)))
        .drop(point_col, group_col, estimate_col)
    )


def _group_key(columns: Sequence[str]) -> Column:
    """Hash the columns as a JSON array, which preserves the positions of nulls."""
    return F.xxhash64(
        F.to_json(F.array(F.lit(""), *[F.col(name).cast("string") for name in columns]))
    )


def _find_narrowest_peer_groups(passed: DataFrame, min_group: int) -> DataFrame:
    """Map each ``own_group`` to the finest ``group`` in its rollup hierarchy with at least ``min_group`` rows."""
    group_counts = passed.groupBy("circles").count()
    rollup_levels = group_counts.select(
        F.col("circles")[0].alias("own_group"), F.posexplode("circles"), "count"
    )
    eligible_groups = (
        rollup_levels.groupBy("col")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_group)
    )
    return (
        rollup_levels.join(eligible_groups, "col")
        .groupBy("own_group")
        .agg(F.min_by("col", "pos").alias("group"))
    )


def _measure(texts: pa.Array) -> tuple:
    data, offsets = to_utf8_buffer(texts)
    hashes, n_words = word_hashes(texts)
    is_space = is_whitespace(data)
    is_continuation_byte = data & 0xC0 == 0x80
    non_letters = np.flatnonzero(
        ~is_space & (data < 0x80) & ~in_ascii_range(data | 0x20, "a", "z")
    )
    symbols = non_letters[np.isin(data[non_letters], list(SYMBOLS))]
    return (
        n_words,
        np.diff(offsets) - count_per_segment(is_space | is_continuation_byte, offsets),
        np.diff(np.searchsorted(symbols, offsets)),
        count_per_segment(in_ascii_range(data, "A", "Z"), offsets),
        np.diff(np.searchsorted(non_letters, offsets)),
        *_count_lines(texts),
        _count_repeated_words(hashes, n_words),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines, lines_per_text = split_lines(texts)
    keys = (
        segment_ids(lines_per_text) << 32 | lines.dictionary_encode().indices.to_numpy()
    )[word_counts(lines) > 0]
    n_lines = np.bincount(keys >> 32, minlength=len(texts))
    return n_lines, n_lines - np.bincount(np.unique(keys) >> 32, minlength=len(texts))


def _count_repeated_words(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    text_ids = segment_ids(n_words)
    last_offset = WINDOW_WORDS - 1
    starts = np.flatnonzero(text_ids[:-last_offset] == text_ids[last_offset:])
    ngram_hashes = text_ids[starts].astype(np.uint64)
    for offset in range(WINDOW_WORDS):
        ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + hashes[starts + offset]
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        starts[order[np.r_[duplicates, duplicates + 1]]][:, None]
        + np.arange(WINDOW_WORDS)
    ] = True
    return np.bincount(text_ids[is_repeated], minlength=len(n_words))
