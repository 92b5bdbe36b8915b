"""URL filtering by rules and by the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and another on rejected ones. A URL's score is the
difference of its per-byte log-likelihoods, calibrated into a probability on held-out URLs.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm.frames import (
    with_text_metrics,
    prepare_workers,
    text_digest,
    iter_text_slices,
    with_struct_fields,
)
from furlong.llm.probability import fit_calibration, sigmoid
from furlong.llm.texts import segment_positions, segment_sums, to_utf8_buffer
from furlong.operators.arrow import values
from furlong.operators.bounded import broadcast_model
from furlong.operators.skew import (
    broadcast_or_salted_join,
    fits_broadcast,
    temp_column_name,
)
from furlong.session import pin, count_rows

ALLOW, BLOCK = "allow", "block"

# A context and the following byte must fit in one signed 64-bit integer.
MAX_ORDER = 6

# Sentinels for the start and end of a URL. These bytes never occur in valid UTF-8.
_START, _END = 0xFE, 0xFF
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Approximate size of one n-gram in a model, including its lower-order suffixes.
_BYTES_PER_NGRAM = 48

# Ratios are binned to this many decimals for calibration. They are means of logarithms, so their range is small.
_RATIO_DECIMALS = 4


class UrlRule(NamedTuple):
    """A verdict for paths that start with ``path`` on a host or any of its subdomains."""

    verdict: str
    host: str
    path: str


class MarkovModel:
    """A byte-level language model with Witten-Bell smoothing.

    Each context is interpolated with the next shorter one, weighted by its number of distinct following bytes.
    An unseen context backs off to the shorter one, so the effective order varies from byte to byte.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels = []
        for context_bytes in range(order + 1):
            suffixes, inverse = np.unique(
                _ngram_suffix(ngrams, context_bytes + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            contexts, num_successors = np.unique(suffixes >> 8, return_counts=True)
            self._levels.append(
                (
                    suffixes,
                    suffix_counts,
                    contexts,
                    num_successors,
                    segment_sums(suffix_counts, num_successors),
                )
            )

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log-probability of each n-gram's last byte given the preceding bytes."""
        probability = np.full(len(ngrams), 1 / 256)
        for context_bytes, (
            known_suffixes,
            suffix_counts,
            contexts,
            num_successors,
            totals,
        ) in enumerate(self._levels):
            suffixes = _ngram_suffix(ngrams, context_bytes + 1)
            suffix_index, has_suffix = _lookup_sorted(known_suffixes, suffixes)
            context_index, has_context = _lookup_sorted(contexts, suffixes >> 8)
            interpolated = (
                suffix_counts[suffix_index] * has_suffix
                + num_successors[context_index] * probability
            ) / (totals + num_successors)[context_index]
            probability = np.where(has_context, interpolated, probability)
        return np.log(probability)


@dataclass(frozen=True)
class UrlModel:
    """Both language models, and the linear calibration from their log ratio to the log odds of acceptance."""

    accepted: MarkovModel
    rejected: MarkovModel
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratio(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's per-byte log-likelihood ratio of the accepted model to the rejected model."""
        ngrams, lengths = _pack_ngrams(urls, self.order)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        ngram_ratios = self.accepted.log_probabilities(
            unique_ngrams
        ) - self.rejected.log_probabilities(unique_ngrams)
        return segment_sums(ngram_ratios[inverse], lengths) / lengths


@dataclass(frozen=True)
class DistributedUrlModel:
    """A `UrlModel` too large to broadcast, stored as a DataFrame of ``count`` per ``gram`` and ``accepted`` flag."""

    counts: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Return the ``digest`` and ``log_ratio`` of each distinct ``text``."""
        url_ngrams = _explode_ngrams(
            urls.distinct().withColumn("digest", text_digest()), self.order
        )
        probabilities = (
            url_ngrams.select("gram")
            .distinct()
            .selectExpr("gram", "explode(array(true, false)) accepted", "1 / 256 p")
        )
        for context_bytes in range(self.order + 1):
            suffix = F.col("gram") % 256 ** (context_bytes + 1)
            key_columns = {"shorter": suffix, "context": F.shiftright(suffix, 8)}
            context_keys = ["accepted", "context"]
            suffix_counts = pin(
                self.counts.withColumns(key_columns)
                .groupBy(*context_keys, "shorter")
                .agg(F.sum("count").alias("seen"))
            )
            context_stats = suffix_counts.groupBy(context_keys).agg(
                F.count("*").alias("followers"), F.sum("seen").alias("total")
            )
            probabilities = broadcast_or_salted_join(
                probabilities.withColumns(key_columns),
                suffix_counts,
                [*context_keys, "shorter"],
                "left",
            )
            probabilities = broadcast_or_salted_join(
                probabilities, context_stats, context_keys, "left"
            ).selectExpr(
                "gram",
                "accepted",
                "nvl((nvl(seen, 0) + followers * p) / (total + followers), p) as p",
            )
        ngram_ratios = probabilities.groupBy("gram").agg(
            F.expr("sum(if(accepted, ln(p), -ln(p))) as difference")
        )
        return (
            broadcast_or_salted_join(url_ngrams, ngram_ratios, ["gram"])
            .groupBy("digest")
            .agg(F.avg("difference").alias("log_ratio"))
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and that rule's ``verdict``.

    Host and path are empty if the URL is null or has no ``://``. Rule and verdict are null if no rule matches.
    Ties between rules of equal length go to the longer host, then to the blocking rule.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked_rules
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return with_struct_fields(
        pages.withColumns({"host": host, "path": path}), best_match, ["rule", "verdict"]
    )


def fit_url_model(
    labelled: DataFrame, order: int = 4
) -> UrlModel | DistributedUrlModel | None:
    """Train on every distinct ``url`` whose ``verdict`` is allow or block. Return None if either class is missing.

    For calibration, models trained on 80% of the URLs score the held-out 20%.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_ORDER}")
    valid_rows = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
    examples = valid_rows.select(
        (F.col("verdict") == ALLOW).alias("accepted"), _normalised_url().alias("text")
    )
    is_held_out = F.pmod(F.xxhash64(text_digest()), F.lit(5)) == 0
    examples = pin(
        examples.filter("text != ''").distinct().withColumn("held_out", is_held_out)
    )
    counts = pin(
        _explode_ngrams(examples, order).groupBy("accepted", "held_out", "gram").count()
    )
    class_splits = counts.select("accepted", "held_out").distinct().collect()
    if len({split.accepted for split in class_splits}) < 2:
        return None
    model = _build_model(counts, F.lit(True), order)
    if len(class_splits) < 4:
        return model
    held_out_scores = _with_scores(
        examples.filter("held_out"),
        F.col("text"),
        _build_model(counts, ~F.col("held_out"), order),
    )
    histogram = (
        held_out_scores.groupBy(
            F.round("log_ratio", _RATIO_DECIMALS).alias("ratio"), "accepted"
        )
        .count()
        .toArrow()
    )
    histogram = histogram.sort_by([("ratio", "ascending"), ("accepted", "ascending")])
    slope, intercept = fit_calibration(
        *(values(histogram, name) for name in histogram.column_names)
    )
    return replace(model, slope=slope, intercept=intercept)


def score_urls(
    pages: DataFrame, model: UrlModel | DistributedUrlModel | None
) -> DataFrame:
    """Add the ``log_ratio`` of each full ``url`` and its ``acceptance``, the calibrated probability.

    Without a model the ratio is 0 and the acceptance is 0.5. Both are null if the URL is null or has
    nothing after its scheme.
    """
    return _with_scores(pages, _normalised_url(), model)


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], min_acceptance: float = 0.5
) -> DataFrame:
    """Assign each ``url`` the ``verdict`` of its rule, falling back to a model trained on the rule-matched URLs.

    Adds the columns of `apply_rules` and `score_urls`. A null or empty URL is blocked, and an acceptance of
    exactly ``min_acceptance`` is allowed. Duplicate rows count once in training and get the same verdict.
    Empty input returns no rows.
    """
    with_rules = apply_rules(pages, rules)
    model_verdict = F.when(F.col("acceptance") >= min_acceptance, ALLOW).otherwise(
        BLOCK
    )
    return score_urls(with_rules, fit_url_model(with_rules)).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _build_model(
    counts: DataFrame, condition: Column, order: int
) -> UrlModel | DistributedUrlModel:
    training_counts = counts.filter(condition).select("accepted", "gram", "count")
    if not fits_broadcast(count_rows(counts) * _BYTES_PER_NGRAM):
        return DistributedUrlModel(training_counts, order)
    table = training_counts.toArrow()
    accepted, ngrams, ngram_counts = (
        values(table, name) for name in table.column_names
    )
    return UrlModel(
        *(
            MarkovModel(ngrams[mask], ngram_counts[mask], order)
            for mask in (accepted, ~accepted)
        ),
        order,
    )


def _with_scores(
    pages: DataFrame, url: Column, model: UrlModel | DistributedUrlModel | None
) -> DataFrame:
    if isinstance(model, DistributedUrlModel):
        join_key = temp_column_name()
        ratios = model.log_ratios(pages.select(url.alias("text")).filter("text != ''"))
        keyed = pages.drop("log_ratio").withColumn(join_key, F.xxhash64(url))
        scored = broadcast_or_salted_join(
            keyed, ratios.withColumnRenamed("digest", join_key), [join_key], "left"
        ).drop(join_key)
        return scored.withColumn(
            "acceptance",
            1 / (1 + F.exp(-model.slope * F.col("log_ratio") - model.intercept)),
        )
    model_broadcast = broadcast_model(pages.sparkSession, model)

    def score_batch(urls: pa.Array) -> tuple:
        ratio, margin = np.zeros((2, len(urls)))
        if fitted := model_broadcast.value:
            ratio = fitted.log_ratio(urls)
            margin = fitted.slope * ratio + fitted.intercept
        is_missing = np.diff(to_utf8_buffer(urls)[1]) == 0
        return pa.array(ratio, mask=is_missing), pa.array(
            sigmoid(margin), mask=is_missing
        )

    return with_text_metrics(
        pages, url, score_batch, "log_ratio double, acceptance double"
    )


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode each ``text`` into one row per n-gram, replacing the ``text`` column with ``gram``."""
    prepare_workers(urls.sparkSession)

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            ngrams, lengths = _pack_ngrams(texts, order)
            repeated_rows = rows.drop_columns(["text"]).take(
                np.repeat(np.arange(len(rows)), lengths)
            )
            yield repeated_rows.append_column("gram", pa.array(ngrams))

    return urls.mapInArrow(
        explode_batches, urls.drop("text").schema.toNullable().add("gram", "long")
    )


def _normalised_url() -> Column:
    """Return the URL lowercased and without its scheme, as the models expect it."""
    return F.regexp_replace(F.lower("url"), "^[a-z][a-z0-9+.-]*://", "")


def _pack_ngrams(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and end sentinel with its context into an int64. Also return the n-gram count per URL."""
    data, offsets = to_utf8_buffer(urls)
    symbols = np.insert(data, offsets[1:], _END)
    lengths = np.diff(offsets) + 1
    positions = segment_positions(lengths)
    ngrams = symbols.astype(np.int64)
    for lag in range(1, order + 1):
        ngrams |= (
            np.where(positions >= lag, np.roll(symbols, lag), _START).astype(np.int64)
            << 8 * lag
        )
    return ngrams, lengths


def _ngram_suffix(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (256**num_bytes - 1)


def _lookup_sorted(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    index = np.minimum(np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1)
    return index, sorted_keys[index] == lookup_keys
