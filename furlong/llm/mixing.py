"""Source mixing to target weights using systematic sampling (Madow, 1949).

The documents of each source are ordered and their expected copy counts are accumulated. After applying one
random offset, a document is emitted once for each integer boundary that its interval of the cumulative sum
crosses. Ordering by size keeps each source's sampled word count within one document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.llm.frames import with_text_metrics, deduplicate_by_key, text_digest
from furlong.llm.texts import word_counts
from furlong.operators.ranking import with_row_numbers
from furlong.operators.skew import broadcast_or_salted_join, temp_column_name
from furlong.session import pin


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    numbered = with_row_numbers(
        docs.select("source").distinct(), [], [F.col("source").asc_nulls_last()]
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("row_no") - 1) % len(cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``budget`` times the total word count.

    ``weights`` has one ``weight`` per ``source``. A source's target is its share of the budget, capped at
    ``max_epochs`` times its own word count; the excess is redistributed to the other sources by weight.

    Returns one row per input row with ``doc_id``, ``source``, ``digest`` (of the text), ``size`` (words),
    ``source_size``, ``target``, ``copies`` and ``taken`` (words). Null is treated as a regular source. Sources
    without a positive weight and texts that are null or have no words are never sampled. Duplicate rows and
    rows with a null id count as separate documents, and ties in size are broken deterministically by ``seed``.
    Other columns are ignored; empty input returns no rows.
    """

    def count_words(texts: pa.Array) -> tuple:
        return (word_counts(texts),)

    with_sizes = with_text_metrics(
        docs.select("doc_id", "source", "text"), "text", count_words, "size long"
    )
    doc_sizes = pin(
        with_sizes.select(
            "doc_id", _source_key(), text_digest().alias("digest"), "size"
        )
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    rates = _with_sampling_rates(
        source_sizes, weights.select(_source_key(), "weight"), budget, max_epochs
    )
    tie_break = F.xxhash64("doc_id", "digest", F.lit(seed))
    ranked = broadcast_or_salted_join(
        with_row_numbers(doc_sizes, ["origin"], [F.desc("size"), tie_break]),
        rates,
        ["origin"],
    )

    # All documents in a source share one rate, so multiplying gives the prefix sum without accumulating
    # rounding error. The integer part of the rate crosses the same number of boundaries at any position.
    offset = F.pmod(F.xxhash64("origin.source", F.lit(seed)), F.lit(2**24)) / 2**24
    base_copies = F.floor("rate")
    fraction = F.col("rate") % 1
    extra_copies = F.floor(F.col("row_no") * fraction + offset) - F.floor(
        (F.col("row_no") - 1) * fraction + offset
    )
    return ranked.withColumn(
        "copies", F.when(F.col("size") > 0, base_copies + extra_copies).otherwise(0)
    ).selectExpr(
        "doc_id",
        "origin.source",
        "digest",
        "size",
        "source_size",
        "rate * source_size as target",
        "copies",
        "copies * size as taken",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Return the documents with all their columns, each replicated according to `plan_mix`.

    Rows with the same id, source and text are deduplicated to one row, which receives their total copy count.
    """
    key_col = temp_column_name()
    counts_col = temp_column_name()
    plan = plan_mix(docs, weights, budget, max_epochs, seed)
    totals = F.struct(
        F.sum("copies").cast("int").alias("copies"), F.count("*").alias("rows")
    )
    copy_counts = plan.groupBy(
        F.struct("doc_id", "source", "digest").alias(key_col)
    ).agg(totals.alias(counts_col))
    keyed = docs.withColumn(
        key_col, F.struct("doc_id", "source", text_digest().alias("digest"))
    )
    sampled = broadcast_or_salted_join(
        keyed, copy_counts.filter(f"{counts_col}.copies > 0"), [key_col]
    )
    deduplicated = sampled.filter(f"{counts_col}.rows = 1").union(
        deduplicate_by_key(sampled.filter(f"{counts_col}.rows > 1"), key_col)
    )
    return deduplicated.withColumn(
        key_col, F.explode(F.sequence(F.lit(1), f"{counts_col}.copies"))
    ).drop(key_col, counts_col)


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").alias("source")).alias("origin")


def _with_sampling_rates(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``rate``, the expected number of copies per document for each source.

    Uses water-filling: each target is ``scale * weight``, up to the source's cap. The scale is increased until
    the uncapped sources use up the remaining budget; each further iteration caps at least one more source.
    """
    weighted = pin(
        source_sizes.join(weights, "origin", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_scale = weighted.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    rate = F.least(
        F.try_divide(F.col("weight") * scale, F.col("source_size")),
        F.lit(float(max_epochs)),
    )
    return weighted.select("origin", "source_size", rate.alias("rate"))
