"""Upsert and deduplication helpers for the runner history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions.codes import finish_label
from furlong.functions.numbers import finite_or_null
from furlong.operators.ranking import with_row_numbers
from furlong.operators.skew import broadcast_or_salted_join, latest_per_key
from furlong.operators.unions import union_with_source
from furlong.schemas import RACE_KEY, RUNNER_KEY


def with_line_ids(df: DataFrame, offset: int = 0) -> DataFrame:
    """Add a sequential ``line_id`` to ingested rows, ordered by runner key and starting at ``offset + 1``."""
    order_cols = [name for name in RUNNER_KEY if name in df.columns]
    numbered_df = with_row_numbers(df, [], [*order_cols, F.xxhash64(*df.columns)])
    return numbered_df.select((F.col("row_no") + offset).alias("line_id"), *df.columns)


def deduplicate_runners(history: DataFrame) -> DataFrame:
    """Keep the latest row per runner by ``line_id``, with the runner's original row count in ``copies``.

    Rows with a null runner number cannot be identified as duplicates, so they are all kept.
    """
    fallback_key = F.when(F.col("numero").isNull(), F.col("line_id"))
    keyed_df = history.drop("copies").withColumn("_unnumbered", fallback_key)
    latest_df = latest_per_key(
        keyed_df,
        [*RUNNER_KEY, "_unnumbered"],
        ["line_id"],
        F.count("*").alias("copies"),
    )
    return latest_df.drop("_unnumbered")


def exclude_races(history: DataFrame, excluded_races: DataFrame) -> DataFrame:
    """Anti-join the history against ``excluded_races`` on the race key."""
    return broadcast_or_salted_join(
        history, excluded_races.select(*RACE_KEY).distinct(), RACE_KEY, "left_anti"
    )


def summarise_upsert(
    merged_df: DataFrame, existing_df: DataFrame, ingested_df: DataFrame
) -> DataFrame:
    """Return each race's upsert outcome (kept, inserted or replaced), runner and placed counts, and sum of odds."""
    sources = {
        "merged": merged_df.select(
            *RACE_KEY, "ordre_arrivee", finite_or_null("rapport").alias("rapport")
        ),
        "before": existing_df.select(*RACE_KEY),
        "ingested": ingested_df.select(*RACE_KEY),
    }
    outcome_sql = """case when not any(part = 'ingested') then 'kept'
                      when any(part = 'before') then 'replaced' else 'inserted' end"""
    return (
        union_with_source(sources, "part")
        .groupBy(*RACE_KEY)
        .agg(
            F.expr(outcome_sql).alias("outcome"),
            F.count_if(F.col("part") == "merged").alias("runners"),
            F.sum(finish_label(F.col("ordre_arrivee"))).alias("placed"),
            F.coalesce(F.sum("rapport"), F.lit(0.0)).alias("rapport_sum"),
        )
    )
