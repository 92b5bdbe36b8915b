"""Streaming health metrics for runner document fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.dates import utc_day
from furlong.sources.documents import REJECT_REASONS, RUNNERS, validate_documents
from furlong.sources.workspace import Workspace
from furlong.streaming.landing import Landing
from furlong.streaming.live import LiveTable


def follow_fetch_health(
    spark: SparkSession, landing: Landing, workspace: Workspace
) -> DataFrame:
    """Count deliveries, distinct fetches and fetch outcomes per UTC day, and return the stored counts.

    Duplicates can arrive weeks late, so the deduplication state retains every fetch ID with no watermark.
    """
    documents_df = landing.stream(spark, RUNNERS.table)
    fetch_day = utc_day(F.col("fetched_at")).alias("fetch_day")
    outcome = F.coalesce("reason", F.lit("usable")).alias("outcome")
    fetches_df = (
        validate_documents(documents_df, RUNNERS)
        .select("doc_id", fetch_day, outcome)
        .dropDuplicates(["doc_id"])
    )
    deliveries_df = documents_df.select(fetch_day)
    counts_df = (
        fetches_df.unionByName(deliveries_df, allowMissingColumns=True)
        .groupBy("fetch_day")
        .agg(
            F.count_if(F.col("outcome").isNull()).alias("deliveries"),
            F.count("outcome").alias("fetches"),
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in ("usable", *REJECT_REASONS)
            ],
        )
    )
    table = LiveTable(workspace.live("fetch_health"), dict(counts_df.dtypes))
    state_dir = workspace.state("follow_health")
    landing.for_each_batch(
        counts_df,
        lambda batch_df, _: table.replace_all(batch_df),
        state_dir,
        mode="complete",
    )
    return table.read(spark)
