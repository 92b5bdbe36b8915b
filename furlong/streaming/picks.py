"""Streaming jobs that predict, deduplicate and score picks as race cards, picks and payouts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions.codes import race_ref
from furlong.jobs.prediction import predict_picks
from furlong.jobs.training import get_tuned_model_store
from furlong.operators.unions import union_all
from furlong.plans.scoring import (
    place_payouts,
    settled_bets,
    summed_takings,
    with_rates,
)
from furlong.schemas import RUNNER_KEY
from furlong.session import run_concurrently, pin
from furlong.sources.workspace import Workspace
from furlong.streaming.landing import Landing
from furlong.streaming.live import (
    BatchLog,
    LiveTable,
    list_partitions,
    race_partition_key,
)

_SCORE_KEY_COLUMNS = {"folder": "string", "index_classifier": "string"}
_BET_METRIC_COLUMNS = {"played": "bigint", "paid": "bigint", "gain": "double"}


def follow_cards(
    spark: SparkSession,
    landing: Landing,
    workspace: Workspace,
    classifier: str = "ridgeclassifier",
) -> DataFrame:
    """Append picks predicted for incoming race cards by one classifier's saved models, and return all picks."""
    if classifier == "kneighborsclassifier":
        raise ValueError(
            "a neighbour vote is a join with the history; use the batch prediction for it"
        )
    picks_df = predict_picks(
        landing.stream(spark, "race_cards"),
        get_tuned_model_store(workspace).load(spark, [classifier]),
    )
    table_name = f"{classifier}_picks"
    return landing.append_to(
        picks_df.drop("rapport"),
        workspace.live(table_name),
        workspace.state(table_name),
    )


def follow_picks(
    spark: SparkSession, landing: Landing, workspace: Workspace
) -> DataFrame:
    """Deduplicate incoming picks, append them to the picks table and return the table.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state store retains every pick.
    """
    deduplicated_df = landing.stream(spark, "picks").dropDuplicates()
    return landing.append_to(
        deduplicated_df, workspace.live("picks"), workspace.state("follow_picks")
    )


def follow_scores(
    spark: SparkSession, landing: Landing, workspace: Workspace
) -> DataFrame:
    """Maintain and return a scoreboard per folder and classifier. Picks and payouts may arrive in any order.

    Each micro-batch recomputes only the partitions containing its races. The scoreboard sums the bet metrics
    across all partitions.
    """
    state_dir = workspace.state("follow_scores")
    picks_stream = landing.stream(spark, "picks").select(
        *_SCORE_KEY_COLUMNS, *RUNNER_KEY
    )
    payouts_stream = place_payouts(landing.stream(spark, "payouts")).select(
        "folder", *RUNNER_KEY, "pari", "rapport"
    )
    events_stream = union_all([picks_stream, payouts_stream])
    partition_key = race_partition_key(
        race_ref(), landing.buckets_for(spark, state_dir)
    )
    event_log = BatchLog(f"{state_dir}/events", dict(events_stream.dtypes))
    metrics_table = LiveTable(
        f"{state_dir}/takings",
        {**_SCORE_KEY_COLUMNS, "held_in": "string", **_BET_METRIC_COLUMNS},
    )
    scoreboard = LiveTable(
        workspace.live("scoreboard"),
        {**_SCORE_KEY_COLUMNS, **_BET_METRIC_COLUMNS, "pct": "double"},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = pin(batch_df.distinct().withColumn("part", partition_key))
        _, partitions = run_concurrently(
            spark,
            lambda: event_log.record(batch_df, batch_id),
            lambda: list_partitions(batch_df),
        )
        affected_df = event_log.read(spark, partitions).withColumnRenamed(
            "part", "held_in"
        )
        picks_df = affected_df.filter("index_classifier is not null")
        payouts_df = affected_df.filter("index_classifier is null")
        settled_df = settled_bets(
            picks_df, payouts_df, ["index_classifier", "held_in"], within=["folder"]
        )
        unchanged_df = metrics_table.read(spark).filter(
            ~F.col("held_in").isin(partitions)
        )
        metrics_df = pin(
            unchanged_df.unionByName(
                settled_df.groupBy(*_SCORE_KEY_COLUMNS, "held_in").agg(
                    *summed_takings()
                )
            )
        )
        totals_df = with_rates(
            metrics_df.groupBy(*_SCORE_KEY_COLUMNS).agg(*summed_takings())
        )
        run_concurrently(
            spark,
            lambda: metrics_table.replace_all(metrics_df),
            lambda: scoreboard.replace_all(totals_df),
        )

    landing.for_each_batch(events_stream, process_batch, state_dir)
    return scoreboard.read(spark)
