"""Daily pipeline: ingest today's cards and yesterday's results, predict picks, and load the warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.days import filter_by_days
from furlong.jobs.ingest import (
    IngestRequest,
    ingest_cards,
    ingest_catalogue,
    ingest_payouts,
)
from furlong.jobs.prediction import predict_with_ensemble
from furlong.operators.unions import union_with_source
from furlong.plans.history import with_line_ids
from furlong.session import run_concurrently, pin
from furlong.sources.workspace import Workspace


def run_daily_pipeline(
    programme_docs: DataFrame,
    runner_docs: DataFrame,
    payout_docs: DataFrame,
    history: DataFrame,
    workspace: Workspace,
    first_day: date,
    last_day: date | None = None,
    folder: str = "",
) -> DataFrame:
    """Run the pipeline for one day, or backfill a date range in a single run.

    Every step is idempotent and overwrites the days it covers, so days can be run individually, batched,
    rerun or retried after an interruption. Returns the number of stored cards, picks, payouts and races
    for each affected race day.
    """
    spark = history.sparkSession
    warehouse = workspace.daily_warehouse
    num_days = ((last_day or first_day) - first_day).days + 1
    today_request = IngestRequest(first_day, count=num_days, folder=folder)
    yesterday_request = IngestRequest(
        first_day - timedelta(1), count=num_days, folder=folder
    )

    def load_table(table: str, df: DataFrame, request: IngestRequest) -> None:
        dfs_with_folder = [
            frame.withColumn("folder", F.lit(folder))
            for frame in (df, filter_by_days(programme_docs, request.days))
        ]
        warehouse.load(table, *dfs_with_folder)

    def predict() -> None:
        cards = pin(
            with_line_ids(
                ingest_cards(programme_docs, runner_docs, workspace, today_request)
            )
        )
        load_table(
            "picks",
            predict_with_ensemble(cards, history, workspace, folder),
            today_request,
        )

    run_concurrently(
        spark,
        predict,
        lambda: load_table(
            "payouts",
            ingest_payouts(programme_docs, payout_docs, workspace, yesterday_request),
            yesterday_request,
        ),
        lambda: load_table(
            "race_list",
            with_line_ids(
                ingest_catalogue(programme_docs, workspace, yesterday_request)
            ),
            yesterday_request,
        ),
    )

    def read_table(table: str) -> DataFrame:
        return warehouse.read(spark, table).filter(F.col("folder") == folder)

    days = sorted({*yesterday_request.days, *today_request.days})
    outputs = {
        "cards": workspace.cards.at(folder).read(spark, days),
        "picks": read_table("picks"),
        "payouts": read_table("payouts"),
        "races": read_table("race_list"),
    }
    dates_by_source = {
        name: df.select("race_date")
        for name, df in {"programmes": programme_docs, **outputs}.items()
    }
    count_exprs = [F.count_if(F.col("part") == name).alias(name) for name in outputs]
    return (
        filter_by_days(union_with_source(dates_by_source, "part"), days)
        .groupBy("race_date")
        .agg(*count_exprs)
    )
