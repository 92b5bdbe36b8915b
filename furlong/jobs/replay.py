"""Replay a season from the raw documents to compute each classifier's monthly returns."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.days import day_range, get_distinct_dates, filter_by_days
from furlong.jobs.ingest import (
    get_covered_partitions,
    get_dividend_rejects,
    filter_fetched_by_race_day,
    get_programme_rejects,
    get_runner_rejects,
)
from furlong.jobs.prediction import load_or_train_models, predict_picks, write_picks
from furlong.jobs.scoring import write_score_detail, write_scores
from furlong.jobs.training import DEFAULT_OPTIONS, TrainingOptions
from furlong.plans.dividends import extract_payouts
from furlong.plans.features import filter_specialities
from furlong.plans.history import with_line_ids
from furlong.plans.programmes import payout_races, active_races
from furlong.plans.runners import build_runner_rows, validate_runners
from furlong.session import run_concurrently, pin
from furlong.sources.documents import (
    DIVIDENDS,
    PROGRAMMES,
    RUNNERS,
    validate_and_deduplicate,
)
from furlong.sources.workspace import Workspace, filter_by_folders


def replay_months(
    programme_docs: DataFrame,
    runner_docs: DataFrame,
    payout_docs: DataFrame,
    history: DataFrame,
    param_files: DataFrame,
    workspace: Workspace,
    months: Sequence[date] | None = None,
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Ingest, predict and score the months of the given dates (default: all), each in a folder like ``03 2024``.

    Picks use only data available on race day. Each step processes all months in one batch and overwrites
    what it covers, so months can be run individually, batched or rerun. Returns each classifier's score per
    folder and payout file, with the folder's ``cards`` count and the classifier's ``picks`` count in that folder.
    """
    spark = history.sparkSession
    month_starts = sorted(
        {
            day.replace(day=1)
            for day in (
                get_distinct_dates(programme_docs) if months is None else months
            )
        }
    )
    folders = [f"{start:%m %Y}" for start in month_starts]
    days = [
        day
        for start in month_starts
        for day in day_range(
            start, count=calendar.monthrange(start.year, start.month)[1]
        )
    ]
    programmes, runners, dividends = (
        filter_by_days(docs, None if months is None else days)
        for docs in (programme_docs, runner_docs, payout_docs)
    )

    def predict() -> None:
        _write_cards(
            filter_fetched_by_race_day(programmes),
            filter_fetched_by_race_day(runners),
            workspace,
            options.specialities,
        )
        cards = filter_specialities(
            filter_by_folders(workspace.cards.read(spark), folders),
            options.specialities,
        )
        cards = pin(with_line_ids(pin(cards)))
        model_sets = load_or_train_models(
            cards, history, param_files, workspace, options
        )
        write_picks(
            pin(predict_picks(cards, model_sets).withColumn("folder", _month_folder())),
            cards,
            model_sets,
            workspace.picks,
        )

    run_concurrently(
        spark,
        predict,
        lambda: _write_payouts(programmes, dividends, workspace, options.specialities),
    )

    picks, payouts = (
        pin(filter_by_folders(table.read(spark), folders))
        for table in (workspace.picks, workspace.payouts)
    )
    _, scores = run_concurrently(
        spark,
        lambda: write_score_detail(picks, payouts, workspace),
        lambda: write_scores(picks, payouts, workspace),
    )
    card_counts = (
        filter_by_folders(workspace.cards.read(spark), folders)
        .groupBy("folder")
        .agg(F.count("*").alias("cards"))
    )
    pick_counts = picks.groupBy("folder", "index_classifier").agg(
        F.count("*").alias("picks")
    )
    summary_df = (
        scores.filter("not is_total")
        .join(card_counts, "folder")
        .join(pick_counts, ["folder", "index_classifier"])
    )
    return summary_df.select(
        "folder",
        "result_specialite",
        "index_classifier",
        "cards",
        "picks",
        "gain",
        "played",
        "paid",
        "pct",
    )


def _month_folder() -> Column:
    return F.date_format("race_date", "MM yyyy")


def _add_month_folder(*dfs: DataFrame) -> list[DataFrame]:
    return [df.withColumn("folder", _month_folder()) for df in dfs]


def _write_cards(
    programme_docs: DataFrame,
    runner_docs: DataFrame,
    workspace: Workspace,
    specialities: Sequence[str],
) -> None:
    programmes = pin(validate_and_deduplicate(programme_docs, PROGRAMMES))
    validated_runners = pin(
        validate_runners(validate_and_deduplicate(runner_docs, RUNNERS))
    )
    cards_df = build_runner_rows(
        filter_specialities(active_races(programmes), specialities), validated_runners
    )
    workspace.cards.replace(
        *_add_month_folder(cards_df, get_covered_partitions(programmes, specialities))
    )
    workspace.quarantine.add(
        *get_programme_rejects(programmes), *get_runner_rejects(validated_runners)
    )


def _write_payouts(
    programme_docs: DataFrame,
    payout_docs: DataFrame,
    workspace: Workspace,
    specialities: Sequence[str],
) -> None:
    programmes = pin(validate_and_deduplicate(programme_docs, PROGRAMMES))
    dividends = pin(validate_and_deduplicate(payout_docs, DIVIDENDS))
    payouts_df = extract_payouts(
        filter_specialities(payout_races(programmes), specialities), dividends
    )
    workspace.payouts.replace(
        *_add_month_folder(payouts_df, get_covered_partitions(programmes, specialities))
    )
    workspace.quarantine.add(
        *get_programme_rejects(programmes), *get_dividend_rejects(dividends)
    )
