"""Streaming queries, each run by replaying the input tables as several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.jobs.training import fit_family
from furlong.sources.tables import read_table
from furlong.sources.workspace import Workspace
from furlong.streaming.health import follow_fetch_health
from furlong.streaming.ingest import follow_history, follow_payouts
from furlong.streaming.landing import Landing
from furlong.streaming.picks import follow_cards, follow_picks, follow_scores


def stream_ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the runner history incrementally as programme and runner documents arrive."""
    landing_zone = _replay_tables(spark, data_dir, "programme_docs", "runner_docs")
    return follow_history(spark, landing_zone, Workspace.scratch(spark))


def stream_ingest_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payouts table incrementally as dividend documents and their corrections arrive."""
    programme_docs_df = read_table(spark, data_dir, "programme_docs")
    return follow_payouts(
        programme_docs_df,
        _replay_tables(spark, data_dir, "payout_docs"),
        Workspace.scratch(spark),
    )


def stream_dedup_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming picks and write them to a table."""
    return follow_picks(
        spark, _replay_tables(spark, data_dir, "picks"), Workspace.scratch(spark)
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runner fetches by day and failure reason as documents arrive."""
    return follow_fetch_health(
        spark, _replay_tables(spark, data_dir, "runner_docs"), Workspace.scratch(spark)
    )


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ridge models, then use them to generate picks as race cards arrive."""
    workspace = Workspace.scratch(spark)
    fit_family(
        read_table(spark, data_dir, "runner_history"), "ridgeclassifier", workspace
    )
    return follow_cards(
        spark,
        _replay_tables(spark, data_dir, "race_cards"),
        workspace,
        "ridgeclassifier",
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running bet metrics as picks and payouts arrive independently."""
    return follow_scores(
        spark,
        _replay_tables(spark, data_dir, "picks", "payouts"),
        Workspace.scratch(spark),
    )


def _replay_tables(spark: SparkSession, data_dir: str, *tables: str) -> Landing:
    return Landing.replaying(
        {name: read_table(spark, data_dir, name) for name in tables}
    )
