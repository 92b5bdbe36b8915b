"""Backfill a long date range in resumable batches, so that an interruption loses only the current batch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.days import filter_by_days
from furlong.jobs.ingest import IngestRequest, ingest_history
from furlong.operators.bounded import collect_bounded, create_local_df
from furlong.operators.skew import latest_per_key
from furlong.plans.fetches import programme_days
from furlong.sources.file_table import FileTable
from furlong.sources.workspace import Workspace

DAYS_PER_INSTALMENT = 100

# Any other status means the day had no usable programme; such days are retried with `retry_failed`.
FINISHED = ("loaded", "empty")

_LEDGER_COLUMNS = {
    "folder": "string",
    "race_date": "date",
    "status": "string",
    "races": "bigint",
    "runners": "bigint",
    "attempt": "int",
}


def backfill_history(
    programme_docs: DataFrame,
    runner_docs: DataFrame,
    workspace: Workspace,
    days: Sequence[date],
    folder: str = "",
    max_days: int | None = None,
    retry_failed: bool = False,
    days_per_instalment: int = DAYS_PER_INSTALMENT,
) -> DataFrame:
    """Ingest the days not yet recorded in the ledger, and return the ledger entries for all requested days.

    A day is recorded only after its files are written; if the job is interrupted in between, the next run
    overwrites those files. ``max_days`` limits the days processed per run, e.g. to fit a maintenance window.
    """
    spark = programme_docs.sparkSession
    ledger = FileTable(workspace.state("backfill"), _LEDGER_COLUMNS, ("folder",)).at(
        folder
    )
    entries = collect_bounded(
        _read_latest_ledger_entries(spark, ledger, days), len(days), "ledger entries"
    )
    attempt = max((entry.attempt for entry in entries), default=0) + 1
    recorded_days = {entry.race_date for entry in entries}
    pending_days = [day for day in days if day not in recorded_days]
    if retry_failed:
        pending_days += sorted(
            entry.race_date for entry in entries if entry.status not in FINISHED
        )
    pending_days = pending_days[:max_days]

    for offset in range(0, len(pending_days), days_per_instalment):
        batch_days = pending_days[offset : offset + days_per_instalment]
        programmes_df = filter_by_days(programme_docs, batch_days)
        runners_df = filter_by_days(runner_docs, batch_days)
        request = IngestRequest(
            min(batch_days), max(batch_days) + timedelta(1), folder=folder
        )
        ingested_df = ingest_history(programmes_df, runners_df, workspace, request)
        ledger.write(
            _build_ledger_entries(batch_days, programmes_df, ingested_df).withColumn(
                "attempt", F.lit(attempt)
            ),
            "append",
        )
    return _read_latest_ledger_entries(spark, ledger, days).drop("attempt")


def _read_latest_ledger_entries(
    spark: SparkSession, ledger: FileTable, days: Sequence[date]
) -> DataFrame:
    return latest_per_key(ledger.read(spark, days), ["race_date"], ["attempt"])


def _build_ledger_entries(
    days: Sequence[date], programme_docs: DataFrame, ingested_df: DataFrame
) -> DataFrame:
    daily_counts_df = ingested_df.groupBy("race_date").agg(
        F.countDistinct("reunion", "course").alias("races"),
        F.count("*").alias("runners"),
    )
    status_sql = """case when landed is null then 'missing' when not landed then 'failed'
                     when runners = 0 then 'empty' else 'loaded' end"""
    return (
        create_local_df(
            ingested_df.sparkSession, [(day,) for day in days], "race_date date"
        )
        .join(programme_days(programme_docs), "race_date", "left")
        .join(daily_counts_df, "race_date", "left")
        .fillna(0, ["races", "runners"])
        .withColumn("status", F.expr(status_sql))
    )
