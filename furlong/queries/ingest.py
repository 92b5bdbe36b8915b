"""Ingestion queries and data quality reports for the fetched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.days import get_date_span
from furlong.jobs import ingest
from furlong.jobs.backfill import backfill_history
from furlong.jobs.rejects import quarantine_documents
from furlong.operators.unions import union_all
from furlong.plans.fetches import missing_documents, parse_requests, requested_days
from furlong.plans.programmes import active_races
from furlong.plans.runners import entry_verdicts, validate_runners, count_missing_fields
from furlong.sources.documents import (
    DIVIDENDS,
    PROGRAMMES,
    RUNNERS,
    validate_and_deduplicate,
)
from furlong.sources.tables import read_table, read_tables
from furlong.sources.workspace import Workspace


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the runner history for all dates and return the written rows."""
    documents = read_tables(spark, data_dir, "programme_docs", "runner_docs")
    return ingest.ingest_history(*documents, Workspace.scratch(spark))


def ingest_race_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the race cards for all dates, as of race day, and return the written rows."""
    documents = read_tables(spark, data_dir, "programme_docs", "runner_docs")
    return ingest.ingest_cards(*documents, Workspace.scratch(spark))


def ingest_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the win and place payouts for all dates and return the written rows."""
    documents = read_tables(spark, data_dir, "programme_docs", "payout_docs")
    return ingest.ingest_payouts(*documents, Workspace.scratch(spark))


def ingest_race_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the race catalogue for all dates and return the written rows."""
    return ingest.ingest_catalogue(
        read_table(spark, data_dir, "programme_docs"), Workspace.scratch(spark)
    )


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half of the dates, resume in a second run and return the status of each date."""
    programme_docs, runner_docs = read_tables(
        spark, data_dir, "programme_docs", "runner_docs"
    )
    days = get_date_span(programme_docs)
    backfill_args = programme_docs, runner_docs, Workspace.scratch(spark), days
    backfill_history(*backfill_args, max_days=len(days) // 2)
    return backfill_history(*backfill_args)


def programme_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active races, each with its meeting's track."""
    return active_races(
        validate_and_deduplicate(
            read_table(spark, data_dir, "programme_docs"), PROGRAMMES
        )
    )


def runner_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runners in the latest documents with their validation status: ok, unpriced or malformed."""
    return entry_verdicts(_load_validated_runners(spark, data_dir))


def missing_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often ingestion zero-fills a column because the field is missing for an entire race."""
    return count_missing_fields(
        programme_races(spark, data_dir), _load_validated_runners(spark, data_dir)
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all invalid documents and return them with their rejection reasons."""
    documents = {
        kind: read_table(spark, data_dir, kind.table)
        for kind in (PROGRAMMES, RUNNERS, DIVIDENDS)
    }
    return quarantine_documents(documents, Workspace.scratch(spark))


def fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the races whose runner or dividend documents need to be refetched."""
    races = programme_races(spark, data_dir)
    return union_all(
        missing_documents(races, read_table(spark, data_dir, kind.table), kind)
        for kind in (RUNNERS, DIVIDENDS)
    )


def parse_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalise the date strings in the ingestion requests."""
    parsed = parse_requests(read_table(spark, data_dir, "run_requests"))
    return parsed.select("request_id", "start_date", "end_date", "start_code", "valid")


def request_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each ingestion request into one row per date and flag the dates whose programme has landed."""
    return requested_days(
        *read_tables(spark, data_dir, "run_requests", "programme_docs")
    )


def _load_validated_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_runners(
        validate_and_deduplicate(read_table(spark, data_dir, "runner_docs"), RUNNERS)
    )
