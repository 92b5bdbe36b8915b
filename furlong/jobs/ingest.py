"""Ingest fetched documents into the history, card, payout and catalogue tables.

Invalid input is quarantined and never fails a run. Files are overwritten per day, so rerunning a
day does not create duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.days import day_range, filter_by_days
from furlong.functions.dates import utc_day
from furlong.plans.dividends import entries_without_dividend, extract_payouts
from furlong.plans.features import filter_specialities
from furlong.plans.programmes import (
    payout_races,
    race_catalogue,
    rejected_races,
    active_races,
)
from furlong.plans.runners import malformed_runners, build_runner_rows, validate_runners
from furlong.schemas import SPECIALITIES
from furlong.session import cached, run_concurrently
from furlong.sources.documents import (
    DIVIDENDS,
    PROGRAMMES,
    RUNNERS,
    DocumentKind,
    get_valid_documents,
    validate_and_deduplicate,
    get_rejected_documents,
)
from furlong.sources.file_table import FileTable, validate_write_mode
from furlong.sources.workspace import Workspace


@dataclass(frozen=True)
class IngestRequest:
    """Date range, specialities and output options for an ingestion run.

    ``start``, ``end``, ``count`` and ``step`` are passed to `day_range`; without ``start``, every day in the
    documents is ingested. Mode ``append`` keeps the folder's other days and ``overwrite`` drops them.
    A dry run returns the rows without writing anything.
    """

    start: date | None = None
    end: date | None = None
    count: int | None = None
    step: int = 1
    specialities: Sequence[str] = SPECIALITIES
    folder: str = ""
    mode: str = "append"
    dry_run: bool = False

    def __post_init__(self) -> None:
        validate_write_mode(self.mode)
        if self.start is None and (self.end, self.count, self.step) != (None, None, 1):
            raise ValueError("an end, a count or a step needs a start")

    @property
    def days(self) -> list[date] | None:
        """The requested days, or None for all days."""
        return (
            None
            if self.start is None
            else day_range(self.start, self.end, self.count, self.step)
        )


DEFAULT_INGEST_REQUEST = IngestRequest()


def ingest_history(
    programme_docs: DataFrame,
    runner_docs: DataFrame,
    workspace: Workspace,
    request: IngestRequest = DEFAULT_INGEST_REQUEST,
) -> DataFrame:
    """Write the runners of all races that took place and return the stored rows for the requested days."""
    return _ingest_runners(
        programme_docs, runner_docs, workspace.history, workspace, request
    )


def ingest_cards(
    programme_docs: DataFrame,
    runner_docs: DataFrame,
    workspace: Workspace,
    request: IngestRequest = DEFAULT_INGEST_REQUEST,
) -> DataFrame:
    """Write the runners to be scored, using only documents fetched by the end of their race day."""
    point_in_time_docs = filter_fetched_by_race_day(
        programme_docs
    ), filter_fetched_by_race_day(runner_docs)
    return _ingest_runners(*point_in_time_docs, workspace.cards, workspace, request)


def ingest_payouts(
    programme_docs: DataFrame,
    payout_docs: DataFrame,
    workspace: Workspace,
    request: IngestRequest = DEFAULT_INGEST_REQUEST,
) -> DataFrame:
    """Write the win and place payouts and return the stored rows for the requested days."""
    with (
        cached(
            _screen_requested_documents(programme_docs, PROGRAMMES, request)
        ) as programmes,
        cached(
            _screen_requested_documents(payout_docs, DIVIDENDS, request)
        ) as dividends,
    ):
        payouts_df = extract_payouts(
            filter_specialities(payout_races(programmes), request.specialities),
            dividends,
        )
        rejects = [*get_programme_rejects(programmes), *get_dividend_rejects(dividends)]
        return _write_ingested_rows(
            payouts_df.drop("doc_id"),
            rejects,
            programmes,
            workspace.payouts,
            workspace,
            request,
        )


def ingest_catalogue(
    programme_docs: DataFrame,
    workspace: Workspace,
    request: IngestRequest = DEFAULT_INGEST_REQUEST,
) -> DataFrame:
    """Write all listed races, regardless of speciality, and return the stored rows for the requested days."""
    with cached(
        _screen_requested_documents(programme_docs, PROGRAMMES, request)
    ) as programmes:
        rejects = [get_rejected_documents(programmes, PROGRAMMES)]
        return _write_ingested_rows(
            race_catalogue(programmes),
            rejects,
            programmes,
            workspace.catalogue,
            workspace,
            request,
        )


def filter_fetched_by_race_day(docs: DataFrame) -> DataFrame:
    """Keep only documents fetched by the end of their race day (UTC)."""
    return docs.filter(utc_day(F.col("fetched_at")) <= F.col("race_date"))


def get_programme_rejects(programmes: DataFrame) -> list[DataFrame]:
    """Return the quarantine records from validated programme documents."""
    return [get_rejected_documents(programmes, PROGRAMMES), rejected_races(programmes)]


def get_runner_rejects(validated_runners: DataFrame) -> list[DataFrame]:
    """Return the quarantine records from validated runner documents."""
    return [
        get_rejected_documents(validated_runners, RUNNERS),
        malformed_runners(validated_runners),
    ]


def get_dividend_rejects(dividends: DataFrame) -> list[DataFrame]:
    """Return the quarantine records from validated dividend documents."""
    return [
        get_rejected_documents(dividends, DIVIDENDS),
        entries_without_dividend(dividends),
    ]


def get_covered_partitions(
    programmes: DataFrame, specialities: Sequence[str] = SPECIALITIES
) -> DataFrame:
    """Return the (day, speciality) partitions to overwrite. Days without a valid programme keep their data."""
    speciality = F.explode(F.lit(list(specialities))).alias("specialite")
    return get_valid_documents(programmes).select("race_date", speciality)


def _ingest_runners(
    programme_docs: DataFrame,
    runner_docs: DataFrame,
    table: FileTable,
    workspace: Workspace,
    request: IngestRequest,
) -> DataFrame:
    with (
        cached(
            _screen_requested_documents(programme_docs, PROGRAMMES, request)
        ) as programmes,
        cached(
            validate_runners(_screen_requested_documents(runner_docs, RUNNERS, request))
        ) as validated_runners,
    ):
        runners_df = build_runner_rows(
            filter_specialities(active_races(programmes), request.specialities),
            validated_runners,
        )
        rejects = [
            *get_programme_rejects(programmes),
            *get_runner_rejects(validated_runners),
        ]
        return _write_ingested_rows(
            runners_df, rejects, programmes, table, workspace, request
        )


def _screen_requested_documents(
    docs: DataFrame, kind: DocumentKind, request: IngestRequest
) -> DataFrame:
    return validate_and_deduplicate(filter_by_days(docs, request.days), kind)


def _write_ingested_rows(
    df: DataFrame,
    rejects: Sequence[DataFrame],
    programmes: DataFrame,
    root_table: FileTable,
    workspace: Workspace,
    request: IngestRequest,
) -> DataFrame:
    if request.dry_run:
        return df
    table = root_table.at(request.folder)
    partitioned_by_speciality = "specialite" in table.partitions

    def write() -> None:
        if request.mode == "append":
            table.replace(df, get_covered_partitions(programmes, request.specialities))
        elif partitioned_by_speciality:
            for speciality in request.specialities:
                table.at(speciality).write(
                    filter_specialities(df, [speciality]), "overwrite"
                )
        else:
            table.write(df, "overwrite")

    run_concurrently(df.sparkSession, write, lambda: workspace.quarantine.add(*rejects))
    stored_df = table.read(df.sparkSession, request.days)
    return (
        filter_specialities(stored_df, request.specialities)
        if partitioned_by_speciality
        else stored_df
    )
