"""Incrementally update the history and payout tables as documents land.

Late documents are always processed, so there is no watermark. Each micro-batch logs its valid documents.
Affected races are recomputed from their latest documents in the log, and only the partitions containing
those races are rewritten. The result is independent of arrival order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.days import get_distinct_dates, filter_by_days
from furlong.functions.codes import race_ref
from furlong.jobs.ingest import (
    get_dividend_rejects,
    get_programme_rejects,
    get_runner_rejects,
)
from furlong.operators.skew import broadcast_or_salted_join
from furlong.operators.unions import union_with_source
from furlong.plans.dividends import extract_payouts
from furlong.plans.programmes import payout_races, active_races
from furlong.plans.runners import build_runner_rows, validate_runners
from furlong.schemas import PAYOUT_COLUMNS, RUNNER_KEY
from furlong.session import run_concurrently, pin, count_rows
from furlong.sources.documents import (
    CHECKED_COLUMNS,
    DIVIDENDS,
    PROGRAMMES,
    REQUEST_KEY,
    RUNNERS,
    DocumentKind,
    get_valid_documents,
    deduplicate_documents,
    validate_and_deduplicate,
)
from furlong.sources.workspace import Workspace
from furlong.streaming.landing import Landing
from furlong.streaming.live import (
    BatchLog,
    LiveTable,
    list_partitions,
    race_partition_key,
)


def follow_history(
    spark: SparkSession, landing: Landing, workspace: Workspace
) -> DataFrame:
    """Stream programme and runner documents into the live history table and return its contents."""
    state_dir = workspace.state("follow_history")
    history_table = live_history(workspace)
    partition_key = race_partition_key(
        F.col("asked_for"), landing.buckets_for(spark, state_dir)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        programmes_df, runners_df = run_concurrently(
            spark,
            partial(
                _ingest_document_batch,
                batch,
                batch_id,
                PROGRAMMES,
                F.date_format("race_date", "yyyy-MM"),
                state_dir,
            ),
            partial(
                _ingest_document_batch,
                batch,
                batch_id,
                RUNNERS,
                partition_key,
                state_dir,
            ),
        )

        def update_history() -> None:
            days = get_distinct_dates(
                get_valid_documents(programmes_df.unionByName(runners_df))
            )
            programme_versions_df = filter_by_days(
                _get_batch_log(PROGRAMMES, state_dir).read(
                    spark, {day.isoformat()[:7] for day in days}
                ),
                days,
            )
            # A new programme also affects races that were listed only in an earlier version.
            revised_programmes_df = programme_versions_df.join(
                get_valid_documents(programmes_df), list(REQUEST_KEY), "semi"
            )
            listed_races_df = active_races(revised_programmes_df).select(
                "race_date", race_ref()
            )
            affected_races_df = pin(
                get_valid_documents(runners_df)
                .select(*REQUEST_KEY)
                .union(listed_races_df)
                .distinct()
            )
            if count_rows(affected_races_df):
                partitions = list_partitions(
                    affected_races_df.withColumn("part", partition_key)
                )
                validated_runners_df = validate_runners(
                    _latest(RUNNERS, affected_races_df, partitions, state_dir)
                )
                updates_df = build_runner_rows(
                    active_races(deduplicate_documents(programme_versions_df)),
                    validated_runners_df,
                )
                _overwrite_races(
                    history_table,
                    updates_df,
                    affected_races_df,
                    partition_key,
                    partitions,
                )

        reject_dfs = [
            *get_programme_rejects(programmes_df),
            *get_runner_rejects(validate_runners(runners_df)),
        ]
        run_concurrently(
            spark,
            update_history,
            lambda: workspace.quarantine.add_batch(f"history-{batch_id}", *reject_dfs),
        )

    documents_df = union_with_source(
        {
            kind.table: landing.stream(spark, kind.table)
            for kind in (PROGRAMMES, RUNNERS)
        },
        "source",
    )
    landing.for_each_batch(documents_df, process_batch, state_dir)
    return history_table.read(spark)


def follow_payouts(
    programme_docs_df: DataFrame, landing: Landing, workspace: Workspace
) -> DataFrame:
    """Stream dividend documents into the live payout table and return its contents."""
    spark = programme_docs_df.sparkSession
    state_dir = workspace.state("follow_payouts")
    payouts_table = get_live_payouts_table(workspace)
    partition_key = race_partition_key(
        F.col("asked_for"), landing.buckets_for(spark, state_dir)
    )
    programmes_df = pin(validate_and_deduplicate(programme_docs_df, PROGRAMMES))
    races_df, _ = run_concurrently(
        spark,
        lambda: pin(payout_races(programmes_df)),
        lambda: workspace.quarantine.add(*get_programme_rejects(programmes_df)),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        dividends_df = _ingest_document_batch(
            batch, batch_id, DIVIDENDS, partition_key, state_dir
        )

        def update_payouts() -> None:
            affected_races_df = pin(
                get_valid_documents(dividends_df).select(*REQUEST_KEY)
            )
            if count_rows(affected_races_df):
                partitions = list_partitions(
                    affected_races_df.withColumn("part", partition_key)
                )
                updates_df = extract_payouts(
                    races_df,
                    _latest(DIVIDENDS, affected_races_df, partitions, state_dir),
                )
                _overwrite_races(
                    payouts_table,
                    updates_df,
                    affected_races_df,
                    partition_key,
                    partitions,
                )

        reject_dfs = get_dividend_rejects(dividends_df)
        run_concurrently(
            spark,
            update_payouts,
            lambda: workspace.quarantine.add_batch(f"payouts-{batch_id}", *reject_dfs),
        )

    documents_df = union_with_source(
        {DIVIDENDS.table: landing.stream(spark, DIVIDENDS.table)}, "source"
    )
    landing.for_each_batch(documents_df, process_batch, state_dir)
    return payouts_table.read(spark)


def live_history(workspace: Workspace) -> LiveTable:
    """Return the live history table, stored as semicolon-delimited CSV partitioned by speciality."""
    template_table = workspace.history.at("")
    return LiveTable(
        workspace.live("participants"),
        template_table.columns,
        ("specialite",),
        template_table.order,
        template_table.format,
    )


def get_live_payouts_table(workspace: Workspace) -> LiveTable:
    """Return the live payout table; each row includes the ``doc_id`` of its source document."""
    columns = {**PAYOUT_COLUMNS, "doc_id": "bigint"}
    return LiveTable(
        workspace.live("payouts"),
        columns,
        ("specialite",),
        RUNNER_KEY,
        workspace.payouts.format,
    )


def _ingest_document_batch(
    batch: DataFrame, batch_id: int, kind: DocumentKind, part: Column, state: str
) -> DataFrame:
    """Validate and deduplicate a batch's documents of one type, log the valid ones, and return them with the rejects."""
    validated_df = pin(
        validate_and_deduplicate(batch.filter(F.col("source") == kind.table), kind)
    )
    _get_batch_log(kind, state).record(
        validated_df.filter("reason is null").withColumn("part", part), batch_id
    )
    return validated_df


def _latest(
    kind: DocumentKind, races_df: DataFrame, partitions: list[str], state: str
) -> DataFrame:
    return deduplicate_documents(
        broadcast_or_salted_join(
            _get_batch_log(kind, state).read(races_df.sparkSession, partitions),
            races_df,
            REQUEST_KEY,
            "semi",
        )
    )


def _overwrite_races(
    table: LiveTable,
    updates_df: DataFrame,
    races_df: DataFrame,
    part: Column,
    partitions: list[str],
) -> None:
    """Replace all existing rows for the given races with ``updates_df``."""
    existing_df = table.read(updates_df.sparkSession, set(partitions)).withColumn(
        "asked_for", race_ref()
    )
    new_df = updates_df.select(*table.columns).withColumn("asked_for", race_ref())
    merged_df = broadcast_or_salted_join(
        existing_df, races_df, REQUEST_KEY, "anti"
    ).unionByName(new_df)
    table.replace_parts(merged_df.withColumn("part", part), set(partitions))


def _get_batch_log(kind: DocumentKind, state: str) -> BatchLog:
    return BatchLog(f"{state}/{kind.table}", CHECKED_COLUMNS)
