"""Maintain the long-term runner history: merge, compact, import and export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.days import get_distinct_dates
from furlong.operators.skew import ensure_min_parallelism
from furlong.plans.features import filter_specialities
from furlong.plans.history import (
    deduplicate_runners,
    summarise_upsert,
    with_line_ids,
    exclude_races,
)
from furlong.schemas import RUNNER_COLUMNS
from furlong.session import pin
from furlong.sources.archive import (
    HISTORY_FILE_KIND,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from furlong.sources.file_table import validate_write_mode
from furlong.sources.workspace import Workspace

log = logging.getLogger(__name__)


def merge_into_history(ingested: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert the ingested races into the history and return a summary of every stored race.

    Only the months containing ingested races are rewritten. New line IDs start after the highest
    retained ID, so merging the same races again is idempotent.
    """
    spark = ingested.sparkSession
    store = workspace.history_store
    string_columns = [
        name for name, dtype in RUNNER_COLUMNS.items() if dtype == "string"
    ]
    ingested = pin(ingested.replace("", None, string_columns))
    months = {day.replace(day=1) for day in get_distinct_dates(ingested)}
    existing_df = store.read(spark)
    if months:
        retained_df = exclude_races(existing_df, ingested)
        max_line_id = retained_df.agg(F.max("line_id")).first()[0] or 0
        incoming_df = with_line_ids(ingested, max_line_id).withColumn(
            "copies", F.lit(1)
        )
        store.publish(
            exclude_races(store.read(spark, months), ingested).unionByName(incoming_df)
        )
    return summarise_upsert(store.read(spark), existing_df, ingested)


def compact_history(history: DataFrame, workspace: Workspace) -> DataFrame:
    """Remove duplicates left by reruns from a history, usually the stored one, and publish the result."""
    workspace.history_store.publish(deduplicate_runners(history))
    return workspace.history_store.read(history.sparkSession)


def import_archive(
    lines: DataFrame, workspace: Workspace, file_kind: str = HISTORY_FILE_KIND
) -> DataFrame:
    """Parse archive lines into runner rows, quarantining those that do not match the schema."""
    parsed_df = pin(parse_lines(ensure_min_parallelism(lines, "line_id"), file_kind))
    workspace.quarantine.add(get_rejected_lines(parsed_df))
    outcome = F.col("outcome")
    counts = parsed_df.agg(
        F.count_if(outcome == "skipped"),
        F.count_if(outcome == "accepted"),
        F.count_if(~outcome.isin("skipped", "accepted")),
    )
    log.info("archive lines: %d skipped, %d accepted, %d refused", *counts.first())
    return get_accepted_lines(parsed_df)


def export_history(
    history: DataFrame,
    workspace: Workspace,
    mode: str = "overwrite",
    dry_run: bool = False,
) -> DataFrame:
    """Export a history as semicolon-delimited files per speciality and return their resulting contents.

    A dry run writes nothing and returns the rows that would have been written.
    """
    validate_write_mode(mode)
    table = workspace.history_export
    export_df = filter_specialities(history).select(*table.columns)
    if dry_run:
        return export_df
    table.write(export_df, mode)
    return table.read(history.sparkSession)
