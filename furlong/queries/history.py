"""Maintenance queries for the runner history: upsert, compaction and CSV import/export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.jobs.history import (
    compact_history,
    export_history,
    import_archive,
    merge_into_history,
)
from furlong.plans.runners import validate_runners, build_runner_rows
from furlong.plans.splits import take_first_rows
from furlong.queries.ingest import programme_races
from furlong.schemas import RUNNER_KEY, chosen_specialities
from furlong.sources.archive import list_files
from furlong.sources.documents import RUNNERS, validate_and_deduplicate
from furlong.sources.tables import read_table
from furlong.sources.workspace import Workspace


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, upsert the fetched races into it and return the merge outcome for each race."""
    workspace = Workspace.scratch(spark)
    workspace.history_store.publish(read_table(spark, data_dir, "runner_history"))
    runners = validate_runners(
        validate_and_deduplicate(read_table(spark, data_dir, "runner_docs"), RUNNERS)
    )
    return merge_into_history(
        build_runner_rows(programme_races(spark, data_dir), runners), workspace
    )


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history to the latest row per runner, write it and return the stored rows."""
    return compact_history(
        read_table(spark, data_dir, "runner_history"), Workspace.scratch(spark)
    )


def discover_files(
    spark: SparkSession, data_dir: str, specialities: str | None = None
) -> DataFrame:
    """List the archive's history and race card files for a comma-separated list of specialities."""
    return list_files(
        read_table(spark, data_dir, "history_lines"), chosen_specialities(specialities)
    )


def read_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archive's history CSV files into typed rows, quarantining malformed lines."""
    return import_archive(
        read_table(spark, data_dir, "history_lines"), Workspace.scratch(spark)
    )


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as semicolon-delimited CSV files and return the rows read back from them."""
    return export_history(
        read_table(spark, data_dir, "runner_history"), Workspace.scratch(spark)
    )


def limit_history_rows(
    spark: SparkSession, data_dir: str, limit: str | None = "1000"
) -> DataFrame:
    """Return the first `limit` history rows per speciality, as the training row limit does."""
    limited_df = take_first_rows(read_table(spark, data_dir, "runner_history"), limit)
    return limited_df.selectExpr(
        "line_id",
        "specialite",
        "int(row_no) as row_no",
        *RUNNER_KEY,
        "nom",
        "ordre_arrivee",
    )
