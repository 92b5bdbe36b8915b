"""Load picks, payouts and the race catalogue into the warehouse, and reconcile row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators.skew import latest_per_key
from furlong.operators.unions import union_with_source
from furlong.plans.history import with_line_ids
from furlong.schemas import INPUT_TABLES, RACE_KEY
from furlong.session import run_concurrently
from furlong.sources.quarantine import to_quarantine_rows
from furlong.sources.workspace import Workspace, filter_by_folders

# Rejection condition per table: rows with a null key column cannot be matched to a runner or race.
_INCOMPLETE_ROW_CONDITIONS = {
    "picks": "numero is null",
    "payouts": "numero is null",
    "race_list": "reunion is null or course is null",
}


def read_job_output(
    spark: SparkSession,
    workspace: Workspace,
    name: str,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Read the ``picks``, ``payouts`` or ``race_list`` output of upstream jobs for loading or scoring."""
    table = {
        "picks": workspace.picks,
        "payouts": workspace.payouts,
        "race_list": workspace.catalogue,
    }[name]
    rows = filter_by_folders(table.read(spark), folders)
    return with_line_ids(rows) if name == "race_list" else rows


def load_warehouse(
    inputs: Mapping[str, DataFrame],
    workspace: Workspace,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Load the given folders (default: all) from ``inputs``, which is keyed by target table name.

    Returns the number of rows read, rejected, dropped as duplicates and stored, per table and folder.
    """
    spark = next(iter(inputs.values())).sparkSession
    selected_inputs = {
        name: filter_by_folders(rows, folders).select(*INPUT_TABLES[name])
        for name, rows in inputs.items()
    }
    load_tasks = [
        partial(_load_table, name, rows, workspace)
        for name, rows in selected_inputs.items()
    ]
    rejects = [
        _build_quarantine_rows(name, rows) for name, rows in selected_inputs.items()
    ]
    *load_stats, _ = run_concurrently(
        spark, *load_tasks, lambda: workspace.quarantine.add(*rejects)
    )
    return union_with_source(
        dict(zip(selected_inputs, load_stats, strict=True)), "target"
    )


def _load_table(name: str, rows: DataFrame, workspace: Workspace) -> DataFrame:
    is_incomplete = F.expr(_INCOMPLETE_ROW_CONDITIONS[name])
    valid_df = rows.filter(~is_incomplete)
    if name == "race_list":
        deduplicated_df = latest_per_key(valid_df, ["folder", *RACE_KEY], ["line_id"])
    else:
        deduplicated_df = valid_df.distinct()
    workspace.warehouse.load(name, deduplicated_df, covered=rows)

    stored_df = workspace.warehouse.read(rows.sparkSession, name)
    return (
        rows.groupBy("folder")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(is_incomplete).alias("rows_rejected"),
        )
        .join(
            stored_df.groupBy("folder").agg(F.count("*").alias("rows_stored")),
            "folder",
            "left",
        )
        .fillna(0, ["rows_stored"])
        .withColumn("rows_repeated", F.expr("rows_read - rows_rejected - rows_stored"))
        .select("folder", "rows_read", "rows_rejected", "rows_repeated", "rows_stored")
    )


def _build_quarantine_rows(name: str, rows: DataFrame) -> DataFrame:
    """Build quarantine records, identified by content hash because picks and payouts have no line IDs."""
    content = F.to_json(F.struct(*rows.columns))
    return to_quarantine_rows(
        rows.filter(_INCOMPLETE_ROW_CONDITIONS[name]),
        name,
        record_id=F.col("line_id") if "line_id" in rows.columns else F.lit(0),
        part=F.sha2(content, 256),
        origin=F.col("folder"),
        reason=F.lit("incomplete_key"),
        content=content,
    )
