"""Long-term runner history, versioned so that an interrupted rewrite cannot corrupt it."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.schemas import RUNNER_LINE_COLUMNS
from furlong.sources import files
from furlong.sources.file_table import FileTable


@dataclass(frozen=True)
class HistoryStore:
    """Parquet files under ``edition=<n>/month=<first day>/specialite=<name>``.

    Updates are copy-on-write: affected months go to a new version (``edition``) and existing files are never
    modified. Readers load each month from the latest version that contains it and has a ``_SUCCESS`` marker.
    """

    path: str

    def read(
        self, spark: SparkSession, months: Collection[date] | None = None
    ) -> DataFrame:
        """Read the current history, optionally filtered to ``months``."""
        latest_path_by_month = {}
        for success_marker in files.matching(spark, self.path, "edition=*/_SUCCESS"):
            for month_path in files.matching(
                spark, success_marker.removesuffix("/_SUCCESS"), "month=*"
            ):
                latest_path_by_month[
                    date.fromisoformat(month_path.rpartition("=")[2])
                ] = month_path
        paths = [
            month_path
            for month, month_path in latest_path_by_month.items()
            if months is None or month in months
        ]
        return self._table.read_folders(spark, paths).drop("edition")

    def publish(self, df: DataFrame) -> None:
        """Write a new version that fully replaces the months present in ``df``.

        ``copies`` is the number of appended lines that a row represents; it defaults to 1.
        """
        if "copies" not in df.columns:
            df = df.withColumn("copies", F.lit(1))
        version_paths = files.matching(df.sparkSession, self.path, "edition=*")
        latest_version = max(
            (int(re.search(r"[0-9]+\Z", path)[0]) for path in version_paths), default=0
        )
        self._table.at(f"{latest_version + 1:09d}").write(df, "errorifexists")

    @property
    def _table(self) -> FileTable:
        columns = {"edition": "string", **RUNNER_LINE_COLUMNS, "copies": "bigint"}
        return FileTable(self.path, columns, ("edition", "month", "specialite"))
