"""Quarantine (dead-letter) table that preserves invalid input without failing the job."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators.bounded import collect_bounded
from furlong.operators.unions import union_all
from furlong.session import pin
from furlong.sources.file_table import FileTable

QUARANTINE_COLUMNS = {
    "source": "string",
    "record_id": "bigint",
    "part": "string",
    "race_date": "date",
    "origin": "string",
    "reason": "string",
    "content": "string",
}
_DEDUP_KEY = ["source", "record_id", "part", "reason"]

MAX_SOURCES = 100


def to_quarantine_rows(rows: DataFrame, source: str, **values: Column) -> DataFrame:
    """Convert rows to the quarantine schema.

    ``record_id`` identifies the document or line, ``part`` the location within it, ``origin`` its request, file
    or folder, and ``content`` its raw text. Other fields not in ``values`` default to the column of the same name.
    """
    values = {"source": F.lit(source), "part": F.lit(""), **values}
    return rows.select(
        [
            values.get(name, F.col(name)).cast(dtype).alias(name)
            for name, dtype in QUARANTINE_COLUMNS.items()
        ]
    )


@dataclass(frozen=True)
class Quarantine:
    """An append-only table of rejected records, deduplicated on read across jobs and repeated writes."""

    path: str

    def add(self, *reject_dfs: DataFrame) -> None:
        """Append rejected records that are not already quarantined.

        Each call writes to its own partition, so concurrent jobs cannot conflict.
        """
        rejects_df = union_all(reject_dfs).dropDuplicates(_DEDUP_KEY)
        if self._table.exists(rejects_df.sparkSession):
            rejects_df = pin(rejects_df)
            rejects_df = rejects_df.join(
                self._within_reach_of(rejects_df).select(_DEDUP_KEY),
                _DEDUP_KEY,
                "left_anti",
            )
        self._table.at(uuid.uuid4().hex).write(rejects_df, "errorifexists")

    def add_batch(self, batch_name: str, *reject_dfs: DataFrame) -> None:
        """Write a micro-batch's rejects without checking existing records. A replay overwrites the same partition."""
        self._table.at(batch_name).write(
            union_all(reject_dfs).hint("rebalance"), "overwrite"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all quarantined records, deduplicated."""
        return self._table.read(spark).drop("addition").dropDuplicates(_DEDUP_KEY)

    def _within_reach_of(self, rejects_df: DataFrame) -> DataFrame:
        """Read only the rejects' sources and ID ranges. Files are sorted by both, which enables data skipping."""
        id_ranges_df = rejects_df.groupBy("source").agg(
            F.min("record_id"), F.max("record_id")
        )
        predicate = F.lit(False)
        for source, min_id, max_id in collect_bounded(
            id_ranges_df, MAX_SOURCES, "sources of rejects"
        ):
            predicate |= (F.col("source") == source) & F.col("record_id").between(
                min_id, max_id
            )
        return self._table.read(rejects_df.sparkSession).filter(predicate)

    @property
    def _table(self) -> FileTable:
        columns = {"addition": "string", **QUARANTINE_COLUMNS}
        return FileTable(
            self.path, columns, partitions=("addition",), order=("source", "record_id")
        )
