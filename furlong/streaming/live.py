"""Tables that a stream overwrites partition by partition while supporting concurrent reads."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators.bounded import collect_bounded
from furlong.schemas import Columns
from furlong.sources import files
from furlong.sources.file_table import FileTable
from furlong.sources.formats import PARQUET, ParquetFormat, SemicolonCsvFormat

MAX_PARTITIONS_PER_BATCH = 1_000_000


def race_partition_key(race_ref: Column, num_buckets: int) -> Column:
    """Build a race's partition key from its month and a hash bucket. ``race_ref`` has the format ``R3/C5``."""
    bucket = F.pmod(F.xxhash64("race_date", race_ref), F.lit(num_buckets))
    return F.concat_ws("-", F.date_format("race_date", "yyyy-MM"), bucket)


def list_partitions(df: DataFrame) -> list[str]:
    """Return the sorted distinct values of the ``part`` column."""
    return sorted(
        partition
        for (partition,) in collect_bounded(
            df.select("part").distinct(), MAX_PARTITIONS_PER_BATCH, "parts"
        )
    )


@dataclass(frozen=True)
class BatchLog:
    """A log of streamed rows, partitioned by ``part`` and batch. A replayed batch overwrites only its own data."""

    path: str
    columns: Columns

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the log."""
        self._table.replace(df.withColumn("batch", F.lit(f"{batch_id:012d}")))

    def read(self, spark: SparkSession, partitions: Collection[str]) -> DataFrame:
        """Read all batches for the given partitions."""
        partition_tables = [self._table.at(partition) for partition in partitions]
        return self._table.read_folders(
            spark, [table.path for table in partition_tables if table.exists(spark)]
        ).drop("batch")

    @property
    def _table(self) -> FileTable:
        columns = {"part": "string", "batch": "string", **self.columns}
        return FileTable(self.path, columns, ("part", "batch"), ("race_date",))


@dataclass(frozen=True)
class LiveTable:
    """A versioned table with atomic commits.

    A commit writes its partitions under a new version (``edition``), then a manifest mapping every partition to
    its version. Readers use the latest manifest. Each partition is subpartitioned by the ``split`` columns.
    """

    path: str
    columns: Columns
    split: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    format: ParquetFormat | SemicolonCsvFormat = PARQUET

    def editions(self, spark: SparkSession) -> dict[str, str]:
        """Return the current version of each partition."""
        manifest_paths = self._listings(spark)
        return (
            json.loads(files.read_bytes(spark, manifest_paths[-1]))
            if manifest_paths
            else {}
        )

    def read(
        self, spark: SparkSession, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        current_versions = self.editions(spark).items()
        paths = [
            self._table.at(version, partition).path
            for partition, version in current_versions
            if partitions is None or partition in partitions
        ]
        return self._table.read_folders(spark, paths).drop("edition", "part")

    def replace_parts(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Atomically overwrite the given partitions with ``df``, which must have a ``part`` column."""
        spark, version = df.sparkSession, uuid.uuid4().hex
        self._table.at(version).write(df, "errorifexists")
        retained_versions = {
            partition: previous
            for partition, previous in self.editions(spark).items()
            if partition not in partitions
        }
        new_versions = {
            partition: version
            for partition in partitions
            if self._table.at(version, partition).exists(spark)
        }
        manifest_path = f"{self.path}/listings/{len(self._listings(spark)):012d}.json"
        files.write_bytes_atomically(
            spark, manifest_path, json.dumps(retained_versions | new_versions).encode()
        )

    def replace_all(self, df: DataFrame) -> None:
        """Atomically overwrite a table that is not partitioned by ``part``."""
        self.replace_parts(df.withColumn("part", F.lit("all")), ["all"])

    def _listings(self, spark: SparkSession) -> list[str]:
        return files.matching(spark, self.path, "listings/*.json")

    @property
    def _table(self) -> FileTable:
        columns = {"edition": "string", "part": "string", **self.columns}
        return FileTable(
            self.path,
            columns,
            ("edition", "part", *self.split),
            self.order,
            self.format,
        )
