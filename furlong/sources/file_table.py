"""A partitioned, file-based table with an explicit schema."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from furlong.days import filter_by_days
from furlong.operators.bounded import collect_bounded, create_local_df
from furlong.operators.skew import repartition_balanced_ranges
from furlong.schemas import Columns, to_ddl
from furlong.session import count_rows
from furlong.sources import files
from furlong.sources.formats import PARQUET, ParquetFormat, SemicolonCsvFormat

# SQL expressions for partition columns that are derived from race_date and are not in the table schema.
CALENDAR_PARTITIONS = {"day": "race_date", "month": "trunc(race_date, 'month')"}

# String partition values are URL-encoded. Encoding never yields a bare "~", so it can represent the empty string.
EMPTY_STRING_SENTINEL = "~"

WRITE_MODES = ("append", "overwrite")
MAX_ROWS_PER_FILE = 2_000_000
MAX_CLEARED_PARTITIONS = 1_000_000


def validate_write_mode(mode: str) -> None:
    """Raise ``ValueError`` unless the mode is ``append`` or ``overwrite``."""
    if mode not in WRITE_MODES:
        raise ValueError(f"the write mode must be one of {WRITE_MODES}, not {mode!r}")


@dataclass(frozen=True)
class FileTable:
    """A table at ``path``, partitioned by ``partitions`` and sorted within files by ``order``.

    Each partition column is a non-null string column, ``day`` or ``month``. Write tasks sort in memory;
    ``rows_per_task`` caps their row count when rows are far larger than the shuffle size Spark uses to size tasks.
    """

    path: str
    columns: Columns
    partitions: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    format: ParquetFormat | SemicolonCsvFormat = PARQUET
    rows_per_task: int | None = None

    def at(self, *values: str | date) -> FileTable:
        """Return the table scoped to the given values of its leading partition columns."""
        fixed_columns = self.partitions[: len(values)]
        partition_dirs = [
            f"{name}={_encode_partition_value(value)}"
            for name, value in zip(fixed_columns, values, strict=True)
        ]
        return dataclasses.replace(
            self,
            path="/".join([self.path, *partition_dirs]),
            columns={
                name: dtype
                for name, dtype in self.columns.items()
                if name not in fixed_columns
            },
            partitions=self.partitions[len(values) :],
        )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table path exists."""
        return files.exists(spark, self.path)

    def read(
        self, spark: SparkSession, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``days``. Return an empty DataFrame if it does not exist."""
        return self.read_folders(spark, [self.path] if self.exists(spark) else [], days)

    def read_folders(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        days: Sequence[date] | None = None,
    ) -> DataFrame:
        """Read the given directories of the table, optionally filtered to ``days``."""
        if not paths:
            return self._empty(spark)
        file_fields = {
            name: self.format.stored_as(name, dtype)
            for name, dtype in self._file_columns.items()
        }
        partition_types = {
            name: "string" if name in self.columns else "date"
            for name in self.partitions
        }
        reader = spark.read.format(self.format.source).options(
            **self.format.options, basePath=self.path
        )
        df = reader.schema(
            to_ddl({**dict(file_fields.values()), **partition_types})
        ).load(list(paths))
        decode_exprs = {
            name: (
                self.format.decode(f"`{file_fields[name][0]}`", dtype)
                if name in file_fields
                else _decode_partition_sql(name)
            )
            for name, dtype in self.columns.items()
        }
        select_exprs = [f"{expr} as `{name}`" for name, expr in decode_exprs.items()]
        if "day" in self.partitions:
            return filter_by_days(df, days, "day").selectExpr(*select_exprs)
        return filter_by_days(df.selectExpr(*select_exprs), days)

    def write(self, rows: DataFrame, mode: str) -> None:
        """Write rows with a Spark save mode, such as ``append`` or ``overwrite``."""
        self._writer(rows).mode(mode).option("partitionOverwriteMode", "static").save(
            self.path
        )

    def replace(self, rows: DataFrame, covered: DataFrame | None = None) -> None:
        """Idempotently overwrite the partitions present in ``rows``, leaving the others unchanged.

        ``covered`` identifies all partitions in scope for this write. Any of them without data in ``rows``
        are truncated, for example when the only race of a day is later cancelled.
        """
        spark = rows.sparkSession
        if covered is not None and self.exists(spark):
            partition_exprs = self._partition_values
            stale_partitions_df = covered.selectExpr(*partition_exprs).subtract(
                rows.selectExpr(*partition_exprs).distinct()
            )
            for partition in collect_bounded(
                stale_partitions_df, MAX_CLEARED_PARTITIONS, "partitions without rows"
            ):
                stale_partition = self.at(*partition)
                if stale_partition.exists(spark):
                    stale_partition.write(stale_partition._empty(spark), "overwrite")
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    @property
    def _file_columns(self) -> Columns:
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.partitions
        }

    @property
    def _partition_values(self) -> list[str]:
        return [
            name if name in self.columns else CALENDAR_PARTITIONS[name]
            for name in self.partitions
        ]

    def _empty(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, [], to_ddl(self.columns))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        partition_columns = {
            name: F.expr(
                _encode_text(name)
                if name in self.columns
                else CALENDAR_PARTITIONS[name]
            )
            for name in self.partitions
        }
        is_large = (
            self.rows_per_task is not None and count_rows(rows) > self.rows_per_task
        )
        if is_large:
            rows = repartition_balanced_ranges(
                rows,
                [F.expr(expr) for expr in self._partition_values],
                self.rows_per_task,
            )
        rows = rows.withColumns(partition_columns).select(
            *self._file_columns, *self.partitions
        )
        if self.partitions and not is_large:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            rows = rows.hint("rebalance", *self.partitions)
        if self.order:
            rows = rows.sortWithinPartitions(*self.partitions, *self.order)
        encode_exprs = [
            f"{self.format.encode(f'cast(`{name}` as {dtype})', dtype)} `{self.format.stored_as(name, dtype)[0]}`"
            for name, dtype in self._file_columns.items()
        ]
        writer = rows.selectExpr(*encode_exprs, *self.partitions).write.format(
            self.format.source
        )
        writer = writer.options(
            **self.format.options, maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        return writer.partitionBy(*self.partitions) if self.partitions else writer


def _encode_text(col_name: str) -> str:
    return f"if({col_name} = '', '{EMPTY_STRING_SENTINEL}', url_encode({col_name}))"


def _decode_partition_sql(col_name: str) -> str:
    return f"if({col_name} = '{EMPTY_STRING_SENTINEL}', '', url_decode({col_name}))"


def _encode_partition_value(value: str | date) -> str:
    """Return a partition value as it appears on disk: URL-encoded, then escaped again by Spark."""
    encoded = quote_plus(str(value), safe="*").replace("~", "%7E")
    return encoded.replace("%", "%25").replace("*", "%2A") or EMPTY_STRING_SENTINEL
