"""Typed tables of picks, payouts and races, registered in the Spark catalog for SQL access."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.schemas import INPUT_TABLES, RACE_KEY, to_ddl
from furlong.sources import files
from furlong.sources.file_table import FileTable

WAREHOUSE_TABLES = ("picks", "payouts", "race_list")


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under ``path``, registered as ``<prefix>_<table>`` in the session catalog.

    Tables are partitioned to match the load granularity: by run folder, and also by race day if ``by_day``
    is set. Reloading a partition overwrites it and leaves the others unchanged.
    """

    path: str
    prefix: str
    by_day: bool = False

    def load(self, name: str, df: DataFrame, covered: DataFrame) -> None:
        """Overwrite the partitions identified by ``covered`` with ``df`` and register the table."""
        spark, table = df.sparkSession, self._table(name)
        table.replace(_with_partition_column(df), _with_partition_column(covered))
        self._register(spark, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table by name, registering it first if it is not in the session catalog."""
        if not spark.catalog.tableExists(self.table_name(name)):
            self._register(spark, name)
        return spark.table(self.table_name(name)).select(*INPUT_TABLES[name])

    def table_name(self, name: str) -> str:
        """Return the table's quoted SQL identifier."""
        return f"`{self.prefix}_{name}`"

    @property
    def _units(self) -> dict[str, str]:
        return {"unit": "string", "day": "date"} if self.by_day else {"unit": "string"}

    def _table(self, name: str) -> FileTable:
        columns = {**INPUT_TABLES[name], "unit": "string"}
        return FileTable(f"{self.path}/{name}", columns, tuple(self._units), RACE_KEY)

    def _register(self, spark: SparkSession, name: str) -> None:
        spark.sql(
            f"""create table if not exists {self.table_name(name)} ({to_ddl(INPUT_TABLES[name])})
                using parquet partitioned by ({to_ddl(self._units)}) location :path""",
            args={"path": files.qualify_path(spark, self._table(name).path)},
        )
        spark.catalog.recoverPartitions(self.table_name(name))


def _with_partition_column(df: DataFrame) -> DataFrame:
    """Copy ``folder`` to the ``unit`` partition column, so that ``folder`` stays unencoded for SQL users."""
    return df.withColumn("unit", F.col("folder"))
