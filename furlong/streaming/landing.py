"""Landing directories for incoming data, and helpers to run streaming queries over them."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from furlong.schemas import INPUT_TABLES, to_ddl
from furlong.session import run_concurrently, new_scratch_path
from furlong.sources import files
from furlong.sources.file_table import FileTable

# Late data is never dropped, so state is unbounded. Keep it on disk in RocksDB unless the session overrides this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Landing:
    """A landing zone that receives new Parquet files for each input table under ``<root>/<table>``.

    Each micro-batch reads at most ``files_per_batch`` files per table. If ``poll_seconds`` is set, a job polls
    until it is stopped; otherwise it processes the available data, exits and can be resumed later.
    Jobs split each month's races into ``buckets_per_month`` partitions, and a late row causes one of them to be
    rewritten; choose a value that gives partitions of a few hundred megabytes.
    """

    root: str
    files_per_batch: int = 1_000
    poll_seconds: int | None = None
    buckets_per_month: int = 16

    @classmethod
    def replaying(cls, tables: dict[str, DataFrame], num_batches: int = 3) -> Landing:
        """Copy archived tables, rows unchanged, to a new landing zone for replay over several micro-batches."""
        spark = next(iter(tables.values())).sparkSession
        num_partitions = max(df.rdd.getNumPartitions() or 1 for df in tables.values())
        files_per_batch = math.ceil(num_partitions / num_batches)
        landing = cls(
            new_scratch_path(spark, "landing"),
            files_per_batch,
            buckets_per_month=math.ceil(num_partitions / 12),
        )
        file_count = num_batches * files_per_batch
        run_concurrently(
            spark,
            *[
                partial(landing.deliver, name, df, file_count)
                for name, df in tables.items()
            ],
        )
        return landing

    def deliver(self, table: str, df: DataFrame, file_count: int = 1) -> None:
        """Append rows to a table's landing directory, range-partitioned into files by the first column."""
        partitioned_df = df.repartitionByRange(
            file_count, df.columns[0], F.xxhash64(*df.columns)
        )
        partitioned_df.write.mode("append").parquet(f"{self.root}/{table}")

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table's landing directory as a stream with its declared schema."""
        files.ensure_dir(spark, f"{self.root}/{table}")
        reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table]))
        # Raise maxFileAge: by default Spark skips files more than a week older than the newest one.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return reader.options(**options).parquet(f"{self.root}/{table}")

    def buckets_for(self, spark: SparkSession, state_dir: str) -> int:
        """Return a job's bucket count per month, persisted on the first run because the file layout depends on it."""
        path = f"{state_dir}/buckets_per_month"
        if not files.exists(spark, path):
            files.write_bytes_atomically(
                spark, path, str(self.buckets_per_month).encode()
            )
        return int(files.read_bytes(spark, path))

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        state_dir: str,
        mode: str = "append",
    ) -> None:
        """Run a stream through a ``foreachBatch`` handler. The last batch is replayed after an interruption."""
        self._run(
            stream_df.sparkSession,
            stream_df.writeStream.outputMode(mode).foreachBatch(batch_handler),
            state_dir,
        )

    def append_to(self, stream_df: DataFrame, path: str, state_dir: str) -> DataFrame:
        """Write a stream to Spark's exactly-once file sink and return the sink's full contents."""
        self._run(
            stream_df.sparkSession,
            stream_df.writeStream.format("parquet").option("path", path),
            state_dir,
        )
        return FileTable(path, dict(stream_df.dtypes)).read(stream_df.sparkSession)

    def _run(
        self, spark: SparkSession, writer: DataStreamWriter, state_dir: str
    ) -> None:
        """Run a streaming query, resuming from the checkpoint under ``state_dir``."""
        for name, value in STATE_STORE_SETTINGS.items():
            spark.conf.set(name, spark.conf.get(name, None) or value)
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        writer.option(
            "checkpointLocation", f"{state_dir}/progress"
        ).start().awaitTermination()
