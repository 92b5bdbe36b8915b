"""Spark session setup and helpers for the shared checkpoint and scratch directory."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import time
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from furlong.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4096",
}

_OBSERVATION_TIMEOUT_SECONDS = 2

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_checkpoint_observations: weakref.WeakKeyDictionary[DataFrame, Observation] = (
    weakref.WeakKeyDictionary()
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The library also runs on any other session."""
    builder = SparkSession.builder.appName("furlong").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="furlong-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame once to shared storage, so that it survives executor loss unchanged."""
    if frame not in _checkpoint_observations:
        get_checkpoint_dir(frame.sparkSession)
        observation = Observation()
        frame = frame.observe(observation, F.count("*").alias("rows")).checkpoint()
        _checkpoint_observations[frame] = observation
    return frame


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint's files."""

    def __init__(self) -> None:
        self._own_folder = None

    def pin(self, state_df: DataFrame) -> DataFrame:
        """Checkpoint the next state and delete the previous one, which can no longer be read."""
        get_checkpoint_dir(state_df.sparkSession)
        state_df = state_df.checkpoint()
        self._remove_previous(state_df.sparkSession)
        self._own_folder = state_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        return state_df

    def store(self, state_df: DataFrame) -> DataFrame:
        """Like `IterationCheckpointer.pin`, but write Parquet as `checkpoint_to_parquet` does."""
        path = new_scratch_path(state_df.sparkSession, "stored")
        state_df = _checkpoint_to_path(path, state_df)
        self._remove_previous(state_df.sparkSession)
        self._own_folder = path
        return state_df

    def _remove_previous(self, spark: SparkSession) -> None:
        if self._own_folder:
            files.delete_scratch_dir(spark, self._own_folder)


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Like `pin`, but write Parquet, so that downstream reads of wide rows benefit from column pruning.

    Also use this for iterative state that is repeatedly joined with its own results. `pin` preserves Spark's
    size estimate, whose number of digits would double on each iteration until the driver runs out of memory.
    The files are deleted when the application exits.
    """
    return _checkpoint_to_path(new_scratch_path(frame.sparkSession, "stored"), frame)


@contextmanager
def passing_store(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of `checkpoint_to_parquet` whose files are deleted when the block exits.

    Within the block, shuffle files are cleaned up after each action.
    """
    temp_paths = []

    def write_temp_checkpoint(frame: DataFrame) -> DataFrame:
        temp_paths.append(path := new_scratch_path(spark, "stored"))
        return _checkpoint_to_path(path, frame)

    try:
        with configured(spark, SHUFFLE_CLEANUP_KEY, "true"):
            yield write_temp_checkpoint
    finally:
        for path in temp_paths:
            files.delete_scratch_dir(spark, path)


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


def _checkpoint_to_path(path: str, frame: DataFrame) -> DataFrame:
    spark = frame.sparkSession
    observation = Observation()
    frame.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    files.delete_scratch_dir_on_exit(spark, path)
    checkpointed_df = spark.read.schema(frame.schema).parquet(path)
    _checkpoint_observations[checkpointed_df] = observation
    return checkpointed_df


def count_rows(frame: DataFrame) -> int:
    """Return a DataFrame's row count.

    For results of `pin` or `checkpoint_to_parquet`, reuse the count observed during the write. Spark reports
    it asynchronously and may drop it under heavy load, so fall back to ``count()`` after a timeout.
    """
    observation = _checkpoint_observations.get(frame)
    deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
    while observation and time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return observation.get["rows"]
        time.sleep(0.002)
    return frame.count()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block, for reuse across several actions."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application."""
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        path = f"{new_scratch_path(spark, __package__)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _add_modules(archive: zipfile.ZipFile, package_dir: Any, prefix: str) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
