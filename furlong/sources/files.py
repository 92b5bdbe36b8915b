"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under a directory that match a glob pattern."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring potentially millions of paths from the JVM."""
    return len(df._jdf.inputFiles())


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files. Intended for a small number of files."""
    resolved_paths = (
        _get_filesystem_and_path(df.sparkSession, unquote(uri))
        for uri in df.inputFiles()
    )
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, content)
    if not fs.rename(_get_filesystem_and_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not publish {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def delete_scratch_dir_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)


def delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
