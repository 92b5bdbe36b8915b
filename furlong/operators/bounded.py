"""Size-checked transfers of small data between the driver and the executors."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_MODEL_BYTES = 256 * 2**20


class TooManyRowsError(RuntimeError):
    """Raised when a result exceeds its row limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame of at most ``limit`` rows. Raise `TooManyRowsError` rather than truncate a larger one."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"found more than {limit:,} {description}")
    return rows


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a fitted model. Raise `ValueError` if its pickled size exceeds `MAX_MODEL_BYTES`."""
    size = len(pickle.dumps(model, pickle.HIGHEST_PROTOCOL))
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"{size:,} bytes of models are too many to broadcast; fit fewer or smaller ones at once"
        )
    return spark.sparkContext.broadcast(model)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, embedded in the query plan so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
