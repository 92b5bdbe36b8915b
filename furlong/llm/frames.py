"""DataFrame and Arrow utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from furlong.operators.skew import (
    broadcast_or_salted_join,
    first_per_key,
    temp_column_name,
)
from furlong.session import pin, ship_package

# Approximate amount of text a Python worker processes at a time, which bounds its memory use.
SLICE_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SAMPLE_TASKS = 8


def quoted(name: str) -> Column:
    """Return a column reference, escaping names that contain dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def text_digest(text_col: str = "text") -> Column:
    """Return a 64-bit hash to shuffle in place of the full text."""
    return F.xxhash64(text_col)


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns. The explode stops filter pushdown from evaluating the struct more than once."""
    struct_col = temp_column_name()
    exploded_df = df.withColumn(struct_col, F.explode(F.array(struct)))
    return exploded_df.withColumns(
        {name: F.col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def with_text_metrics(
    df: DataFrame,
    text_col: str | Column,
    metrics_fn: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed from the texts by ``metrics_fn``. Nulls are passed as empty strings."""
    prepare_workers(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def compute_slice_metrics(texts: pa.Array) -> pa.Array:
        columns = [
            pa.array(column, field.type)
            for column, field in zip(metrics_fn(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                compute_slice_metrics(texts[start:end])
                for start, end in _slice_bounds(texts)
            ]
        )

    return with_struct_fields(
        df,
        F.arrow_udf(compute_batch_metrics, result_schema)(text_col),
        result_schema.names,
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield slices of about ``size`` bytes of text, each with its ``text`` column with nulls replaced by empty strings."""
    for batch in batches:
        texts = batch["text"].fill_null("")
        for start, end in _slice_bounds(texts, size):
            yield batch[start:end], texts[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key so that no key spans two batches. The caller must keep groups small."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size, unless one is already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def sample_per_key(
    df: DataFrame, key: str, row_hash: Column, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows per key with the lowest 64-bit ``row_hash``.

    Hashes are uniformly distributed, so each key's row count gives a cutoff that prunes unlikely rows before ranking.
    """
    df = pin(df)
    count_col = temp_column_name()
    rank_col = temp_column_name()
    counted_df = broadcast_or_salted_join(
        df, df.groupBy(key).agg(F.count("*").alias(count_col)), [key]
    )
    candidates_df = counted_df.where(
        (row_hash / 2.0**64 + 0.5) * F.col(count_col)
        <= sample_size + 8 * math.sqrt(sample_size) + 16
    )
    return first_per_key(candidates_df, [key], [row_hash], sample_size, rank_col).drop(
        count_col, rank_col
    )


def sample_texts(
    labelled_df: DataFrame, texts_per_label: int, chars_per_label: int
) -> DataFrame:
    """Return a deterministic sample of distinct (``label``, ``text``, ``digest``) rows without shuffling unsampled texts.

    Each label gets at most ``texts_per_label`` texts, and no more are added once it reaches ``chars_per_label``
    characters. Rows with a null label or a null or empty text are skipped.
    """
    valid_df = labelled_df.where("label is not null and text != ''").select(
        "label", "text", text_digest().alias("digest")
    )
    sampled_keys_df = sample_per_key(
        valid_df.select("label", "digest").distinct(),
        "label",
        F.col("digest"),
        texts_per_label,
    )
    texts_df = broadcast_or_salted_join(
        valid_df, sampled_keys_df, ["label", "digest"], "semi"
    ).distinct()
    preceding_chars = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy("digest")
    ) - F.length("text")
    sample_df = (
        texts_df.withColumn("before", preceding_chars)
        .where(F.col("before") < chars_per_label)
        .drop("before")
    )
    return pin(sample_df.repartition(_SAMPLE_TASKS))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, chosen deterministically. Partial aggregation reduces duplicates before the shuffle."""
    row_struct = F.struct(*map(quoted, df.columns))
    row_col = temp_column_name()
    return (
        df.groupBy(key)
        .agg(F.min_by(row_struct, F.xxhash64(F.to_json(row_struct))).alias(row_col))
        .select(f"{row_col}.*")
    )


def _slice_bounds(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return the (start, end) bounds of even slices of about ``size`` bytes. A longer text is never split."""
    byte_lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    num_slices = max(round(byte_lengths.sum() / size), 1)
    slice_ids = (
        (np.cumsum(byte_lengths) - byte_lengths)
        * num_slices
        // (byte_lengths.sum() + 1)
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return zip(boundaries, boundaries[1:], strict=False)
