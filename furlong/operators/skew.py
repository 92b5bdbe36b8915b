"""Joins and groupings for skewed data, where a single key may account for a large share of all rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.session import SHUFFLE_PARTITIONS_KEY, pin, count_rows, ship_package
from furlong.sources.files import get_input_size_bytes, count_input_files

# Maximum size of a broadcast.
BROADCAST_BYTES = 32 * 2**20
NARROW_ROW_BYTES = 160

# A join key with more rows than this is salted across several tasks.
HOT_KEY_ROWS = 1_000_000

# Target number of input rows per task when both sides of a join are large.
JOINED_ROWS_PER_TASK = 500_000

# Spark already splits files larger than this across several tasks.
_SPLIT_BYTES = 128 * 2**20


def temp_column_name() -> str:
    """Return a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def fits_broadcast(size_in_bytes: float) -> bool:
    """Return whether data of the given size is small enough to broadcast."""
    return size_in_bytes <= BROADCAST_BYTES


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_bytes: int | Column = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join a per-key lookup table onto ``rows``, using a broadcast join if it is small and a salted join otherwise.

    ``row_bytes`` is an upper bound on the size of one lookup row, or an expression for each row's size.
    """
    lookup_df = lookup_df if lookup_df.isLocal() else pin(lookup_df)
    if _is_broadcastable(lookup_df, row_bytes):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def salted_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` across several tasks."""
    rows, side, salted_keys = _salt(rows, side, keys, rows_per_task or HOT_KEY_ROWS)
    return rows.join(side, salted_keys, how).drop(*salted_keys[len(keys) :])


def many_to_many_join(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join in which a key may be hot on either side, or only in the product of both.

    Hot keys are salted in two dimensions: each row gets one salt for its own side and is replicated across the
    other side's salts. ``side`` is broadcast only if its row count is low; Spark would estimate from the file
    size, which may be far smaller than the rows themselves.
    """
    keys, (left_salt, right_salt, num_left_salts, num_right_salts, matched_col) = list(
        keys
    ), (temp_column_name() for _ in range(5))
    grouped_keys = (
        rows.selectExpr(*keys, "1 as own", "0 as other")
        .union(side.selectExpr(*keys, "0", "1"))
        .groupBy(keys)
    )

    def count_salts(count_col: str, other_count_col: str) -> Column:
        rows_per_salt = HOT_KEY_ROWS / F.least(
            F.greatest(F.sum(other_count_col), F.lit(1)), F.lit(HOT_KEY_ROWS**0.5)
        )
        return F.ceil(F.sum(count_col) / rows_per_salt)

    salt_counts = grouped_keys.agg(
        count_salts("own", "other").alias(num_left_salts),
        F.greatest(count_salts("other", "own"), F.lit(1)).alias(num_right_salts),
    )
    hot_keys = pin(
        salt_counts.filter(F.col(num_left_salts) * F.col(num_right_salts) > 1)
    )
    side_row_count = count_rows(side)
    if not count_rows(hot_keys) and fits_broadcast(side_row_count * NARROW_ROW_BYTES):
        return rows.join(side, keys, how)
    min_partitions = (count_rows(rows) + side_row_count) // JOINED_ROWS_PER_TASK + 1
    num_partitions = max(
        min_partitions, int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    )

    def sort_merge_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return left.repartition(num_partitions, *on).join(
            right.repartition(num_partitions, *on).hint("merge"), on, how
        )

    if not count_rows(hot_keys):
        return sort_merge_join(rows, side, keys)
    hot_keys = (
        F.broadcast(hot_keys)
        if _is_broadcastable(hot_keys, NARROW_ROW_BYTES)
        else hot_keys
    )
    rows = _with_row_hash(rows, left_salt).join(hot_keys, keys, "left")
    side = _with_row_hash(side, right_salt).join(hot_keys, keys, "left")
    rows = rows.withColumn(left_salt, _pick_salt(left_salt, num_left_salts)).withColumn(
        right_salt, _explode_salts(num_right_salts)
    )
    side = (
        side.withColumn(right_salt, _pick_salt(right_salt, num_right_salts))
        .withColumn(left_salt, _explode_salts(num_left_salts))
        .drop(num_left_salts, num_right_salts)
    )
    salted_keys = [*keys, left_salt, right_salt]
    joined = sort_merge_join(
        rows, side.withColumn(matched_col, F.lit(True)), salted_keys
    )
    # A key with several right salts always has matches, so drop replicas that only hit an empty salt bucket.
    return joined.filter(f"{matched_col} or nvl({num_right_salts}, 1) = 1").drop(
        left_salt, right_salt, num_left_salts, num_right_salts, matched_col
    )


def apply_cogrouped(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
    rows_per_task: int,
    unique: str | None = None,
    least_tasks: int = 1,
) -> DataFrame:
    """Call ``func`` on about ``rows_per_task`` rows of a key at a time, together with that key's ``side`` rows.

    The caller must ensure that ``side`` is small per key. Either table may be empty in a call. Passing a
    column that is ``unique`` within a key avoids materializing ``rows`` first.
    """
    ship_package(rows.sparkSession)
    rows, side, salted_keys = _salt(rows, side, keys, rows_per_task, unique)
    # Aliasing gives the side new attribute IDs, which cogroup needs when both inputs derive from one DataFrame.
    side = side.select([F.col(name).alias(name) for name in side.columns])

    def apply_without_salt(left: pa.Table, right: pa.Table) -> pa.Table:
        salt_cols = salted_keys[len(keys) :]
        return func(left.drop_columns(salt_cols), right.drop_columns(salt_cols))

    grouped_rows, grouped_side = (
        group_for_compute(df, salted_keys, least_tasks) for df in (rows, side)
    )
    return grouped_rows.cogroup(grouped_side).applyInArrow(apply_without_salt, schema)


def repartition_for_compute(
    rows: DataFrame, keys: Sequence[str | Column], least_tasks: int = 1
) -> DataFrame:
    """Repartition with an explicit count for compute-heavy work, which Spark would coalesce into a few tasks."""
    return rows.repartition(
        max(int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), least_tasks), *keys
    )


def ensure_min_parallelism(rows: DataFrame, unique: str) -> DataFrame:
    """Repartition input read from fewer small files than there are cores; return larger inputs unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        0 < count_input_files(rows) < num_cores
        and get_input_size_bytes(rows) < num_cores * _SPLIT_BYTES
    )
    return rows.repartition(num_cores, unique) if is_small else rows


def limit_partition_rows(rows: DataFrame, unique: str, rows_per_task: int) -> DataFrame:
    """Repartition ahead of a step that expands the data, if any partition exceeds ``rows_per_task`` rows."""
    partition_sizes = (
        rows.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (max_partition_rows or 0) <= rows_per_task:
        return rows
    num_partitions = max(
        total_rows // rows_per_task + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, unique).sortWithinPartitions(unique)


def repartition_balanced_ranges(
    rows: DataFrame, keys: Sequence[Column], rows_per_task: int
) -> DataFrame:
    """Range-partition into about ``rows_per_task`` rows each, keeping every key in as few partitions as possible."""
    rows, hash_col = pin(rows), temp_column_name()
    return (
        _with_row_hash(rows, hash_col)
        .repartitionByRange(count_rows(rows) // rows_per_task + 1, *keys, hash_col)
        .drop(hash_col)
    )


def group_for_compute(
    rows: DataFrame, keys: Sequence[str], least_tasks: int = 1
) -> GroupedData:
    """Repartition and group by ``keys`` for compute-heavy work."""
    return repartition_for_compute(rows, keys, least_tasks).groupBy(*keys)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row for each key by ``order``. Partial aggregation reduces duplicates before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    grouped = rows.groupBy(*keys).agg(latest, *aggregates)
    aggregate_cols = grouped.columns[len(keys) + 1 :]
    return grouped.select(
        *[name if name in keys else f"_latest.{name}" for name in rows.columns],
        *aggregate_cols,
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    count: int,
    number: str,
) -> DataFrame:
    """Return the first ``count`` rows for each key, with a 1-based row number in the column ``number``.

    For a count of up to 1,000, Spark applies the per-key limit before the shuffle, so hot keys cost nothing extra.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(number, row_number).filter(F.col(number) <= count)


def _is_broadcastable(materialized_df: DataFrame, row_bytes: int | Column) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast."""
    if isinstance(row_bytes, Column):
        return fits_broadcast(materialized_df.agg(F.sum(row_bytes)).first()[0] or 0)
    return fits_broadcast(count_rows(materialized_df) * row_bytes)


def _salt(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    rows_per_task: int,
    unique: str | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Assign one salt to each row of a hot key and replicate the key's ``side`` rows across all of its salts."""
    keys = list(keys)
    salt_col = temp_column_name()
    num_salts_col = temp_column_name()
    hot_keys = pin(
        rows.groupBy(keys)
        .agg(F.ceil(F.count("*") / rows_per_task).alias(num_salts_col))
        .filter(F.col(num_salts_col) > 1)
    )
    if not count_rows(hot_keys):
        return rows, side, keys
    hot_keys = (
        F.broadcast(hot_keys)
        if _is_broadcastable(hot_keys, NARROW_ROW_BYTES)
        else hot_keys
    )
    hashed_rows = (
        rows.withColumn(salt_col, F.xxhash64(unique))
        if unique
        else _with_row_hash(rows, salt_col)
    )
    salted_rows = hashed_rows.join(hot_keys, keys, "left").withColumn(
        salt_col, _pick_salt(salt_col, num_salts_col)
    )
    replicated_side = side.join(hot_keys, keys, "left").withColumn(
        salt_col, _explode_salts(num_salts_col)
    )
    return (
        salted_rows.drop(num_salts_col),
        replicated_side.drop(num_salts_col),
        [*keys, salt_col],
    )


def _with_row_hash(rows: DataFrame, name: str) -> DataFrame:
    """Add a hash of each row's position, which distinguishes even duplicate rows.

    Materializing first makes positions deterministic, so a retried task sends every row to the same partition.
    """
    return pin(rows).withColumn(name, F.xxhash64(F.monotonically_increasing_id()))


def _pick_salt(hash_col: str, count: str) -> Column:
    return F.pmod(hash_col, F.coalesce(count, F.lit(1)))


def _explode_salts(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(count, F.lit(1)) - 1))
