"""Exact row numbers and running totals for groups that are too large for one task.

A window function would sort a whole group in one task. Here the rows are range-partitioned, so a large
group spans many partitions; each partition is processed independently and offset by the preceding ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.skew import broadcast_or_salted_join
from furlong.session import pin

_GROUP_PARTITION_KEYS = ["_group", "_slice"]


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group in the given order, and ``group_size``."""
    sorted_df = _range_partition(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    keyed_df = _with_group_key(
        pin(sorted_df.withColumn("_seat", F.monotonically_increasing_id())), keys
    )
    partition_totals = keyed_df.groupBy(_GROUP_PARTITION_KEYS).agg(
        F.expr("count(*) as _held"), F.expr("min(_seat) as _first_seat")
    )
    joined_df = broadcast_or_salted_join(
        keyed_df, _with_offsets(partition_totals), _GROUP_PARTITION_KEYS
    )
    return joined_df.selectExpr(
        *df.columns, "_before + _seat - _first_seat + 1 as row_no", "group_size"
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    weight_col: str,
) -> DataFrame:
    """Add the inclusive ``running_total`` of ``weight_col`` within each group, and its total as ``group_size``."""
    partitioned_df = pin(_range_partition(df, keys, order_by))
    keyed_df = _with_group_key(partitioned_df, keys)
    partition_totals = keyed_df.groupBy(_GROUP_PARTITION_KEYS).agg(
        F.sum(weight_col).alias("_held")
    )
    repartitioned_df = keyed_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
    )
    running_window = (
        Window.partitionBy(_GROUP_PARTITION_KEYS)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = broadcast_or_salted_join(
        repartitioned_df.withColumn("_within", F.sum(weight_col).over(running_window)),
        _with_offsets(partition_totals),
        _GROUP_PARTITION_KEYS,
    )
    running_total = F.col("_before") + F.col("_within")
    return joined_df.select(
        *df.columns, running_total.alias("running_total"), "group_size"
    )


def quantiles_of_running_total(
    value_col: str, weight_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return aggregates for exact, linearly interpolated quantiles over the output of `with_running_total`."""

    def value_at(position: Column) -> Column:
        end = F.col("running_total")
        return F.max(
            F.when(
                (end - F.col(weight_col) <= position) & (position < end),
                F.col(value_col),
            )
        )

    def quantile(probability: float) -> Column:
        position = (F.col("group_size") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )


def _with_group_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the keys into a struct, which makes joins on them null-safe."""
    return df.withColumn("_group", F.struct(*keys) if keys else F.lit(0))


def _with_offsets(partition_totals: DataFrame) -> DataFrame:
    """Add each partition's offset within its group and the group total. Expects one row per group and partition."""
    return partition_totals.selectExpr(
        "*",
        "sum(_held) over (partition by _group order by _slice) - _held as _before",
        "sum(_held) over (partition by _group) as group_size",
    )
