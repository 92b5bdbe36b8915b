"""Split very large groups into a few contiguous runs at exact ranks, without sorting.

Only the boundary values at which runs start are needed. A histogram of each group shows which buckets
contain those ranks, and only these buckets are refined further. This takes a few scans of the key and
ordering columns, and shuffles only the histograms.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.operators.skew import broadcast_or_salted_join
from furlong.session import pin

# A histogram has about 2**BUCKET_BITS buckets; four passes resolve a trillion uniformly distributed rows.
BUCKET_BITS = 12

# A range with at most this many rows per bucket gets one bucket per value instead.
_ROWS_PER_BUCKET = 16

# Maps a 1-based rank and the size of its group to a run ID.
RunIdFn = Callable[[Column, Column], Column]


def with_run_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    run_id_fn: RunIdFn,
    output_col: str,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Add each row's run ID as ``output_col``. ``order_by`` must be an integer that is unique within a group."""
    values_df = df.select(*keys, order_by.alias("value"))
    ranges = (
        values_df.groupBy(*keys)
        .agg(*_bucket_stats())
        .selectExpr("*", "0L as before", "held as size")
    )
    while True:
        ranges = pin(
            _find_boundary_buckets(values_df, ranges, keys, run_id_fn, bucket_bits)
        )
        if ranges.filter("held > 1").isEmpty():
            break
    run_starts = ranges.withColumn(
        "run", run_id_fn(F.expr("before + 1"), F.col("size"))
    )
    runs_by_group = run_starts.groupBy(*keys).agg(
        F.expr("collect_list(struct(low, run)) as _runs")
    )
    run_id = F.array_max(F.filter("_runs", lambda run: run["low"] <= order_by))["run"]
    return broadcast_or_salted_join(df, runs_by_group, keys).select(
        *df.columns, run_id.alias(output_col)
    )


def _bucket_stats() -> list[Column]:
    return [
        F.expr("count(*) as held"),
        F.expr("min(value) as low"),
        F.expr("max(value) as high"),
    ]


def _find_boundary_buckets(
    values_df: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    run_id_fn: RunIdFn,
    bucket_bits: int,
) -> DataFrame:
    """Split each range into buckets and keep those in which a run starts. ``before`` counts the preceding rows."""
    width_bits = "int(ceil(log2(double(high) - double(low))))"
    shift = f"if(held <= {_ROWS_PER_BUCKET * 2**bucket_bits}, 0, greatest({width_bits} - {bucket_bits}, 0))"
    buckets = (
        broadcast_or_salted_join(values_df, ranges, keys)
        .filter("value between low and high")
        .groupBy(
            *keys, "size", "before", F.expr(f"shiftright(value, {shift}) as bucket")
        )
        .agg(*_bucket_stats())
    )
    cumulative_count = F.sum("held").over(
        Window.partitionBy(*keys, "before").orderBy("bucket")
    )
    buckets_with_offsets = buckets.withColumn(
        "before", F.expr("before - held") + cumulative_count
    ).drop("bucket")
    offset = F.col("before")
    group_size = F.col("size")
    return buckets_with_offsets.filter(
        (offset == 0)
        | (
            run_id_fn(offset, group_size)
            != run_id_fn(F.expr("before + held"), group_size)
        )
    )
