"""Per-group imputation and scaling of numeric columns.

Scaling parameters have one row per group and three arrays with one element per column. Nulls are imputed
with ``fill``, then each value becomes ``(value - centre) / scale``. Parameters fitted on one DataFrame
can be applied to another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.ranking import quantiles_of_running_total, with_running_total
from furlong.operators.skew import broadcast_or_salted_join
from furlong.session import pin

MISSING_VALUE = -999.0
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def standard_scaling(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fit parameters that impute nulls with -999, then scale to mean 0 and population standard deviation 1."""
    imputed_df = unpivot_values(rows, keys, columns).fillna(MISSING_VALUE, "value")
    stats = _aggregate_per_column(
        imputed_df,
        keys,
        "min(value) low",
        "max(value) high",
        "avg(value) mean",
        "stddev_pop(value) sd",
    )
    return _collect_scaling_params(
        stats,
        keys,
        f"{MISSING_VALUE}d",
        "if(low < high, mean, low)",
        "if(low < high, sd, 1d)",
    )


def fit_minmax_scaling(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fit parameters that scale to the range [0, 1] and preserve nulls."""
    bounds = _aggregate_per_column(
        unpivot_values(rows, keys, columns), keys, "min(value) low", "max(value) high"
    )
    return _collect_scaling_params(
        bounds, keys, "double(null)", "low", "if(low < high, high - low, 1d)"
    )


def robust_scaling(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fit parameters that impute nulls with the mean, then scale by the exact median and interquartile range."""
    group_cols = [*keys, "position"]
    counts = value_counts(rows, keys, columns)
    # Clamp the mean to [min, max] so that floating-point error cannot add variance to a constant column.
    mean_sql = "least(greatest(sum(value * copies) / sum(if(value is null, null, copies)), min(value)), max(value))"
    null_counts = counts.groupBy(group_cols).agg(
        F.expr(f"nvl({mean_sql}, 0d)").alias("fill"),
        F.expr("sum(if(value is null, copies, 0))").alias("copies"),
    )
    imputed_counts = counts.filter("value is not null").unionByName(
        null_counts.withColumn("value", F.col("fill")), allowMissingColumns=True
    )
    quartiles = (
        with_running_total(imputed_counts, group_cols, ["value"], "copies")
        .groupBy(group_cols)
        .agg(
            F.max("fill").alias("fill"),
            *quantiles_of_running_total("value", "copies", QUARTILES),
        )
    )
    return _collect_scaling_params(
        quartiles, keys, "fill", "median", "if(q1 < q3, q3 - q1, 1d)"
    )


def apply_scaling(
    rows: DataFrame,
    scaling_params: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Replace the columns with their imputed and scaled values.

    Groups without scaling parameters are dropped, or get nulls with ``how="left"``.
    """
    scaled_cols = {
        name: F.expr(f"(nvl({name}, fill[{index}]) - centre[{index}]) / scale[{index}]")
        for index, name in enumerate(columns)
    }
    return (
        broadcast_or_salted_join(rows, scaling_params, keys, how)
        .withColumns(scaled_cols)
        .select(rows.columns)
    )


def unpivot_values(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot the columns to long format: one row per ``value``, with its column index in ``position``.

    Aggregating by position keeps the generated code small; one aggregate per column is many times slower.
    """
    return rows.select(
        *keys, F.posexplode(F.array(*columns)).alias("position", "value")
    )


def value_counts(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the frequency (``copies``) of each ``value``, including null, per group and column ``position``."""
    return pin(
        unpivot_values(rows, keys, columns)
        .groupBy(*keys, "position", "value")
        .agg(F.count("*").alias("copies"))
    )


def _aggregate_per_column(
    unpivoted_df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    return unpivoted_df.groupBy(*keys, "position").agg(*map(F.expr, agg_exprs))


def _collect_scaling_params(
    column_stats: DataFrame, keys: Sequence[str], fill: str, centre: str, scale: str
) -> DataFrame:
    params_struct = F.expr(
        f"struct(position, {fill} as fill, {centre} as centre, {scale} as scale)"
    )
    params_df = column_stats.groupBy(*keys).agg(
        F.sort_array(F.collect_list(params_struct)).alias("entries")
    )
    return params_df.select(*keys, "entries.fill", "entries.centre", "entries.scale")
