"""Helpers for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union named DataFrames, prepending ``source_col`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*")
        for name, df in dfs_by_name.items()
    )
