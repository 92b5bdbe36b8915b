"""Helpers to compare Spark results with DuckDB or other Spark results, ignoring row order."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from furlong.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                connection.execute(
                    f"create view {name} as select * from read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=1e-9
) -> None:
    """Assert that column names, types and rows match, comparing floating-point values within ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast(pa.int64()).equals(
            expected.cast(pa.int64())
        ), f"times differ in {name}"
    else:
        assert (
            actual.type == expected.type
        ), f"{name} is {actual.type}, not {expected.type}"
        values = [
            column.drop_null().to_numpy(zero_copy_only=False)
            for column in (actual, expected)
        ]
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(*values, err_msg=name)


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort rows by the exactly comparable columns first, so floating-point error rarely affects the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_keys, approx_keys = [], []
    for column in table.columns:
        if pa.types.is_floating(column.type):
            approx_keys.append(column.cast(pa.float32(), safe=False))
        elif pa.types.is_list(column.type):
            approx_keys.append(pc.list_value_length(column))
        else:
            exact_keys.append(column)
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_keys + approx_keys)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
