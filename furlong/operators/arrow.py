"""Helpers for functions that Spark calls with Arrow data."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ArrowRows = pa.Table | pa.RecordBatch


def values(rows: ArrowRows, name: str) -> np.ndarray:
    """Return a column as a NumPy array. Numeric nulls become NaN."""
    return rows[name].to_numpy(zero_copy_only=False)


def first_value(rows: ArrowRows, name: str):
    """Return a column's value in the first row, such as the key of a group."""
    return rows[name][0].as_py()


def to_list_array(
    flat_values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split a flat array into one list per row, using the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), flat_values
    )


def replace_column(rows: ArrowRows, name: str, column: np.ndarray) -> ArrowRows:
    """Return the rows with one column's values replaced."""
    return rows.set_column(
        rows.schema.get_field_index(name), rows.field(name), pa.array(column)
    )


def split_by_keys(
    rows: ArrowRows, *key_columns: str
) -> Iterator[tuple[tuple, ArrowRows]]:
    """Group by the numeric key columns and yield each key with its rows."""
    keys = np.stack([values(rows, name) for name in key_columns])
    order = np.lexsort(keys[::-1])
    boundaries = np.flatnonzero(np.diff(keys[:, order]).any(axis=0)) + 1
    for indices in np.split(order, boundaries) if len(order) else []:
        yield tuple(keys[:, indices[0]].tolist()), rows.take(indices)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield each key with its rows from batches sorted by key. The caller must keep every group small."""
    current_key, buffered = None, []
    for batch in batches:
        for key, group in split_by_keys(batch, *key_columns):
            if buffered and key != current_key:
                yield current_key, pa.Table.from_batches(buffered)
                buffered = []
            current_key = key
            buffered.append(group)
    if buffered:
        yield current_key, pa.Table.from_batches(buffered)


def chunks(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of approximately ``chunk_size`` rows."""
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffered.append(batch.slice(start, chunk_size))
            if sum(map(len, buffered)) >= chunk_size:
                yield pa.Table.from_batches(buffered)
                buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)
