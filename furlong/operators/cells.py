"""Spatial partitioning of vectors into compact cells of bounded size, regardless of their distribution.

Rows have a ``space`` (vectors in different spaces are never compared) and an ``id``. Every space starts as cell 1.
An oversized cell is split into up to 256 equal parts by hyperplanes fitted on a bounded sample of it, and this
repeats level by level: four levels cover a trillion rows. Sampling only affects the planes; every row is assigned.
Cells whose IDs differ only in the lowest few bits are adjacent and form a region.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.operators.arrow import (
    ArrowRows,
    chunks,
    first_value,
    split_by_keys,
    values,
    replace_column,
)
from furlong.operators.cuts import HyperplaneTree
from furlong.operators.skew import (
    apply_cogrouped,
    broadcast_or_salted_join,
    fits_broadcast,
    group_for_compute,
)
from furlong.session import pin, ship_package

CELL_KEY = ["space", "cell"]

MAX_DEPTH_PER_LEVEL = 8
ROWS_PER_CALL = 16_384

# Input batches mix rows from many spaces. Buffer them into chunks so that per-cell batches are not tiny.
_ROWS_PER_CHUNK = 100_000
_ROWS_PER_STEP = 10_000

# The target fill factor leaves headroom for the sampling error at this sample size per child cell.
_FILL = 0.75
_SAMPLE_PER_PART = 128

# A region's cells are encoded as a 64-bit mask. Regions grow only once there are several per core.
_MAX_REGION_BITS = 6
_REGIONS_PER_CORE = 4

# Materializes a reused DataFrame: `pin`, or `checkpoint_to_parquet`, which is smaller but is retained until the end.
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Vectoriser:
    """Converts rows to vectors: ``of(space, rows)`` reads ``columns`` and returns one vector per row."""

    columns: Sequence[str]
    max_dimensions: int
    of: Callable[[int, ArrowRows], np.ndarray]


class CellIndex:
    """Spatial index with at most about ``cell_rows`` rows per cell; ``regions`` is the estimated region count."""

    def __init__(
        self,
        rows: DataFrame,
        vectors: Vectoriser,
        cell_rows: int,
        keep: RowFilter = pin,
    ):
        ship_package(rows.sparkSession)
        self._vectors = vectors
        self._levels = []
        self.region_bits = 0
        self.regions = 0
        self.members = _with_root_cell(rows)
        while True:
            depth = F.ceil(F.log2(F.col("count") / (_FILL * cell_rows)))
            cell_sizes = (
                self.members.groupBy(CELL_KEY)
                .count()
                .filter(F.col("count") > cell_rows)
            )
            oversized_cells = pin(cell_sizes.withColumn("depth", depth))
            required_depth, num_planes = oversized_cells.agg(
                F.max("depth"), F.sum(F.pow(2, "depth"))
            ).first()
            if required_depth is None:
                return
            self.region_bits = _region_bits(
                num_planes, rows.sparkSession.sparkContext.defaultParallelism
            )
            self.regions = int(num_planes) >> self.region_bits
            if required_depth > MAX_DEPTH_PER_LEVEL:
                # Defer most splits to the last level, where queries are replicated per region rather than per cell.
                level_depth = F.least(
                    F.col("depth") - MAX_DEPTH_PER_LEVEL + 1, F.lit(MAX_DEPTH_PER_LEVEL)
                )
                oversized_cells = pin(
                    oversized_cells.filter(
                        F.col("depth") > MAX_DEPTH_PER_LEVEL
                    ).withColumn("depth", level_depth)
                )
                num_planes = oversized_cells.agg(F.sum(F.pow(2, "depth"))).first()[0]
            level = _TreeLevel(
                self._choose_cuts(oversized_cells),
                num_planes * (vectors.max_dimensions + 2) * 8,
                keep,
            )
            self._levels.append(level)
            self.members = level.apply(
                self.members, partial(_assign_child_cells, vectors, True)
            )
            if required_depth <= MAX_DEPTH_PER_LEVEL:
                return
            self.members = keep(self.members)

    @property
    def any_space_is_cut(self) -> bool:
        """Whether any space has more than one cell."""
        return bool(self._levels)

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the ``cell`` that each row falls in, without adding the rows to the index."""
        rows = _with_root_cell(rows)
        for level in self._levels:
            rows = level.apply(rows, partial(_assign_child_cells, self._vectors, False))
        return rows

    def with_region(self, rows: DataFrame) -> DataFrame:
        """Add the ``region`` of each row's cell and a ``cells`` bitmask with that cell's bit set."""
        return rows.withColumns(
            {
                "region": F.shiftright("cell", self.region_bits),
                "cells": self._bit("cell"),
            }
        )

    def visit(self, rows: DataFrame, toll: bool = False) -> DataFrame:
        """Replicate each row to every ``region`` that may contain an indexed row within its ``radius``.

        The ``cells`` bitmask marks the cells to probe, excluding the row's ``home`` cell. See `HyperplaneTree.reach`.
        """
        rows = _with_root_cell(rows).withColumn("cells", F.lit(0).cast("long"))
        for level in self._levels:
            region_bits = self.region_bits if level is self._levels[-1] else 0
            rows = level.apply(
                rows, partial(_route_to_nearby_cells, self._vectors, toll, region_bits)
            )
        region = F.shiftright("cell", self.region_bits)
        home_mask = F.when(
            F.shiftright("home", self.region_bits) == region, self._bit("home")
        ).otherwise(0)
        cell_mask = (
            F.col("cells")
            .bitwiseOR(self._bit("cell"))
            .bitwiseAND(F.bitwise_not(home_mask))
        )
        return (
            rows.withColumns({"region": region, "cells": cell_mask})
            .filter("cells != 0")
            .drop("cell")
        )

    def _bit(self, cell: str) -> Column:
        return F.expr(f"shiftleft(1L, int({cell} % {2**self.region_bits}))")

    def _choose_cuts(self, oversized_cells: DataFrame) -> DataFrame:
        vectors = self._vectors

        def fit_tree(sample: pa.Table) -> pa.Table:
            points = vectors.of(first_value(sample, "space"), sample)
            tree = HyperplaneTree.through(
                points, values(sample, "id"), first_value(sample, "depth")
            )
            return (
                sample.select(CELL_KEY)
                .slice(0, 1)
                .append_column("cuts", [[pickle.dumps(tree)]])
            )

        is_sampled = F.pmod(
            F.xxhash64("id", "cell"), "count"
        ) < _SAMPLE_PER_PART * F.pow(2, "depth")
        samples = broadcast_or_salted_join(
            self.members, oversized_cells, CELL_KEY
        ).filter(is_sampled)
        return group_for_compute(samples, CELL_KEY).applyInArrow(
            fit_tree, "space long, cell long, cuts binary"
        )


class _TreeLevel:
    """The hyperplane trees of all cells split at one level: broadcast if small, otherwise cogrouped with the rows."""

    def __init__(self, cuts: DataFrame, size_in_bytes: float, keep: RowFilter):
        self._table = None
        self._shared = None
        self._keep = keep
        if fits_broadcast(size_in_bytes):
            trees_by_cell = {
                (space, cell): pickle.loads(pickled)
                for space, cell, pickled in cuts.collect()
            }
            self._shared = cuts.sparkSession.sparkContext.broadcast(trees_by_cell)
        else:
            self._table = pin(cuts)

    def apply(
        self, rows: DataFrame, step: Callable[[ArrowRows, HyperplaneTree], ArrowRows]
    ) -> DataFrame:
        """Apply ``step`` to the rows of cells split at this level; pass other rows through unchanged."""
        broadcast_trees = self._shared

        def apply_broadcast_trees(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            split_spaces = np.unique([space for space, _ in broadcast_trees.value])
            for chunk in chunks(batches, _ROWS_PER_CHUNK):
                is_split = np.isin(values(chunk, "space"), split_spaces)
                yield from chunk.filter(~is_split).to_batches()
                for cell_key, group in split_by_keys(
                    chunk.filter(is_split).combine_chunks(), *CELL_KEY
                ):
                    for batch in group.to_batches(_ROWS_PER_STEP):
                        yield (
                            step(batch, broadcast_trees.value[cell_key])
                            if cell_key in broadcast_trees.value
                            else batch
                        )

        def apply_cogrouped_tree(group: pa.Table, cuts: pa.Table) -> pa.Table:
            return (
                step(group, pickle.loads(first_value(cuts, "cuts")))
                if len(group) and len(cuts)
                else group
            )

        schema = rows.schema.toNullable()
        if broadcast_trees is not None:
            return rows.mapInArrow(apply_broadcast_trees, schema)
        return apply_cogrouped(
            self._keep(rows),
            self._table,
            CELL_KEY,
            apply_cogrouped_tree,
            schema,
            ROWS_PER_CALL,
            "id",
        )


def _with_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", F.lit(1).cast("long"))


def _assign_child_cells(
    vectors: Vectoriser, share_ties: bool, rows: ArrowRows, cuts: HyperplaneTree
) -> ArrowRows:
    points = vectors.of(first_value(rows, "space"), rows)
    leaves = cuts.place(points, values(rows, "id") if share_ties else None)
    return replace_column(rows, "cell", values(rows, "cell") * cuts.parts + leaves)


def _route_to_nearby_cells(
    vectors: Vectoriser,
    toll: bool,
    region_bits: int,
    rows: ArrowRows,
    cuts: HyperplaneTree,
) -> ArrowRows:
    row_indices, leaves, remaining_radii = cuts.reach(
        vectors.of(first_value(rows, "space"), rows), values(rows, "radius"), toll
    )
    updates = {
        "cell": first_value(rows, "cell") * cuts.parts + leaves,
        "radius": remaining_radii,
    }
    if region_bits:
        region_row_keys = (leaves >> region_bits) * len(rows) + row_indices
        _, first_indices, inverse = np.unique(
            region_row_keys, return_index=True, return_inverse=True
        )
        cell_masks = np.zeros(len(first_indices), np.int64)
        np.add.at(cell_masks, inverse, 1 << updates["cell"] % 2**region_bits)
        row_indices = row_indices[first_indices]
        updates = {"cell": updates["cell"][first_indices], "cells": cell_masks}
    rows = rows.take(row_indices)
    for name, column in updates.items():
        rows = replace_column(rows, name, column)
    return rows


def _region_bits(cells: float, num_cores: int) -> int:
    return int(
        np.clip(np.log2(cells / (_REGIONS_PER_CORE * num_cores)), 0, _MAX_REGION_BITS)
    )
