"""Train many models in shared passes over cached blocks of runners.

Every estimator needs only sums over its group's rows, such as a gradient, a histogram or normal equations. Its
``fit`` is a generator that yields the next `Statistic` it needs and receives the result. One Spark job computes
the pending statistics of all fits, so training a thousand models takes only as many jobs as the slowest one.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import (
    Collection,
    Generator,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.learning.design import Design
from furlong.learning.examples import Examples
from furlong.operators.bounded import broadcast_model
from furlong.session import configured

# Maximum number of tasks whose partial sums are merged at once; more tasks add tree aggregation stages.
FAN_IN = 32

ROWS_PER_TASK = 250_000

# Tasks with fewer rows than this finish too quickly for repartitioning to be worthwhile.
REDEAL_ROWS = 20_000

# Small Arrow batches let the Python worker overlap computation with transfer, and allow buffer reuse.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**20

# Bits per bin index, so three indices pack into two bytes in the cache.
BIN_BITS = 5

BLOCK_SCHEMA = "groups array<long>, position double, block binary, bins binary"
_SUMS_SCHEMA = "group long, sums binary"


@dataclass
class Block:
    """A few thousand runners from one group. ``bins`` holds their terms as histogram bin indices, if trees need them.

    ``position`` is the block's relative offset within its group, from 0 to 1.
    """

    line_ids: np.ndarray
    labels: np.ndarray
    examples: Examples
    bins: np.ndarray | None = None
    design: Design | None = field(default=None, repr=False)
    position: float = 0.0

    @cached_property
    def terms(self) -> np.ndarray:
        """The design matrix, with one row per term and one column per runner."""
        return self.design.terms(self.examples)

    @cached_property
    def rough_terms(self) -> np.ndarray:
        """The design matrix in float32, which is precise enough for gradients and twice as fast."""
        return self.design.terms(self.examples, np.float32)

    @cached_property
    def products(self) -> np.ndarray:
        """The Gram matrix of the terms."""
        return self.terms @ self.terms.T


class Statistic:
    """An additive aggregate that is computed per block and summed over a group."""

    needs_bins = False

    def measure(self, block: Block) -> np.ndarray:
        """Return the partial sum for one block."""
        raise NotImplementedError

    @classmethod
    def measure_together(
        cls, statistics: Sequence[Statistic], block: Block
    ) -> Iterable[np.ndarray]:
        """Return one block's partial sums for several statistics of this type. Override to share computation."""
        return (statistic.measure(block) for statistic in statistics)

    def conclude(self, total: np.ndarray, rows: int) -> Any:
        """Compute the final result from the group's total. May run on an executor or on the driver."""
        return total / rows


FitGenerator = Generator[Statistic, Any, Any]

# ((group, statistic index), rows aggregated so far, partial sum or final result)
_PartialSum = tuple[tuple[int, int], int, Any]


def pack(groups: Sequence[int], block: Block) -> pa.RecordBatch:
    """Serialise a block and the groups it belongs to as one row of the cached DataFrame."""
    payload = Block(
        block.line_ids, block.labels, block.examples, position=block.position
    )
    return pa.record_batch(
        {
            "groups": [groups],
            "position": [block.position],
            "block": [pickle.dumps(payload, pickle.HIGHEST_PROTOCOL)],
            "bins": pa.array(
                [None if block.bins is None else _pack_bins(block.bins)], pa.binary()
            ),
        }
    )


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], designs: Mapping[int, Design | None]
) -> Iterator[tuple[int, Block]]:
    """Deserialise each block and yield it once for each of its groups that is in ``designs``."""
    for batch in batches:
        for groups, payload, bins in zip(
            batch["groups"].to_pylist(), batch["block"], batch["bins"], strict=True
        ):
            for group in filter(designs.__contains__, groups):
                block = pickle.loads(payload.as_buffer())
                block.design = designs[group]
                if bins.is_valid:
                    block.bins = _unpack_bins(
                        bins.as_buffer(), block.design.width, len(block.labels)
                    )
                yield group, block


def _pack_bins(bins: np.ndarray) -> bytes:
    low, middle, high = (
        np.pad(bins.ravel(), (0, -bins.size % 3)).astype(np.uint16).reshape(3, -1)
    )
    return (low | middle << BIN_BITS | high << 2 * BIN_BITS).tobytes()


def _unpack_bins(packed: pa.Buffer, num_terms: int, rows: int) -> np.ndarray:
    triples = np.frombuffer(packed, np.uint16)
    bins = np.empty((3, len(triples)), np.uint8)
    for index, chunk in enumerate(bins):
        np.right_shift(triples, index * BIN_BITS, out=chunk, casting="unsafe")
    bins &= 2**BIN_BITS - 1
    return bins.ravel()[: num_terms * rows].reshape(num_terms, rows)


def compute_num_tasks(rows: int, num_cores: int) -> int:
    """Return the task count for a row count, rounded up to a multiple of the cores so the last wave uses them all."""
    return num_cores * math.ceil(rows / (num_cores * ROWS_PER_TASK))


class _ActiveBlockCache:
    """The cached blocks of the groups that are still training.

    Each group spans few partitions, so straggler fits would leave most cores idle. Their blocks are repartitioned
    whenever that halves the rows per task, which shuffles at most half a task's rows per core. Blocks without bins
    are also repartitioned whenever that halves the task count, so finished groups are no longer scanned.
    """

    def __init__(self, blocks: DataFrame, sizes: Sequence[int], without_bins: bool):
        self._all = blocks
        self._held = blocks
        self._sizes = sizes
        self._light = without_bins
        self._tasks = max(blocks.rdd.getNumPartitions(), 1)
        self._task_rows = sum(sizes) / self._tasks

    def of(self, groups: Collection[int]) -> DataFrame:
        """Return at least all blocks of ``groups``, which must be a subset of the previous call's groups."""
        num_cores = self._all.sparkSession.sparkContext.defaultParallelism
        sizes = [size * (group in groups) for group, size in enumerate(self._sizes)]
        num_tasks = compute_num_tasks(sum(sizes), num_cores)
        should_repartition = self._task_rows >= 2 * sum(sizes) / num_cores or (
            self._light and self._tasks >= 2 * num_tasks
        )
        if should_repartition and self._task_rows >= REDEAL_ROWS:
            self.close()
            self._tasks, self._task_rows, group = (
                num_tasks,
                sum(sizes) / num_tasks,
                F.col("groups")[0],
            )
            row_offset = _long_array_literal(accumulate(sizes, initial=0))[
                group
            ] + _long_array_literal(sizes)[group] * F.col("position")
            assigned_df = self._all.filter(_in_groups(groups)).withColumn(
                "task", (row_offset / self._task_rows).cast("int")
            )
            self._held = (
                assigned_df.repartitionById(num_tasks, "task")
                .sortWithinPartitions(group, "position")
                .persist()
            )
        return self._held

    def close(self) -> None:
        if self._held is not self._all:
            self._held.unpersist()


def run_fits(
    blocks: DataFrame,
    designs: Broadcast,
    sizes: Sequence[int],
    fits: Mapping[tuple[int, Hashable], FitGenerator],
    overlapping: bool = False,
    binned: DataFrame | None = None,
) -> dict[tuple[int, Hashable], Any]:
    """Run the fits, keyed by group index and name, in lockstep until all have returned a result.

    ``binned`` holds the same blocks with their bins. It is four times as large, and Spark reads all columns
    of a cache that has spilled to disk, so it is used only for passes that need bins.
    """
    results = {}
    fit_inputs = dict.fromkeys(fits)
    caches = {}
    with configured(
        blocks.sparkSession, BATCH_BYTES_SETTING, str(BATCH_BYTES)
    ), ExitStack() as stack:
        while True:
            wanted, stat_keys = defaultdict(list), {}
            for (group, name), fit_input in fit_inputs.items():
                try:
                    statistic = fits[group, name].send(fit_input)
                except StopIteration as stop:
                    results[group, name] = stop.value
                    continue
                if statistic not in wanted[group]:
                    wanted[group].append(statistic)
                stat_keys[group, name] = group, wanted[group].index(statistic)
            if not stat_keys:
                return results
            without_bins = not any(
                statistic.needs_bins
                for statistics in wanted.values()
                for statistic in statistics
            )
            input_df = blocks if without_bins or binned is None else binned
            if not overlapping:
                if without_bins not in caches:
                    caches[without_bins] = stack.enter_context(
                        closing(_ActiveBlockCache(input_df, sizes, without_bins))
                    )
                input_df = caches[without_bins].of(wanted)
            stat_values = _measure(input_df, designs, sizes, dict(wanted), overlapping)
            fit_inputs = {
                fit_key: stat_values[stat_key]
                for fit_key, stat_key in stat_keys.items()
            }


def _prune_blocks(
    blocks: DataFrame, wanted: Mapping[int, list[Statistic]]
) -> DataFrame:
    """Filter out finished groups' blocks and null out unused bins before they are sent to Python workers."""
    binned_groups = [
        group
        for group, statistics in wanted.items()
        if any(statistic.needs_bins for statistic in statistics)
    ]
    bins = F.when(
        _in_groups(binned_groups) if binned_groups else F.lit(False), F.col("bins")
    )
    return blocks.filter(_in_groups(wanted)).select(
        "groups", "block", bins.alias("bins")
    )


def _in_groups(groups: Iterable[int]) -> Column:
    return F.arrays_overlap("groups", _long_array_literal(groups))


def _long_array_literal(numbers: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{number}L' for number in numbers)})")


def _measure(
    blocks: DataFrame,
    designs: Broadcast,
    sizes: Sequence[int],
    wanted: Mapping[int, list[Statistic]],
    overlapping: bool,
) -> dict[tuple[int, int], Any]:
    """Compute the statistics in one pass: sum the blocks in each task, then tree-aggregate the partial sums.

    With ``overlapping`` groups, every task has sums for many groups, so these are shuffled by group and merged
    on the executors rather than on the driver.
    """
    stats_bc = broadcast_model(blocks.sparkSession, wanted)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_blocks = unpack_blocks(
            batches, {group: designs.value[group] for group in stats_bc.value}
        )
        partial_sums = (
            entry
            for group, block in group_blocks
            for entry in _compute_partial_sums(group, block, stats_bc.value[group])
        )
        return _serialise_sums(_merge_partial_sums(partial_sums, stats_bc.value, sizes))

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialise_sums(
            _merge_partial_sums(_deserialise_sums(batches), stats_bc.value, sizes)
        )

    sums_df = _prune_blocks(blocks, wanted).mapInArrow(
        aggregate_partition, _SUMS_SCHEMA
    )
    num_tasks = blocks.rdd.getNumPartitions()
    while num_tasks > FAN_IN:
        num_tasks = math.ceil(num_tasks / FAN_IN)
        assigned_df = sums_df.withColumn(
            "task", F.floor(F.spark_partition_id() / FAN_IN).cast("int")
        )
        sums_df = assigned_df.repartitionById(num_tasks, "task").mapInArrow(
            merge_partition, _SUMS_SCHEMA
        )
    if overlapping:
        by_group_df = sums_df.withColumn("task", F.spark_partition_id()).repartition(
            min(len(wanted), FAN_IN), "group"
        )
        sums_df = by_group_df.sortWithinPartitions("group", "task").mapInArrow(
            merge_partition, _SUMS_SCHEMA
        )
    try:
        # Safe to collect: at most FAN_IN sums remain per statistic, and each scales with the model, not the data.
        collected_batches = sums_df.toArrow().to_batches()
    finally:
        stats_bc.destroy()
    return {
        stat_key: result
        for stat_key, _, result in _merge_partial_sums(
            _deserialise_sums(collected_batches), wanted, sizes
        )
    }


def _compute_partial_sums(
    group: int, block: Block, statistics: Sequence[Statistic]
) -> Iterator[_PartialSum]:
    indices_by_type = defaultdict(list)
    for index, statistic in enumerate(statistics):
        indices_by_type[type(statistic)].append(index)
    for stat_type, indices in indices_by_type.items():
        partial_sums = stat_type.measure_together(
            [statistics[index] for index in indices], block
        )
        for index, partial_sum in zip(indices, partial_sums, strict=True):
            yield (group, index), len(block.labels), np.asarray(partial_sum, np.float64)


def _merge_partial_sums(
    sums: Iterable[_PartialSum],
    wanted: Mapping[int, list[Statistic]],
    sizes: Sequence[int],
) -> Iterator[_PartialSum]:
    """Merge partial sums by statistic. Complete sums are finalised immediately and marked with a row count of 0."""
    pending = {}
    for stat_key, rows, value in sums:
        group, index = stat_key
        if stat_key in pending:
            prev_rows, prev_value = pending.pop(stat_key)
            rows, value = prev_rows + rows, prev_value + value
        if rows == sizes[group]:
            rows, value = 0, wanted[group][index].conclude(value, rows)
        if rows == 0:
            yield stat_key, rows, value
        else:
            pending[stat_key] = rows, value
    for stat_key, (rows, value) in pending.items():
        yield stat_key, rows, value


def _serialise_sums(sums: Iterable[_PartialSum]) -> Iterator[pa.RecordBatch]:
    groups, payloads = [], []
    for entry in sums:
        groups.append(entry[0][0])
        payloads.append(pickle.dumps(entry, pickle.HIGHEST_PROTOCOL))
    yield pa.record_batch(
        {"group": pa.array(groups, pa.int64()), "sums": pa.array(payloads, pa.binary())}
    )


def _deserialise_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[_PartialSum]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["sums"]
    )
