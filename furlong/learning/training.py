"""Per-group training: pack runners into cached blocks, learn scalings and designs, and fit estimators."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furlong.learning.design import (
    CONSTANT_FACTOR,
    MIN_VARIANCE,
    TERM_SUMS_SCHEMA,
    TRACK_FACTOR,
    Design,
    Scaling,
    compute_term_sums,
)
from furlong.learning.examples import Examples
from furlong.learning.histograms import BinEdges, to_bins
from furlong.learning.interfaces import Estimator, GroupInfo, GroupKey, Model
from furlong.learning.passes import (
    BLOCK_SCHEMA,
    Block,
    FitGenerator,
    Statistic,
    pack,
    run_fits,
    compute_num_tasks,
    unpack_blocks,
)
from furlong.operators.arrow import iter_sorted_groups, values
from furlong.operators.bounded import broadcast_model, collect_bounded, create_local_df
from furlong.operators.skew import broadcast_or_salted_join
from furlong.plans.scaling import standard_scaling
from furlong.schemas import FEATURES, NUMERIC_FEATURES
from furlong.session import run_concurrently, ship_package

BLOCK_ROWS = 4_096

# The driver holds the state of every fit, so the number of groups per session is capped.
MAX_GROUPS = 512
MAX_STRATA = 1_024
MAX_TERMS_PER_GROUP = 4_096

# Histograms can be computed separately for several boxes (subsets) of rows. That enlarges the aggregates, so fits share a budget.
MAX_BOXES_PER_FIT = 16
MAX_BOXES = 192

ScalingMethod = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def exceeds_min_variance(variance: Column) -> Column:
    """Check the variance threshold, with an epsilon so that rounding cannot let a variance equal to it pass."""
    return variance > MIN_VARIANCE + 1e-13


def with_group_numbers(
    rows: DataFrame, keys: Sequence[str], groups: Iterable[GroupKey]
) -> DataFrame:
    """Add ``group``, the index of each row's key in the small list ``groups``, and drop unmatched rows."""
    schema = (
        StructType([rows.schema[name] for name in keys])
        .toNullable()
        .add("group", "long")
    )
    lookup_df = create_local_df(
        rows.sparkSession,
        [(*key, group_id) for group_id, key in enumerate(groups)],
        schema,
    )
    return rows.join(F.broadcast(lookup_df), list(keys))


class TrainingSession:
    """Context manager that groups labelled features by the key columns and caches them as blocks until exit.

    Each group's rows are hash-partitioned into blocks by ``line_id``, and the blocks are distributed evenly
    across tasks. A skewed group is therefore split over many tasks, and the models do not depend on the
    input's physical layout. The input is scanned several times, so it should come from `materialise_features`.

    Groups may overlap. In that case each row has a ``stratum``, and ``strata`` maps each stratum to its group keys.
    A row is cached only once, regardless of how many groups it belongs to.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        scaling: ScalingMethod = standard_scaling,
        strata: DataFrame | None = None,
    ):
        self.spark = rows.sparkSession
        self.keys = list(keys)
        self._overlapping = strata is not None
        ship_package(self.spark)
        keyed_df = (
            broadcast_or_salted_join(rows.drop(*keys), strata, ["stratum"])
            if self._overlapping
            else rows
        )
        self.rows = keyed_df.select(
            *keys, "line_id", *[name for name in FEATURES if name not in keys], "label"
        )
        self.groups = self._describe_groups(scaling)
        self._blocks = self._pack_blocks(*self._stratified(rows, strata)).persist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def term_variances(self) -> DataFrame:
        """Return the population ``variance`` of each term per ``group``, omitting terms that are all zero."""
        scalings = [group.scaling for group in self.groups]

        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group_id, block in unpack_blocks(
                batches, dict.fromkeys(range(len(scalings)))
            ):
                term_sums = compute_term_sums(block.examples, scalings[group_id])
                yield term_sums.append_column(
                    "group", pa.array(np.full(len(term_sums), group_id))
                )

        row_count = F.lit(np.array([group.rows for group in self.groups] or [0]))[
            F.col("group")
        ]
        variance = F.sum("squares") / row_count - (F.sum("total") / row_count) ** 2
        partial_sums_df = self._blocks.mapInArrow(
            compute_partial_sums, f"{TERM_SUMS_SCHEMA}, group long"
        )
        return partial_sums_df.groupBy("group", "first", "second", "track").agg(
            variance.alias("variance")
        )

    def learn_designs(self) -> dict[GroupKey, Design]:
        """Build any missing group designs from the terms above the variance threshold, and return all designs."""
        if any(group.design is None for group in self.groups):
            selected_df = self.term_variances().filter(
                exceeds_min_variance(F.col("variance"))
            )
            terms_by_group = [[] for _ in self.groups]
            for term in collect_bounded(
                selected_df, len(self.groups) * MAX_TERMS_PER_GROUP, "varying terms"
            ):
                terms_by_group[term.group].append((term.first, term.second, term.track))
            for group, terms in zip(self.groups, terms_by_group, strict=True):
                group.design = group.design or _build_design(group.scaling, terms)
        return {group.key: group.design for group in self.groups}

    def fit(
        self, estimators: Mapping[GroupKey, Mapping[Hashable, Estimator]]
    ) -> dict[GroupKey, dict[Hashable, Model]]:
        """Fit all estimators in shared passes over the data, and return the models by group key and name."""
        flat_estimators = {
            (group_id, name): estimator
            for group_id, group in enumerate(self.groups)
            for name, estimator in estimators.get(group.key, {}).items()
        }
        designs = broadcast_model(
            self.spark, dict(enumerate(self.learn_designs().values()))
        )
        sizes = [group.rows for group in self.groups]
        blocks_df = self._blocks
        binned_group_ids = {
            group_id
            for (group_id, _), estimator in flat_estimators.items()
            if estimator.needs_bins
        }
        if binned_group_ids:
            edge_requests = {
                (group_id, None): _request_statistic(BinEdges())
                for group_id in binned_group_ids
            }
            edges = run_fits(
                blocks_df, designs, sizes, edge_requests, self._overlapping
            )
            boxes_per_fit = MAX_BOXES // sum(
                estimator.needs_bins for estimator in flat_estimators.values()
            )
            for (group_id, _), group_edges in edges.items():
                self.groups[group_id].bin_edges = group_edges
                self.groups[group_id].max_boxes = min(
                    max(boxes_per_fit, 1), MAX_BOXES_PER_FIT
                )
            blocks_df = self._with_bins(designs).persist()
        try:
            fits = {
                key: estimator.fit(self.groups[key[0]])
                for key, estimator in flat_estimators.items()
            }
            flat_models = run_fits(
                self._blocks, designs, sizes, fits, self._overlapping, binned=blocks_df
            )
        finally:
            if binned_group_ids:
                blocks_df.unpersist()
        models = {}
        for group_id, name in flat_estimators:
            models.setdefault(self.groups[group_id].key, {})[name] = flat_models[
                group_id, name
            ]
        return models

    def _describe_groups(self, scaling: ScalingMethod) -> list[GroupInfo]:
        num_keys = len(self.keys)

        def collect_by_group(df: DataFrame) -> dict[GroupKey, tuple]:
            return {
                row[:num_keys]: row[num_keys:]
                for row in collect_bounded(df, MAX_GROUPS, "groups to fit")
            }

        counts, scalings = run_concurrently(
            self.spark,
            lambda: collect_by_group(
                self.rows.groupBy(self.keys).agg(F.count("*"), F.sum("label"))
            ),
            lambda: collect_by_group(scaling(self.rows, self.keys, NUMERIC_FEATURES)),
        )
        return [
            GroupInfo(key, *counts[key], Scaling.settled(*np.array(scalings[key])))
            for key in sorted(counts)
        ]

    def _stratified(
        self, rows: DataFrame, strata: DataFrame | None
    ) -> tuple[DataFrame, list[int], list[list[int]]]:
        """Return the rows with their stratum index in ``group``, plus each stratum's row count and group ids."""
        group_ids = {group.key: group_id for group_id, group in enumerate(self.groups)}
        if strata is None:
            sizes = [group.rows for group in self.groups]
            return (
                with_group_numbers(self.rows, self.keys, group_ids),
                sizes,
                [[group_id] for group_id in group_ids.values()],
            )
        sizes, groups_by_stratum = (
            dict(
                collect_bounded(rows.groupBy("stratum").count(), MAX_STRATA, "strata")
            ),
            {},
        )
        memberships = collect_bounded(
            strata.select("stratum", *self.keys),
            MAX_STRATA * MAX_GROUPS,
            "groups of strata",
        )
        for stratum, *key in sorted(row for row in memberships if row.stratum in sizes):
            groups_by_stratum.setdefault(stratum, []).append(group_ids[tuple(key)])
        numbered_df = with_group_numbers(
            rows, ["stratum"], [(stratum,) for stratum in groups_by_stratum]
        )
        return (
            numbered_df,
            [sizes[stratum] for stratum in groups_by_stratum],
            list(groups_by_stratum.values()),
        )

    def _pack_blocks(
        self, numbered_df: DataFrame, sizes: list[int], groups: list[list[int]]
    ) -> DataFrame:
        block_counts = [math.ceil(size / BLOCK_ROWS) for size in sizes]
        target_tasks = compute_num_tasks(
            sum(sizes), self.spark.sparkContext.defaultParallelism
        )
        num_tasks = max(min(target_tasks, sum(block_counts)), 1)
        layout_df = create_local_df(
            self.spark,
            zip(range(len(sizes)), sizes, block_counts, accumulate(sizes), strict=True),
            "group long, size long, blocks long, end long",
        )
        # Assign a group's blocks to consecutive tasks so that most aggregations complete within a single task.
        midpoint_expr = "end - size + (block + 0.5d) * size / blocks"
        assigned_df = (
            numbered_df.join(F.broadcast(layout_df), "group")
            .withColumn("block", F.expr("pmod(xxhash64(line_id), blocks)"))
            .selectExpr(
                "group",
                "block",
                "line_id",
                *FEATURES,
                "label",
                f"int(({midpoint_expr}) / {sum(sizes)}d * {num_tasks}) task",
            )
        )
        sorted_df = assigned_df.repartitionById(num_tasks, "task").sortWithinPartitions(
            "group", "block", "line_id"
        )
        return sorted_df.mapInArrow(
            partial(_to_blocks, groups, block_counts), BLOCK_SCHEMA
        )

    def _with_bins(self, designs: Broadcast) -> DataFrame:
        edges = broadcast_model(self.spark, [group.bin_edges for group in self.groups])

        def add_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group_id, block in unpack_blocks(batches, designs.value):
                if edges.value[group_id] is not None:
                    block.bins = to_bins(block.terms, edges.value[group_id])
                yield pack([group_id], block)

        return self._blocks.mapInArrow(add_bins, BLOCK_SCHEMA)


def _to_blocks(
    groups: list[list[int]], block_counts: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (stratum, block_id), rows in iter_sorted_groups(batches, "group", "block"):
        labels = values(rows, "label").astype(np.uint8)
        position = (block_id + 0.5) / block_counts[stratum]
        block = Block(
            values(rows, "line_id"),
            labels,
            Examples.from_arrow(rows),
            position=position,
        )
        yield pack(groups[stratum], block)


def _request_statistic(statistic: Statistic) -> FitGenerator:
    return (yield statistic)


def _build_design(scaling: Scaling, terms: list[tuple[int, int, str | None]]) -> Design:
    """Build a design from the selected terms: linear terms first, then products; tracks by code point, nulls last."""

    def sort_key(term: tuple[int, int, str | None]) -> tuple:
        *pair, track = term
        factor_keys = [
            (
                (factor, track is None, track or "")
                if factor == TRACK_FACTOR
                else (factor,)
            )
            for factor in pair
        ]
        return pair[1] != CONSTANT_FACTOR, *factor_keys

    terms = sorted(terms, key=sort_key)
    first, second = (np.array([term[i] for term in terms], int) for i in (0, 1))
    return Design(scaling, first, second, [term[2] for term in terms])
