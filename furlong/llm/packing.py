"""Sequence packing using the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so bins are planned from the length histogram, whose size
depends on the capacity rather than the corpus size. The pieces of each length are then numbered on the
cluster, and each piece's row number determines its slot in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.bounded import collect_bounded, create_local_df
from furlong.operators.ranking import with_row_numbers
from furlong.operators.skew import broadcast_or_salted_join, temp_column_name
from furlong.session import checkpoint_to_parquet

# The piece lengths in one bin, in descending order, and the number of bins with that pattern.
BinPattern = tuple[list[int], int]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces into few sequences, adding each piece's ``sequence_id`` and ``offset`` in that sequence.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Sequences are numbered from 0 and filled without gaps. Every row gets its own slot, including
    duplicate rows and rows with null ids. Pieces of equal length are assigned in a deterministic pseudo-random
    order. Empty input returns no rows.
    """
    row_id_col = temp_column_name()
    spark = pieces.sparkSession
    checkpointed = checkpoint_to_parquet(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    length_counts = dict(
        collect_bounded(
            checkpointed.groupBy("length").count(), capacity, "piece lengths"
        )
    )
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    placements = create_local_df(
        spark,
        _iter_piece_placements(plan_bins(length_counts, capacity)),
        "length long, first_piece long, pieces long, per_bin long, first_sequence long, first_offset long",
    )
    lengths = checkpointed.select(
        row_id_col, "length", F.xxhash64("doc_id", "piece").alias("turn")
    )
    assignments = (
        broadcast_or_salted_join(
            with_row_numbers(lengths, ["length"], ["turn", row_id_col]),
            placements,
            ["length"],
        )
        .withColumn("seat", F.expr("row_no - 1 - first_piece"))
        .filter("seat >= 0 and seat < pieces")
        .selectExpr(
            row_id_col,
            "first_sequence + seat % (pieces div per_bin) as sequence_id",
            "first_offset + seat div (pieces div per_bin) * length as offset",
        )
    )
    return broadcast_or_salted_join(
        checkpointed, assignments, [row_id_col], row_bytes=48
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed.groupBy("sequence_id").agg(parts).withColumn("ids", concatenated_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "parts.doc_id as doc_ids", "parts.length as lengths", "ids"
    )


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Compute a bin-packing plan from the number of pieces of each length.

    Always choosing the best-fitting combination can exhaust the short pieces needed to fill bins with long
    ones, while starting each bin with the longest remaining piece can miss a better fit. Both strategies are
    run and the plan with fewer bins is returned.
    """
    plans = [
        list(_fill_bins(length_counts, capacity, longest_first))
        for longest_first in (False, True)
    ]
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))


def find_best_fit_combination(
    length_counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the available lengths with the largest sum not exceeding ``capacity``, preferring long pieces.

    Solves bounded subset sum with a bitset: bit s of ``reachable`` is set if some combination sums to s. Copies
    of each length are added in batches of 1, 2, 4, ... (binary splitting), which can represent any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(length_counts, reverse=True):
        remaining = min(length_counts[length], capacity // length)
        batch_size = 1
        while remaining and not reachable >> capacity:
            batch_size = min(batch_size, remaining)
            steps.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
    total, selected = reachable.bit_length() - 1, []
    for length, batch_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected += [length] * batch_size
            total -= length * batch_size
    return selected[::-1]


def _fill_bins(
    length_counts: Mapping[int, int], capacity: int, longest_first: bool
) -> Iterator[BinPattern]:
    """Yield bin patterns greedily.

    A combination remains the best fit until its pieces run out, so all of its bins are allocated at once.
    """
    remaining = Counter(length_counts)
    while remaining:
        initial_lengths = [max(remaining)] if longest_first else []
        remaining.subtract(initial_lengths)
        lengths = initial_lengths + find_best_fit_combination(
            remaining, capacity - sum(initial_lengths)
        )
        remaining.update(initial_lengths)
        pattern_counts = Counter(lengths)
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern_counts.items()
        )
        for length, per_bin in pattern_counts.items():
            remaining[length] -= per_bin * n_bins
            if not remaining[length]:
                del remaining[length]
        yield lengths, n_bins


def _iter_piece_placements(plan: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """For each pattern and length, yield the range of pieces assigned to it and their first sequence and offset."""
    assigned_counts, first_sequence = Counter(), 0
    for lengths, n_bins in plan:
        offset = 0
        for length, per_bin in Counter(lengths).items():
            yield length, assigned_counts[
                length
            ], per_bin * n_bins, per_bin, first_sequence, offset
            assigned_counts[length] += per_bin * n_bins
            offset += per_bin * length
        first_sequence += n_bins
