"""Word shingle sets sorted by a global frequency order, rarest first."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from furlong.llm.frames import iter_text_slices
from furlong.llm.texts import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    count_per_segment,
    segment_positions,
    word_hashes,
)
from furlong.operators.arrow import values

# A shingle is a 63-bit integer: its frequency level, then this many hash bits. Numeric order is the global order.
HASH_BITS = 58

# Frequencies are tracked in a fixed number of hash slots, regardless of corpus size.
NUM_SLOTS = 2**22
_MAX_LEVEL = 31


def shingle_sets(
    texts: pa.Array, shingle_size: int, frequency_levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, and the size of each text's set.

    ASCII letters are lower-cased. A text shorter than ``shingle_size`` words has one shingle, or none if it has no words.
    """
    hashes, word_counts = word_hashes(pc.ascii_lower(texts))
    window_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_size + 1, 1)
    )
    padded = np.insert(
        hashes, np.repeat(lengths_to_offsets(word_counts)[1:], shingle_size), 0
    )
    rolling_hashes = np.zeros(max(len(padded) - shingle_size, 0), np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes + padded[shift : shift + len(rolling_hashes)]
        ) * GOLDEN_RATIO_64
    starts = np.repeat(
        lengths_to_offsets(word_counts + shingle_size)[:-1], window_counts
    ) + segment_positions(window_counts)
    shingles = (rolling_hashes[starts] >> np.uint64(64 - HASH_BITS)).view(np.int64)
    if frequency_levels is not None:
        shingles |= frequency_levels[shingles % NUM_SLOTS].astype(np.int64) << HASH_BITS
    offsets = lengths_to_offsets(window_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_duplicate = shingles == np.roll(shingles, 1)
    is_duplicate[offsets[:-1][window_counts > 0]] = False
    return shingles[~is_duplicate], window_counts - count_per_segment(
        is_duplicate, offsets
    )


def estimate_frequency_levels(docs: DataFrame, shingle_size: int) -> np.ndarray:
    """Estimate the log document frequency of the shingles in each hash slot, across the corpus.

    A shingle is counted only when texts in the same slice share it, which finds frequent shingles without
    shuffling rare ones. A similarity join is exact under any fixed order; this order makes it fast.
    """

    def count_shared_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_SLOTS, np.int32)
        for _, texts in iter_text_slices(batches):
            shingles = np.sort(shingle_sets(texts.unique(), shingle_size)[0])
            np.add.at(
                counts,
                shingles[1:][shingles[1:] == shingles[:-1]] % NUM_SLOTS,
                np.int32(1),
            )
        slots = np.flatnonzero(counts > 0)
        yield pa.record_batch({"slot": slots.astype(np.int32), "texts": counts[slots]})

    partial_counts = docs.select("text").mapInArrow(
        count_shared_shingles, "slot int, texts int"
    )
    totals = partial_counts.groupBy("slot").sum("texts").toArrow()
    counts = np.zeros(NUM_SLOTS, np.float32)
    counts[values(totals, "slot")] = values(totals, "sum(texts)")
    denoised_counts = np.maximum(counts - 2 * np.median(counts), 0)
    return np.minimum(np.log2(denoised_counts + 1), _MAX_LEVEL).astype(np.uint8)
