"""Exact Jaccard similarity self-join on word shingle sets, using prefix filtering and prefix trees.

1. Identical texts are deduplicated and keyed by their ``digest``.
2. Prefix filtering: two similar sets must share one of their rarest shingles. Texts that share one form a *block*,
   keyed by the minimum digest (the *hub*). Most texts are in no block and are pruned after shuffling only hashes.
3. Each block is split into *tiles* of bounded size. Each tile is joined in one task by `prefix_tree.find_similar_sets`.

Shingles and texts are compared by 58-bit and 64-bit hashes, respectively. There is no other approximation, and
the number of candidates is not capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.llm.frames import (
    with_text_metrics,
    deduplicate_by_key,
    prepare_workers,
    text_digest,
    iter_text_slices,
    rebatch_by_key,
)
from furlong.llm.prefix_tree import find_similar_sets
from furlong.llm.shingles import HASH_BITS, estimate_frequency_levels, shingle_sets
from furlong.llm.texts import (
    WORD_CHARACTER,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)
from furlong.operators.arrow import values
from furlong.operators.bounded import broadcast_model
from furlong.operators.components import (
    connected_components,
    local_connected_components,
)
from furlong.operators.skew import (
    broadcast_or_salted_join,
    salted_join,
    repartition_for_compute,
    temp_column_name,
)
from furlong.session import pin

# Approximate shingle count and approximate maximum text count for each side of a tile.
TILE_SHINGLES = 2**18
TILE_TEXTS = 512

# Shingles at or above this frequency level are assumed to be shared, so their rows can be salted across tasks.
CROWDED_LEVEL = 7

# Prefixes are extended by one shingle per this many, and the required prefix overlap grows accordingly.
_EXTENSION_SHARE = 25
_REMEMBERED_DIGESTS = 200_000


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the document's connected component.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``. Null texts and texts without words have an empty set and no links. Links depend only on the
    text, so ids need not be unique; ``component_id`` is null only if every id in the component is null. Empty
    input returns no rows.
    """
    component_col = temp_column_name()
    clustered_df = _with_components(docs, width, threshold, component_col)
    metrics_df = with_text_metrics(
        clustered_df,
        "text",
        lambda texts: shingle_sets(texts, width)[1:],
        "n_shingles long",
    )
    return metrics_df.withColumn(
        "component_id", F.coalesce(f"{component_col}.first_id", "doc_id")
    ).drop(component_col)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each component (see `jaccard_components`), breaking ties deterministically.

    Null texts and texts without words are always kept. The schema is unchanged.
    """
    component_col = temp_column_name()
    clustered_df = _with_components(docs, width, threshold, component_col)
    min_id_df = clustered_df.filter(
        F.col(component_col).isNotNull()
        & F.col("doc_id").eqNullSafe(F.col(f"{component_col}.first_id"))
    )
    return (
        clustered_df.filter(F.col(component_col).isNull())
        .union(deduplicate_by_key(min_id_df, component_col))
        .drop(component_col)
    )


def find_text_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the ``digest`` and ``component`` (its minimum digest) of each text linked to a different text."""
    return _SimilarityJoin(docs, width, threshold).components()


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id``, ``other_id`` and ``similarity``.

    Exact duplicates are represented by their minimum id. Unlike `jaccard_components`, the output is
    quadratic in the size of a near-duplicate cluster.
    """
    similarity_join = _SimilarityJoin(docs, width, threshold)
    pairs = similarity_join.pairs(
        _build_probe_tiles(similarity_join.members.withColumn("is_probe", F.lit(True)))
    )
    pairs = pairs.filter("src < dst").distinct()
    min_ids = pin(docs.groupBy(text_digest().alias("digest")).agg(F.min("doc_id")))
    id_pairs = broadcast_or_salted_join(
        broadcast_or_salted_join(pairs, min_ids.toDF("src", "one"), ["src"]),
        min_ids.toDF("dst", "other"),
        ["dst"],
    )
    sorted_ids = F.array_sort(F.array("one", "other"))
    return id_pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
    )


def count_links(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Add ``n_links``, the number of other rows linked to each document, including duplicate texts and rows.

    Links are aggregated within each tile, so pairs are never shuffled. Null texts and texts without words have
    no links. Ids are ignored, and empty input returns no rows.
    """
    docs_with_words = docs.filter(F.col("text").rlike(WORD_CHARACTER))
    copies = pin(
        docs_with_words.groupBy(text_digest().alias("digest")).agg(
            F.count("*").alias("copies")
        )
    )
    duplicate_links = copies.filter("copies > 1").selectExpr("digest", "copies - 1")
    counts = (
        _SimilarityJoin(docs, width, threshold)
        .link_counts(copies)
        .union(duplicate_links)
        .groupBy("digest")
        .sum("links")
    )
    digest_col = temp_column_name()
    links_col = temp_column_name()
    joined_df = broadcast_or_salted_join(
        docs.withColumn(digest_col, text_digest()),
        counts.toDF(digest_col, links_col),
        [digest_col],
        "left",
        row_bytes=32,
    )
    return joined_df.withColumn("n_links", F.coalesce(links_col, F.lit(0))).drop(
        digest_col, links_col
    )


class _SimilarityJoin:
    """Blocked self-join of a corpus. Holds the block ``members`` (hub, digest, size, chunk count) and their texts."""

    def __init__(self, docs: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be above 0 and at most 1"
            )
        prepare_workers(docs.sparkSession)
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._levels = broadcast_model(
            docs.sparkSession, estimate_frequency_levels(docs, width)
        )
        texts = docs.select(text_digest().alias("digest"), "text")
        members = pin(self._blocks(texts))
        blocks = (
            members.groupBy("hub")
            .agg(_chunk_count().alias("chunks"), F.count("*").alias("texts"))
            .filter("texts > 1")
        )
        self.members = broadcast_or_salted_join(
            members, blocks.drop("texts"), ["hub"], row_bytes=32
        )
        candidate_texts = broadcast_or_salted_join(
            texts,
            self.members.select("digest").distinct(),
            ["digest"],
            "semi",
            row_bytes=16,
        )
        self._texts = pin(candidate_texts.distinct())

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``digest`` that has at least one link.

        The first pass joins each chunk with itself and its hub, which connects a large near-duplicate cluster in
        linear time. The second pass probes all chunks of a block with only the members outside its largest component.
        """
        hub_edges = pin(self.pairs(_build_hub_tiles(self.members), spanning=True))
        initial_components = pin(
            connected_components(hub_edges).toDF("digest", "component")
        )
        multi_chunk_members = self.members.filter("chunks > 1")
        if multi_chunk_members.isEmpty():
            return initial_components
        assignments = broadcast_or_salted_join(
            multi_chunk_members, initial_components, ["digest"], "left", row_bytes=32
        )
        assignments = pin(
            assignments.withColumn("component", F.coalesce("component", "digest"))
        )
        largest = F.max_by("component", F.struct("count", "component")).alias("largest")
        largest_by_hub = (
            assignments.groupBy("hub", "component").count().groupBy("hub").agg(largest)
        )
        flagged_members = broadcast_or_salted_join(
            assignments, largest_by_hub, ["hub"]
        ).withColumn("is_probe", F.expr("component != largest"))
        probe_edges = self.pairs(_build_probe_tiles(flagged_members), spanning=True)
        return connected_components(
            initial_components.toDF("src", "dst").union(probe_edges)
        ).toDF("digest", "component")

    def pairs(self, tiles: DataFrame, spanning: bool = False) -> DataFrame:
        """Return each tile's edges (src, dst, similarity), or only a spanning forest (src, dst) if ``spanning``."""
        if spanning:
            return self._join_tiles(
                tiles.drop("hub"), _spanning_edges, "src long, dst long"
            )
        return self._join_tiles(
            tiles.drop("hub"), _all_edges, "src long, dst long, similarity double"
        )

    def link_counts(self, copies: DataFrame) -> DataFrame:
        """Return per-tile counts of each ``digest``'s ``links`` to other texts, weighted by those texts' ``copies``."""
        text_metadata = (
            self.members.groupBy("digest")
            .agg(F.collect_list("hub").alias("hubs"))
            .join(copies, "digest")
        )
        tiles = _build_probe_tiles(self.members.withColumn("is_probe", F.lit(True)))
        return self._join_tiles(
            tiles.join(text_metadata, "digest"),
            _deduplicated_edges,
            "digest long, links long",
        )

    def _join_tiles(
        self, tiles: DataFrame, build_output: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Attach texts, then call ``build_output`` on each batch of complete tiles and its `_find_tile_edges` result."""
        width = self._width
        threshold = self._threshold
        levels = self._levels

        def join_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in rebatch_by_key(batches, "tile"):
                yield build_output(
                    rows,
                    *_find_tile_edges(
                        rows,
                        *shingle_sets(rows["text"], width, levels.value),
                        threshold,
                    ),
                )

        tiles_with_text = repartition_for_compute(
            tiles.join(self._texts, "digest"), ["tile"]
        ).sortWithinPartitions("tile")
        return tiles_with_text.mapInArrow(join_tiles, schema)

    def _blocks(self, texts: DataFrame) -> DataFrame:
        """Return block memberships (hub, digest, size) such that any two similar texts share a hub.

        If two sets overlap in ``o`` shingles, the first ``e`` of those lie within the first ``size - o + e`` of
        each set. The extended prefixes of similar texts therefore share more than ``slack`` shingles, which rarely
        happens by chance. Each text can also drop up to half that many without losing a match, so the hubs with
        which it shares the fewest shingles are pruned.
        """
        entries = self._prefixes(texts)
        salt = F.when(
            F.shiftright("shingle", HASH_BITS) >= CROWDED_LEVEL, F.col("digest")
        )
        sorted_entries = repartition_for_compute(
            entries, ["shingle", salt]
        ).sortWithinPartitions("shingle", "size", "digest")
        threshold = self._threshold
        high_frequency_level = CROWDED_LEVEL
        shared_entries = sorted_entries.mapInArrow(
            lambda batches: (
                _filter_candidate_entries(batch, threshold, high_frequency_level)
                for batch in batches
            ),
            entries.schema,
        )
        min_overlap_sql = (
            f"(size * {threshold.numerator} - 1) div {threshold.denominator} + 1"
        )
        slack = F.expr(f"({min_overlap_sql}) div {_EXTENSION_SHARE}")
        candidates = shared_entries.groupBy("digest", "size").agg(
            F.collect_set("shingle").alias("shingle")
        )
        candidates = pin(candidates.filter(F.size("shingle") > slack)).withColumn(
            "shingle", F.explode("shingle")
        )
        digest_ranges = candidates.groupBy("shingle").agg(
            F.min("digest").alias("hub"), F.max("digest").alias("last")
        )
        hub_counts = (
            salted_join(candidates, digest_ranges.filter("hub != last"), ["shingle"])
            .groupBy("digest", "size", "hub")
            .count()
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy("digest").orderBy("count", "hub")
        )
        return (
            hub_counts.withColumn("is_needed", 2 * cumulative_count > slack)
            .filter("is_needed")
            .select("hub", "digest", "size")
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return one row per shingle in each text's extended prefix. Each task skips recently seen texts."""
        width = self._width
        threshold = self._threshold
        levels = self._levels

        def extract_prefixes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            seen_digests = np.zeros(0, np.int64)
            for rows, batch_texts in iter_text_slices(batches):
                digests, first_indices = np.unique(
                    values(rows, "digest"), return_index=True
                )
                is_new = ~np.isin(digests, seen_digests, assume_unique=True)
                digests, seen_digests = (
                    digests[is_new],
                    np.r_[seen_digests, digests[is_new]][-_REMEMBERED_DIGESTS:],
                )
                shingles, sizes = shingle_sets(
                    batch_texts.take(first_indices[is_new]), width, levels.value
                )
                base_lengths = (
                    sizes + (sizes * -threshold.numerator) // threshold.denominator + 1
                )
                prefix_lengths = np.minimum(
                    base_lengths + sizes // _EXTENSION_SHARE, sizes
                )
                text_indices = segment_ids(prefix_lengths)
                prefixes = shingles[
                    lengths_to_offsets(sizes)[text_indices]
                    + segment_positions(prefix_lengths)
                ]
                yield pa.record_batch(
                    {
                        "shingle": prefixes,
                        "digest": digests[text_indices],
                        "size": sizes[text_indices],
                    }
                )

        return texts.mapInArrow(
            extract_prefixes, "shingle long, digest long, size long"
        )


def _with_components(
    docs: DataFrame, width: int, threshold: float, name: str
) -> DataFrame:
    """Add a struct column ``name`` with ``component`` and ``first_id``. The struct is null for rows without links."""
    docs_with_words = docs.filter(F.col("text").rlike(WORD_CHARACTER))
    texts = docs_with_words.groupBy(text_digest().alias("digest")).agg(
        F.min("doc_id").alias("id"), F.count("*").alias("rows")
    )
    assignments = broadcast_or_salted_join(
        texts,
        _SimilarityJoin(docs, width, threshold).components(),
        ["digest"],
        "left",
        row_bytes=32,
    )
    assignments = assignments.filter("rows > 1 or component is not null")
    assignments = pin(
        assignments.withColumn("component", F.coalesce("component", "digest"))
    )
    with_first_ids = broadcast_or_salted_join(
        assignments,
        assignments.groupBy("component").agg(F.min("id").alias("first_id")),
        ["component"],
        row_bytes=32,
    )
    digest_col = temp_column_name()
    component_lookup = with_first_ids.select(
        F.col("digest").alias(digest_col), F.struct("component", "first_id").alias(name)
    )
    return broadcast_or_salted_join(
        docs.withColumn(digest_col, text_digest()),
        component_lookup,
        [digest_col],
        "left",
        row_bytes=64,
    ).drop(digest_col)


def _filter_candidate_entries(
    entries: pa.RecordBatch, threshold: Fraction, high_frequency_level: int
) -> pa.RecordBatch:
    """Deduplicate sorted entries and keep those adjacent to an entry with the same shingle and a compatible size.

    High-frequency shingles are always kept. So are the first and last entries, whose neighbours are in other batches.
    """
    shingle, size, digest = (
        values(entries, name) for name in ("shingle", "size", "digest")
    )
    distinct_indices = np.flatnonzero(
        np.r_[True, (shingle[1:] != shingle[:-1]) | (digest[1:] != digest[:-1])]
    )
    shingle = shingle[distinct_indices]
    size = size[distinct_indices]
    matches_next = (shingle[1:] == shingle[:-1]) & (
        size[:-1] * threshold.denominator >= size[1:] * threshold.numerator
    )
    is_high_frequency = shingle >> HASH_BITS >= high_frequency_level
    return entries.take(
        distinct_indices[
            np.r_[matches_next, True] | np.r_[True, matches_next] | is_high_frequency
        ]
    )


def _chunk_count() -> Column:
    return F.ceil(
        F.sum(
            F.greatest(
                F.least(F.col("size") / TILE_SHINGLES, F.lit(0.5)),
                F.lit(1 / TILE_TEXTS),
            )
        )
    )


def _assigned_chunk_id(chunk_count_col: str) -> Column:
    return F.pmod(F.xxhash64("digest", "hub"), chunk_count_col)


def _all_chunk_ids(chunk_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(chunk_count_col) - 1)


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk, replicating the block's hub into each."""
    chunk_ids = F.when(F.expr("digest = hub"), _all_chunk_ids("chunks")).otherwise(
        F.array(_assigned_chunk_id("chunks"))
    )
    assignments = members.select("hub", "digest", F.explode(chunk_ids).alias("chunk"))
    return assignments.selectExpr(
        "xxhash64(hub, chunk) as tile",
        "digest",
        "true as is_stored",
        "true as is_probe",
    )


def _build_probe_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each ``is_probe`` member with every member of its block."""
    probe_chunks = (
        members.filter("is_probe")
        .groupBy("hub")
        .agg(_chunk_count().alias("probe_chunks"))
    )
    members = broadcast_or_salted_join(members, probe_chunks, ["hub"])
    build_side = members.select(
        "hub",
        "digest",
        _assigned_chunk_id("chunks"),
        F.explode(_all_chunk_ids("probe_chunks")),
        F.lit(False),
    )
    probe_side = members.filter("is_probe").select(
        "hub",
        "digest",
        F.explode(_all_chunk_ids("chunks")),
        _assigned_chunk_id("probe_chunks"),
        "is_probe",
    )
    assignments = build_side.union(probe_side).toDF(
        "hub", "digest", "chunk", "other", "is_probe"
    )
    return assignments.selectExpr(
        "xxhash64(hub, chunk, other) as tile",
        "hub",
        "digest",
        "not is_probe as is_stored",
        "is_probe",
    )


def _find_tile_edges(
    rows: pa.RecordBatch, shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple:
    """Return the source row indices, destination row indices and similarities of all edges in a batch of complete tiles."""
    tile, is_stored, is_probe = (
        values(rows, name) for name in ("tile", "is_stored", "is_probe")
    )
    offsets = lengths_to_offsets(sizes)
    edges = [np.zeros((3, 0), np.int32)]
    for start, end in pairwise(
        [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1), len(tile)]
    ):
        stored_indices = np.flatnonzero(is_stored[start:end])
        probe_indices = np.flatnonzero(is_probe[start:end])
        if len(stored_indices) and len(probe_indices):
            tile_sets = shingles[offsets[start] : offsets[end]], sizes[start:end]
            for set_index, matches, overlaps in find_similar_sets(
                *tile_sets, stored_indices, probe_indices, threshold
            ):
                edges.append(
                    np.array(
                        [
                            np.full(len(matches), start + set_index),
                            start + matches,
                            overlaps,
                        ],
                        np.int32,
                    )
                )
    src, dst, overlap = np.concatenate(edges, axis=1)
    return src, dst, overlap / (sizes[src] + sizes[dst] - overlap)


def _all_edges(
    rows: pa.RecordBatch, one: np.ndarray, other: np.ndarray, similarity: np.ndarray
) -> pa.RecordBatch:
    digests = values(rows, "digest")
    return pa.record_batch(
        {"src": digests[one], "dst": digests[other], "similarity": similarity}
    )


def _spanning_edges(
    rows: pa.RecordBatch, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> pa.RecordBatch:
    digests = values(rows, "digest")
    roots = digests[local_connected_components(len(rows), one, other)]
    return pa.record_batch({"src": digests, "dst": roots}).filter(digests != roots)


def _deduplicated_edges(
    rows: pa.RecordBatch, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> pa.RecordBatch:
    """Return weighted link counts. A pair appears under every hub it shares, so count it only under the minimum one."""
    digests = values(rows, "digest")
    memberships = zip(rows["hub"].to_pylist(), rows["hubs"].to_pylist(), strict=True)
    smaller_hubs = [
        {hub for hub in hubs if hub < current_hub} for current_hub, hubs in memberships
    ]
    pairs = zip(one.tolist(), other.tolist(), strict=True)
    is_min_shared_hub = np.fromiter(
        (smaller_hubs[left].isdisjoint(smaller_hubs[right]) for left, right in pairs),
        bool,
        len(one),
    )
    weights = values(rows, "copies")[other] * (
        is_min_shared_hub & (digests[one] != digests[other])
    )
    link_counts = np.bincount(one, weights, len(rows)).astype(np.int64)
    return pa.record_batch({"digest": digests, "links": link_counts}).filter(
        link_counts > 0
    )
