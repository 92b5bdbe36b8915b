"""Line deduplication with a fixed-depth template tree, as in log parsing (He et al., 2017).

Tokens containing a digit are always variables. Each line is routed to a leaf by its token count and leading
tokens, then compared position by position with the other lines in that leaf. Its tokens with the highest
support, at least the fraction ``similarity`` of them, are kept as constants and the rest become ``<*>``.
Unlike merging lines incrementally, counting support is order-independent, so it can be distributed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.frames import (
    doc_id_sort_key,
    prepare_workers,
    text_digest,
    iter_text_slices,
    rebatch_by_key,
)
from furlong.llm.jaccard import find_text_components
from furlong.llm.texts import (
    WORD_CHARACTER,
    EncodedWords,
    lengths_to_offsets,
    extend_hash,
    in_ascii_range,
    split_lines,
    segment_ids,
    segment_positions,
    span_hashes,
    to_utf8_buffer,
    word_hashes,
    word_spans,
)
from furlong.operators.arrow import to_list_array, values
from furlong.operators.skew import (
    broadcast_or_salted_join,
    repartition_for_compute,
    temp_column_name,
)
from furlong.session import pin, count_rows, checkpoint_to_parquet

VARIABLE = "<*>"

# A template with this many constant words is unlikely to repeat by chance, so it has a lower document threshold.
LONG_WORDS = 20
LONG_MIN_DOCUMENTS = 2

# A leaf over either limit is too large for one task; its templates are computed by aggregation, with the same result.
LEAF_LINES = 2_500
LEAF_BYTES = 4 * 2**20

_PLACE = ["doc", "digest", "line_no"]
_LINE_COLUMNS = {
    "doc": "long",
    "digest": "long",
    "line_no": "int",
    "text": "string",
    "bytes": "int",
    "leaf": "long",
}
_ROUNDING = 1e-9


def find_boilerplate_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 2,
    similarity: float = 0.7,
    spare_copies: bool = False,
) -> DataFrame:
    """Return the lines whose template occurs in at least ``min_documents`` documents.

    Templates with at least `LONG_WORDS` constant words need only two documents.

    ``depth`` is the number of leading tokens in the tree. Each row has ``doc`` (the id, with null mapped to the
    largest value), ``digest`` (the text hash), a 0-based ``line_no``, the ``template``, its ``n_documents``, and
    ``is_first``, which is true in the document with the smallest id. Rows with the same id and text count as
    one document. Blank lines and templates made only of variables are never boilerplate.

    With ``spare_copies``, a cluster of exact and near duplicates counts once towards the threshold, and ``is_first``
    is true for the first document's whole cluster. A line is then kept or dropped across the cluster, which avoids
    leaving fragments that later near-duplicate detection would miss. Clusters are the connected components of the
    exact Jaccard join on five-word shingles at a similarity of 0.8.
    """
    prepare_workers(docs.sparkSession)
    lines = _lines_with_leaves(docs, depth, *_PLACE, "text", "leaf")
    by_leaf = _lines_with_leaves(docs, depth, "leaf", "bytes").groupBy("leaf")
    leaf_sizes = by_leaf.agg(F.count("*").alias("lines"), F.sum("bytes").alias("bytes"))
    large_leaves = pin(
        leaf_sizes.filter(
            (F.col("lines") > LEAF_LINES) | (F.col("bytes") > LEAF_BYTES)
        ).select("leaf")
    )
    min_threshold = min(min_documents, LONG_MIN_DOCUMENTS)
    templated = _assign_small_leaf_templates(
        broadcast_or_salted_join(lines, large_leaves, ["leaf"], "anti", row_bytes=16),
        similarity,
        min_threshold,
    )
    if count_rows(large_leaves):
        large_leaf_lines = broadcast_or_salted_join(
            lines, large_leaves, ["leaf"], "semi", row_bytes=16
        )
        templated = templated.union(
            _assign_templates_by_aggregation(large_leaf_lines, similarity)
        )
    has_constant = F.trim(F.replace("template", F.lit(VARIABLE))) != ""
    is_long = F.size(F.array_remove(F.split("template", " "), VARIABLE)) >= LONG_WORDS
    template_columns = {
        "template_id": F.xxhash64("template"),
        "needed": F.when(is_long, min_threshold).otherwise(min_documents),
    }
    templated = checkpoint_to_parquet(
        templated.filter(has_constant).withColumns(template_columns)
    )
    keyed_lines = templated.withColumn("holder", F.struct("doc", "digest"))
    keyed_lines = (
        _with_duplicate_clusters(keyed_lines, docs)
        if spare_copies
        else keyed_lines.withColumn("family", F.col("holder"))
    )
    template_docs = keyed_lines.select(
        "template_id", "needed", "holder", "family"
    ).distinct()
    template_stats = template_docs.groupBy("template_id", "needed").agg(
        F.count("*").alias("n_documents"),
        (F.count_distinct("family") if spare_copies else F.count("*")).alias(
            "n_families"
        ),
        F.min_by("family", "holder").alias("first"),
    )
    template_stats = template_stats.filter("n_families >= needed").select(
        "template_id", "n_documents", "first"
    )
    boilerplate = broadcast_or_salted_join(
        keyed_lines, template_stats, ["template_id"], row_bytes=80
    )
    return boilerplate.select(
        *_PLACE, "template", "n_documents", F.expr("family = first as is_first")
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    min_documents: int = 5,
    depth: int = 2,
    similarity: float = 0.7,
    spare_copies: bool = False,
    keep_first: bool = True,
    counter: str = "n_dropped",
) -> DataFrame:
    """Remove the lines found by `find_boilerplate_lines` from ``text``, and add their count as column ``counter``.

    With ``keep_first``, a template's lines are kept in the document with the smallest id (nulls last, ties broken
    by text hash), so no template is removed from the corpus entirely. Other lines keep their content and order.
    No rows are dropped, even if their text becomes empty. Null text stays null, duplicate rows get identical
    results, and empty input gives empty output.
    """
    doc_col, digest_col, dropped_col, lines_col = (temp_column_name() for _ in range(4))
    boilerplate = find_boilerplate_lines(
        docs, min_documents, depth, similarity, spare_copies
    )
    boilerplate = boilerplate.filter("not is_first") if keep_first else boilerplate
    lines_to_drop = (
        boilerplate.groupBy("doc", "digest")
        .agg(F.collect_set("line_no"))
        .toDF(doc_col, digest_col, dropped_col)
    )
    keyed_docs = docs.withColumns(
        {doc_col: doc_id_sort_key(), digest_col: text_digest()}
    )
    joined = broadcast_or_salted_join(
        keyed_docs,
        lines_to_drop,
        [doc_col, digest_col],
        "left",
        row_bytes=F.size(dropped_col) * 4 + 64,
    )
    joined = joined.withColumn(
        lines_col, F.when(F.col(dropped_col).isNotNull(), F.split("text", "\n"))
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(F.col(lines_col).isNotNull(), cleaned_text).otherwise(
            F.col("text")
        ),
        counter: F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(
        doc_col, digest_col, dropped_col, lines_col
    )


def _with_duplicate_clusters(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``family``, the cluster id that a line's document shares with its exact and transitive near duplicates."""
    joined = broadcast_or_salted_join(
        lines, find_text_components(docs), ["digest"], "left", row_bytes=32
    )
    return joined.withColumn("family", F.coalesce("component", "digest")).drop(
        "component"
    )


def _lines_with_leaves(docs: DataFrame, depth: int, *columns: str) -> DataFrame:
    """Return one row per non-blank line, with the requested ``columns`` from `_LINE_COLUMNS`."""

    def explode_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            lines, line_counts = split_lines(texts)
            leaf_ids = _hash_leaf_paths(lines, depth)
            doc_idx = segment_ids(line_counts)
            key_columns = [
                rows["doc"].take(doc_idx),
                rows["digest"].take(doc_idx),
                segment_positions(line_counts).astype(np.int32),
            ]
            line_batch = pa.record_batch(
                [*key_columns, lines, pc.binary_length(lines), leaf_ids],
                list(_LINE_COLUMNS),
            )
            yield line_batch.select(columns).filter(leaf_ids != 0)

    keyed_docs = docs.select(
        doc_id_sort_key().alias("doc"), text_digest().alias("digest"), "text"
    )
    return keyed_docs.mapInArrow(
        explode_lines, ", ".join(f"{name} {_LINE_COLUMNS[name]}" for name in columns)
    )


def _hash_leaf_paths(lines: pa.Array, depth: int) -> np.ndarray:
    """Hash each line's tree path: its token count, then its leading tokens. Blank lines hash to 0."""
    data, offsets = to_utf8_buffer(lines)
    starts, lengths, counts = word_spans(data, offsets)
    digit_positions, (variable_hash, _) = np.flatnonzero(
        in_ascii_range(data, "0", "9")
    ), word_hashes(pa.array([VARIABLE]))
    path_hashes = counts.astype(np.uint64)
    for level in range(depth):
        has_token = counts > level
        word_idx = lengths_to_offsets(counts)[:-1][has_token] + level
        has_digit = np.searchsorted(
            digit_positions, starts[word_idx]
        ) < np.searchsorted(digit_positions, starts[word_idx] + lengths[word_idx])
        token_hashes = np.where(
            has_digit,
            variable_hash,
            span_hashes(data, starts[word_idx], lengths[word_idx]),
        )
        path_hashes[has_token] = extend_hash(path_hashes[has_token], token_hashes)
    return path_hashes.view(np.int64)


def _assign_small_leaf_templates(
    lines: DataFrame, similarity: float, min_lines: int
) -> DataFrame:
    """Assign templates to the lines of small leaves, dropping templates with fewer than ``min_lines`` lines."""

    def filter_frequent(rows: pa.RecordBatch, column: str) -> pa.RecordBatch:
        codes = rows[column].dictionary_encode().indices.to_numpy()
        return rows.filter(np.bincount(codes)[codes] >= min_lines)

    def assign_templates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "leaf"):
            if len(rows := filter_frequent(batch, "leaf")):
                templates = _extract_templates(
                    rows["text"], values(rows, "leaf"), similarity
                )
                yield filter_frequent(
                    rows.select(_PLACE).append_column("template", templates), "template"
                )

    by_leaf = repartition_for_compute(lines, ["leaf"]).sortWithinPartitions("leaf")
    return by_leaf.mapInArrow(
        assign_templates, "doc long, digest long, line_no int, template string"
    )


def _extract_templates(
    lines: pa.Array, leaf_ids: np.ndarray, similarity: float
) -> pa.Array:
    """Compute each line's template from token support. The input must hold complete leaves, sorted by leaf."""
    words = EncodedWords.of(lines)
    vocabulary = pa.concat_arrays(
        [words.vocabulary.cast(pa.string()), pa.array([VARIABLE])]
    )
    is_variable = pc.or_(
        pc.match_substring_regex(vocabulary, "[0-9]"), pc.equal(vocabulary, VARIABLE)
    )
    variable_code = len(vocabulary) - 1
    tokens = np.where(
        is_variable.to_numpy(zero_copy_only=False)[words.codes],
        variable_code,
        words.codes,
    )
    line_idx = segment_ids(words.counts)
    offsets = lengths_to_offsets(words.counts)
    position_keys = offsets[np.searchsorted(leaf_ids, leaf_ids)][
        line_idx
    ] + segment_positions(words.counts)
    _, inverse, token_counts = np.unique(
        position_keys * len(vocabulary) + tokens,
        return_inverse=True,
        return_counts=True,
    )
    support = token_counts[inverse]
    min_constants = np.ceil(words.counts * similarity - _ROUNDING).astype(int)
    min_support = np.sort(line_idx << 32 | support)[offsets[1:] - min_constants] % 2**32
    tokens = np.where(support >= min_support[line_idx], tokens, variable_code)
    return pc.binary_join(to_list_array(vocabulary.take(tokens), words.counts), " ")


def _assign_templates_by_aggregation(lines: DataFrame, similarity: float) -> DataFrame:
    """Assign templates to lines in leaves of any size. Identical lines are pre-aggregated before any shuffle."""
    lines = checkpoint_to_parquet(lines.withColumn("wording", text_digest()))
    line_counts = lines.groupBy("leaf", "wording", "text").count()
    words = F.posexplode(
        F.regexp_extract_all("text", F.lit(f"{WORD_CHARACTER}+"), 0)
    ).alias("position", "word")
    line_tokens = (
        line_counts.select("leaf", "wording", "count", words)
        .withColumn(
            "token",
            F.when(F.col("word").rlike("[0-9]"), VARIABLE).otherwise(F.col("word")),
        )
        .withColumn("ballot", F.xxhash64("leaf", "position", "token"))
    )
    token_support = (
        line_tokens.groupBy("ballot")
        .agg(F.sum("count").alias("support"))
        .filter("support > 1")
    )
    token_struct = F.struct(
        "position", "token", F.coalesce("support", "count").alias("support")
    )
    min_constants = F.ceil(F.size("tokens") * similarity - _ROUNDING).cast("int")
    templates = (
        broadcast_or_salted_join(
            line_tokens, token_support, ["ballot"], "left", row_bytes=32
        )
        .groupBy("wording")
        .agg(F.array_sort(F.collect_list(token_struct)).alias("tokens"))
        .withColumn(
            "needed",
            F.explode(
                F.slice(
                    F.sort_array("tokens.support", asc=False), min_constants, F.lit(1)
                )
            ),
        )
        .selectExpr(
            "wording",
            f"array_join(transform(tokens, t -> if(t.support >= needed, t.token, '{VARIABLE}')), ' ') as template",
        )
    )
    return broadcast_or_salted_join(
        lines, templates, ["wording"], row_bytes=F.octet_length("template") + 32
    ).select(*_PLACE, "template")
