"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed, left to right, into the longest phrases that occur in a language's reference text.
A suffix automaton of the reference does this in one transition per byte. Each phrase costs the bits needed to
encode an offset into the reference, which makes references of different lengths comparable. The language with
the lowest total cost is predicted.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.frames import with_text_metrics, sample_texts
from furlong.llm.texts import (
    lengths_to_offsets,
    count_per_segment,
    in_ascii_range,
    segment_sums,
    to_utf8_buffer,
)
from furlong.operators.bounded import MAX_MODEL_BYTES, broadcast_model
from furlong.operators.skew import first_per_key, temp_column_name
from furlong.session import pin, ship_package

UNDETERMINED = "und"

# Block size for vectorised parsing. Phrases never cross a block boundary.
BLOCK_BYTES = 256

# Cost of encoding a byte as a literal rather than as a match in the reference.
LITERAL_BITS = 8.0

# Raw phrase costs are overconfident, so they are scaled by this factor before conversion to probabilities.
EVIDENCE_PER_BIT = 0.2

_PASSAGE_PATTERN = r"(?s).{1,160}\S{0,40}"
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class SuffixAutomaton:
    """Suffix automaton that accepts every substring of a reference, stored as an edge list with initial state 0."""

    reference_bytes: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> SuffixAutomaton:
        edges = [{}]
        suffix_link = [-1]
        max_length = [0]
        last = 0
        for byte in reference:
            state, last = last, len(edges)
            edges.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = next_state = edges[state][byte]
            if max_length[next_state] > max_length[state] + 1:
                edges.append(dict(edges[next_state]))
                suffix_link.append(suffix_link[next_state])
                max_length.append(max_length[state] + 1)
                suffix_link[next_state] = suffix_link[last] = clone = len(edges) - 1
                while state >= 0 and edges[state][byte] == next_state:
                    edges[state][byte] = clone
                    state = suffix_link[state]
        sources = np.repeat(
            np.arange(len(edges), dtype=np.int32),
            [len(out_edges) for out_edges in edges],
        )
        labels = np.fromiter(
            (byte for out_edges in edges for byte in out_edges), np.uint8
        )
        targets = np.fromiter(
            (target for out_edges in edges for target in out_edges.values()), np.int32
        )
        return cls(len(reference), sources, labels, targets)

    def parse(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the phrases and literals (bytes not in the reference) in each column. Zero bytes are padding."""
        byte_to_symbol, transitions = self._parsing_table()
        num_symbols = transitions.shape[1]
        state = np.zeros(blocks.shape[1], np.int32)
        phrase_counts, literal_counts = np.zeros((2, blocks.shape[1]), np.int16)
        for row in blocks:
            state = transitions.take(state + byte_to_symbol.take(row))
            phrase_counts += state < num_symbols * num_symbols
            literal_counts += state == 0
        padding = (blocks == 0).sum(axis=0)
        return phrase_counts - padding, literal_counts - padding

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte-to-symbol lookup (0 for unknown bytes) and the state-by-symbol transition table.

        Each table entry is the flat offset of the next state's row. The first rows are restart states, one per
        symbol, which mark the start of a new phrase with that symbol. Missing transitions fall back to them.
        """
        alphabet = np.flatnonzero(np.bincount(self.labels))
        num_symbols = len(alphabet) + 1
        byte_to_symbol = np.zeros(256, np.int32)
        byte_to_symbol[alphabet] = np.arange(1, num_symbols)
        transitions = np.tile(
            np.arange(num_symbols, dtype=np.int32) * num_symbols,
            (num_symbols + self.targets.max() + 1, 1),
        )
        transitions[self.sources + num_symbols, byte_to_symbol[self.labels]] = (
            self.targets + num_symbols
        ) * num_symbols
        is_root_edge = self.sources == 0
        transitions[byte_to_symbol[self.labels[is_root_edge]]] = transitions[
            self.targets[is_root_edge] + num_symbols
        ]
        return byte_to_symbol, transitions


LanguageModel = dict[str, SuffixAutomaton]


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 500,
    passages_per_language: int = 400,
) -> LanguageModel:
    """Build a suffix automaton for each ``lang`` from a bounded sample of its ``text``.

    Samples ``passages_per_language`` passages of at most 200 characters from any position in
    ``texts_per_language`` distinct texts. Rows with no language or no letters are ignored, and texts are
    deduplicated. Empty input returns an empty model.
    """
    ship_package(labelled_df.sparkSession)
    texts_with_letters = labelled_df.select(
        F.col("lang").alias("label"), "text"
    ).filter(F.col("text").rlike(_LETTER_PATTERN))
    texts = sample_texts(
        texts_with_letters,
        texts_per_language,
        chars_per_label=10_000 * passages_per_language,
    )
    passages = texts.select(
        "label",
        F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)).alias(
            "text"
        ),
    )
    passages = passages.filter(F.col("text").rlike(_LETTER_PATTERN)).distinct()
    sampled_passages = first_per_key(
        passages, ["label"], [F.xxhash64("text")], passages_per_language, "place"
    )

    def build_automaton(rows: pa.Table) -> pa.Table:
        reference, _ = normalise_texts(rows.sort_by("place")["text"].combine_chunks())
        automaton = SuffixAutomaton.of(reference.tobytes())
        return pa.table(
            {"label": rows["label"][:1], "automaton": [pickle.dumps(automaton)]}
        )

    automata = pin(
        sampled_passages.groupBy("label").applyInArrow(
            build_automaton, "label string, automaton binary"
        )
    )
    if (automata.agg(F.sum(F.length("automaton"))).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ValueError(
            "the automata are too large to broadcast; lower passages_per_language"
        )
    return {
        language: pickle.loads(automaton)
        for language, automaton in sorted(automata.collect())
    }


def identify_languages(
    docs: DataFrame, model: LanguageModel, prefix: str = ""
) -> DataFrame:
    """Add ``lang_pred``, its confidence ``score`` (0 to 1) and ``bits_per_byte``, computed over the full text.

    The score compares the predicted language with the other languages and with an all-literal baseline, so it is
    low for ambiguous texts and texts that match no language. Ties go to the language that sorts first. If the text
    is null or has no letters, or the model is empty, the result is ``und`` with score 0 and null ``bits_per_byte``.
    Rows are classified independently. ``prefix`` is prepended to the three column names.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = (
        f"{prefix}lang_pred string, {prefix}score double, {prefix}bits_per_byte double"
    )
    return with_text_metrics(
        docs,
        "text",
        lambda texts: _classify_language(texts, model_broadcast.value),
        schema,
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language score is at least ``min_score``, and fill null ``lang`` with the prediction.

    Null texts and texts without letters are always dropped. If the model is empty, all other rows are kept.
    """
    if not model:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    prefix = temp_column_name()
    language_col, score_col, bits_col = (
        f"{prefix}{name}" for name in ("lang_pred", "score", "bits_per_byte")
    )
    identified_df = identify_languages(docs, model, prefix).filter(
        F.col(bits_col).isNotNull() & (F.col(score_col) >= min_score)
    )
    return identified_df.withColumn("lang", F.coalesce("lang", language_col)).drop(
        language_col, score_col, bits_col
    )


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and keep only runs of letters and non-ASCII characters, separated and padded by single spaces.

    Returns the concatenated bytes and the byte length of each text.
    """
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    data = np.where(
        in_ascii_range(data, "a", "z") | (data >= 0x80), data, np.uint8(ord(" "))
    )
    data = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" "))
    offsets = offsets + 2 * np.arange(len(offsets))
    is_space = data == ord(" ")
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[offsets[:-1]] = False
    return data[~is_repeated_space], np.diff(offsets) - count_per_segment(
        is_repeated_space, offsets
    )


def cross_parsing_bits(
    data: np.ndarray, lengths: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return the encoding costs in bits, with one row per language and one column per text."""
    block_counts = -(-lengths // BLOCK_BYTES)
    padded = np.insert(
        data,
        np.repeat(
            lengths_to_offsets(lengths)[1:], block_counts * BLOCK_BYTES - lengths
        ),
        0,
    )
    blocks = np.ascontiguousarray(padded.reshape(-1, BLOCK_BYTES).T)
    costs = []
    for automaton in model.values():
        phrase_counts, literal_counts = automaton.parse(blocks)
        costs.append(
            segment_sums(
                phrase_counts * np.log2(automaton.reference_bytes)
                + literal_counts * LITERAL_BITS,
                block_counts,
            )
        )
    return np.array(costs)


def _classify_language(texts: pa.Array, model: LanguageModel) -> tuple:
    if not model:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    data, lengths = normalise_texts(texts)
    bits = cross_parsing_bits(data, lengths, model)
    min_bits = bits.min(axis=0)
    bits_with_baseline = np.vstack([bits, lengths * LITERAL_BITS])
    score = np.exp2(
        -np.logaddexp2.reduce(
            (min_bits - bits_with_baseline) * EVIDENCE_PER_BIT, axis=0
        )
    )
    has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    language = np.where(
        has_letters, np.array(list(model), object)[bits.argmin(axis=0)], UNDETERMINED
    )
    return (
        language,
        score * has_letters,
        pa.array(min_bits / lengths, mask=~has_letters),
    )
