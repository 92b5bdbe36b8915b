"""Tests for tokenisation and sequence packing: lossless round trips and bin-packing efficiency."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furlong.llm.packing import (
    assemble_sequences,
    find_best_fit_combination,
    pack_pieces,
    plan_bins,
)
from furlong.llm.queries import VOCABULARY_FILE
from furlong.llm.tokens import (
    ID_TYPE,
    CachingEncoder,
    tokenize_into_chunks,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)

TEXT_FRAGMENTS = [
    "a",
    "The",
    "s",
    "'",
    "'ll",
    "é",
    "語",
    "7",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "\u3000",
    ".",
    ",",
    "!)",
    '"',
    "<|endoftext|>",
    "<",
    "\x00",
    "\U0001f40e",
]


@pytest.mark.parametrize("name", [VOCABULARY_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_whole_text_encoding(name):
    rng = random.Random(0)
    path = resolve_tokenizer_path(name)
    encoder = CachingEncoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    for batch_size in 1, 1, 1, 3_000, 3_000:
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=10))
def test_combination_is_optimal_and_plan_covers_every_piece(lengths):
    subset_sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    best_combination = find_best_fit_combination(Counter(lengths), 30)
    assert sum(best_combination) == max(total for total in subset_sums if total <= 30)
    assert Counter(best_combination) <= Counter(lengths)
    plan = plan_bins(Counter(lengths), 30)
    assert all(sum(pattern) <= 30 for pattern, _ in plan)
    assert sorted(
        length for pattern, num_bins in plan for length in pattern * num_bins
    ) == sorted(lengths)


def test_plan_beats_best_fit_decreasing_and_does_not_grow_with_corpus():
    # On this input, best-fit decreasing uses 11/9 of the optimal number of bins.
    plan = plan_bins({51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}, 100)
    assert sum(num_bins for _, num_bins in plan) == 9 * 10**9
    assert len(plan) == 2


def test_packed_sequences_round_trip_every_document(spark):
    rng = random.Random(0)
    path = resolve_tokenizer_path(VOCABULARY_FILE)
    capacity = 128
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 90)), "aa", "web")
        for doc_id in range(300)
    ] + make_edge_case_rows()
    rows += [(1_000 + size, " a" * size, "aa", "web") for size in (126, 127, 128, 255)]
    packed_df = pack_pieces(
        tokenize_into_chunks(documents(spark, rows), path, 2, capacity), capacity
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, _, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            expected[doc_id, piece, start, *ids[start:end]] += 1
    unpacked_ids = [
        sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        for piece in pieces
    ]
    assert (
        Counter(
            (*piece[:3], *ids) for piece, ids in zip(pieces, unpacked_ids, strict=True)
        )
        == expected
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == capacity
    )
    assert len(sequences) <= 1.005 * total_tokens / capacity


def test_duplicate_pieces_get_distinct_slots(spark, as_if_huge):
    pieces_df = documents(
        spark, [(None, 0, 3)] * 30, "doc_id long, piece int, tokens long"
    ).drop("length")
    packed = pack_pieces(pieces_df.withColumnRenamed("tokens", "length"), 10).collect()
    assert sorted((row.sequence_id, row.offset) for row in packed) == [
        (s, o) for s in range(10) for o in (0, 3, 6)
    ]
    assert_extra_columns_preserved(packed, "length", "offset")


def test_accepts_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_chunks(
                documents(spark, []), resolve_tokenizer_path(VOCABULARY_FILE), 2, 8
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(spark.sql("select 1 doc_id, 0 piece, 9 length"), 8)
