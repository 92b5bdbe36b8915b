"""Tokenize documents into chunks of token ids that fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from furlong.llm.frames import prepare_workers, iter_text_slices
from furlong.llm.texts import (
    lengths_to_offsets,
    from_utf8_buffer,
    in_ascii_range,
    is_whitespace,
    segment_ids,
    segment_positions,
    span_hashes,
    to_utf8_buffer,
)
from furlong.operators.bounded import broadcast_model

ID_TYPE = np.dtype("<u4")

# An encoder clears its word cache once it holds more than this many token ids.
_MAX_CACHED_IDS = 6_000_000

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PUNCTUATION = b'.,;:!?")'
_WORDS_PER_CALL = 500


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the result into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (packed little-endian uint32). Only a document's first chunk can be shorter than ``max_length``.
    Null or empty text yields only ``eos_id``. Each row is chunked independently, even with a null or duplicate
    ``doc_id``; other columns are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    prepare_workers(docs.sparkSession)
    definition = broadcast_model(
        docs.sparkSession, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            token_ids, offsets = _get_cached_encoder(definition.value).encode(texts)
            yield _chunk_token_ids(
                rows["doc_id"],
                np.insert(token_ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_length,
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachingEncoder:
    """Wraps a `tokenizers` model, caching token ids per distinct word where that does not change the output.

    A byte-level model never merges across the last whitespace before a word, or between a letter and the
    punctuation after it, so texts can be split at those points. Other models encode whole texts. The cache
    is keyed by a 64-bit hash of each word.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        can_split = np.full(256, _is_plain_byte_level(self._tokenizer))
        self._opens_word = can_split & (np.arange(256) > ord(" "))
        self._opens_word[
            _UNICODE_SPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens.values()]
        ] = False
        self._ends_word = can_split & np.isin(np.arange(256), list(_PUNCTUATION))
        self._ends_word[
            [byte for token in added_tokens.values() for byte in token.content.encode()]
        ] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit the texts."""
        data, offsets = to_utf8_buffer(texts)
        split_points = self._safe_cuts(data, offsets)
        hashes, inverse = np.unique(
            span_hashes(data, split_points[:-1], np.diff(split_points)),
            return_inverse=True,
        )
        representative_idx = np.empty(len(hashes), np.int64)
        representative_idx[inverse] = np.arange(len(inverse))
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        is_cache_miss = (
            self._hashes.take(np.searchsorted(self._hashes, hashes), mode="clip")
            != hashes
        )
        self._learn(
            hashes[is_cache_miss],
            from_utf8_buffer(data, split_points).take(
                representative_idx[is_cache_miss]
            ),
        )
        starts, lengths = (
            self._spans[np.searchsorted(self._hashes, hashes)].take(inverse, axis=0).T
        )
        token_offsets = lengths_to_offsets(lengths)
        cache_idx = np.repeat(starts - token_offsets[:-1], lengths) + np.arange(
            token_offsets[-1]
        )
        return (
            self._ids[cache_idx],
            token_offsets[np.searchsorted(split_points, offsets)],
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[offsets] = True
        whitespace_idx = np.flatnonzero(is_whitespace(data[:-1]))
        whitespace_idx = whitespace_idx[
            self._opens_word[data[whitespace_idx + 1]]
            & ~is_split_point[whitespace_idx + 1]
        ]
        is_split_point[whitespace_idx] = True
        is_split_point[whitespace_idx[data[whitespace_idx] != ord(" ")] + 1] = True
        is_letter = in_ascii_range(data | 0x20, "a", "z")
        letter_run_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        is_split_point[letter_run_ends[self._ends_word[data[letter_run_ends]]]] = True
        return np.flatnonzero(is_split_point)

    def _forget(self) -> None:
        """Reset the cache, which stores sorted word hashes, each with the start and length of its token ids."""
        self._hashes, self._spans, self._ids = (
            np.zeros(1, np.uint64),
            np.zeros((1, 2), np.int32),
            np.zeros(0, ID_TYPE),
        )

    def _learn(self, hashes: np.ndarray, words: pa.Array) -> None:
        """Encode and cache new words.

        Words that start at a safe split point are concatenated for encoding, and their ids are split by byte length.
        """
        data, offsets = to_utf8_buffer(words)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        is_batchable = (data[offsets[:-1]] == ord(" ")) & self._opens_word[second_bytes]
        data, offsets = to_utf8_buffer(words.filter(is_batchable))
        batched_texts = from_utf8_buffer(
            data, np.r_[offsets[::_WORDS_PER_CALL], offsets[-1]]
        )
        batched_ids = np.concatenate(
            [self._encode_text(text) for text in batched_texts.to_pylist()]
        )
        unbatched_ids = [
            self._encode_text(word) for word in words.filter(~is_batchable).to_pylist()
        ]
        lengths = np.r_[
            np.diff(
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[batched_ids]), offsets
                )
            ),
            *map(len, unbatched_ids),
        ]
        spans = np.empty((len(words), 2), np.int32)
        spans[np.argsort(~is_batchable, kind="stable")] = np.c_[
            len(self._ids) + lengths_to_offsets(lengths)[:-1], lengths
        ]
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        self._spans = np.insert(
            self._spans.ravel(), np.repeat(2 * insert_idx, 2), spans.ravel()
        ).reshape(-1, 2)
        self._ids = np.concatenate([self._ids, batched_ids, *unbatched_ids])

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> CachingEncoder:
    """Return an encoder that is reused, along with its word cache, across tasks on the same Python worker."""
    return CachingEncoder(definition)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's only preprocessing is splitting on the byte-level regex."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and pre_tokenizer_config.get("type") == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            character.isspace() for token in added_tokens for character in token.content
        )
    )


def _chunk_token_ids(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    doc_idx = segment_ids(chunk_counts)
    chunk_idx = segment_positions(chunk_counts)
    ends = doc_lengths[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_length
    lengths = np.minimum(ends, max_length)
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * ID_TYPE.itemsize)
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(doc_idx), [None, offsets, pa.py_buffer(token_ids)]
    )
    columns = [
        doc_ids.take(doc_idx),
        chunk_idx.astype(np.int32),
        ends - lengths,
        lengths,
        packed.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
