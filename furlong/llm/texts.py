"""Vectorised word splitting, line splitting and hashing on the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

# The multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Words up to this length are hashed in vectorised eight-byte steps; longer ones are hashed individually.
_LONG_WORD_BYTES = 40
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, in order: ``codes`` index into ``vocabulary``, and text i has ``counts[i]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        data, offsets = to_utf8_buffer(texts)
        is_word_byte = ~is_whitespace(data)
        is_word_start = _word_start_mask(is_word_byte, offsets)
        word_bytes = data[is_word_byte]
        words = from_utf8_buffer(
            word_bytes,
            np.r_[np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)],
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            count_per_segment(is_word_start, offsets),
        )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the number of words in each text."""
    data, offsets = to_utf8_buffer(texts)
    starts, lengths, counts = word_spans(data, offsets)
    return span_hashes(data, starts, lengths), counts


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset and length of every word, and the number of words in each text."""
    is_word_byte = ~is_whitespace(data)
    is_word_start = _word_start_mask(is_word_byte, offsets)
    starts = np.flatnonzero(is_word_start)
    lengths = (
        np.flatnonzero(
            is_word_byte & np.r_[is_word_start[1:] | ~is_word_byte[1:], True]
        )
        + 1
        - starts
    )
    return starts, lengths, np.diff(np.searchsorted(starts, offsets))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the 64-bit hash of each byte span."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = extend_hash(
        lengths.astype(np.uint64),
        uint64_windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        blocks = (
            uint64_windows[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = extend_hash(hashes[pending], blocks)
        pending = pending[lengths[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def word_counts(texts: pa.Array) -> np.ndarray:
    """Count the words in each text."""
    data, offsets = to_utf8_buffer(texts)
    return count_per_segment(_word_start_mask(~is_whitespace(data), offsets), offsets)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of `to_utf8_buffer`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on line feeds; return the flattened lines and the line count of each text."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.value_lengths().to_numpy()


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (data == ord(" ")) | in_ascii_range(data, "\t", "\r")


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each element within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; an empty segment sums to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each running hash."""
    mixed = (
        hashes * GOLDEN_RATIO_64
        + values.astype(np.uint64, copy=False)
        + GOLDEN_RATIO_64
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _MIX_FIRST
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX_SECOND
    return mixed ^ (mixed >> np.uint64(31))


def _word_start_mask(is_word_byte: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    follows_boundary = np.r_[True, ~is_word_byte]
    follows_boundary[offsets] = True
    return follows_boundary[:-1] & is_word_byte
