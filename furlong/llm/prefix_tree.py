"""Set similarity join over a bounded number of sorted sets, using a prefix tree."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from furlong.llm.texts import lengths_to_offsets, segment_ids

_ALL_BITS = 2**64 - 1


@dataclass
class Node:
    """A compressed prefix tree node. Non-branching runs of elements form one node, and each set has its own leaf."""

    member: int
    run: np.ndarray
    longest_rest: int
    smallest_size: int
    children: list[Node] = field(default_factory=list)


def find_similar_sets(
    elements: np.ndarray,
    sizes: np.ndarray,
    indexed_ids: np.ndarray,
    probe_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each indexed set with the probes (excluding itself) that meet the Jaccard threshold, and their overlaps.

    ``elements`` holds the sorted sets, concatenated. All probes traverse the tree together, so the overlap with
    a prefix is computed once for all sets that share it. A probe is pruned from a subtree as soon as its
    remaining elements, or those of the subtree's longest set, are too few to reach the overlap required by
    even the subtree's smallest set.
    """
    paths, bitsets = _index_shared_elements(elements, sizes)
    lengths = np.array([len(path) for path in paths])
    stack = [
        (
            _build_tree(paths, lengths, sizes, indexed_ids),
            0,
            probe_ids,
            np.zeros(len(probe_ids), int),
            lengths[probe_ids],
        )
    ]
    while stack:
        node, start, candidates, overlap, remaining = stack.pop()
        if len(node.run):
            end = int(node.run[-1]) + 1
            word_range = slice(start // 64, (end + 63) // 64)
            probe_bits = bitsets[candidates, word_range]
            probe_bits[:, 0] &= np.uint64(_ALL_BITS << start % 64 & _ALL_BITS)
            probe_bits[:, -1] &= np.uint64(_ALL_BITS >> -end % 64)
            overlap = overlap + _count_bits(
                probe_bits & bitsets[node.member, word_range]
            )
            start, remaining = end, remaining - _count_bits(probe_bits)
        max_overlap = overlap + np.minimum(remaining, node.longest_rest)
        can_match = max_overlap * threshold.denominator >= threshold.numerator * (
            sizes[candidates] + node.smallest_size - max_overlap
        )
        if not node.children:
            can_match &= candidates != node.member
        if can_match.any():
            candidates, overlap, remaining = (
                candidates[can_match],
                overlap[can_match],
                remaining[can_match],
            )
            stack += [
                (child, start, candidates, overlap, remaining)
                for child in node.children
            ]
            if not node.children:
                yield node.member, candidates, overlap


def _index_shared_elements(
    elements: np.ndarray, sizes: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Assign ordered ids to elements found in two or more sets; return each set's ids as an array and a bitset."""
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    set_ids = segment_ids(sizes)[is_shared[inverse]]
    element_ids = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]
    bitsets = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        set_ids * bitsets.shape[1] + element_ids // 64,
        np.uint64(1) << (element_ids % 64).astype(np.uint64),
    )
    return (
        np.split(
            element_ids,
            lengths_to_offsets(np.bincount(set_ids, minlength=len(sizes)))[1:-1],
        ),
        bitsets,
    )


def _build_tree(
    paths: list[np.ndarray],
    lengths: np.ndarray,
    sizes: np.ndarray,
    indexed_ids: np.ndarray,
) -> Node:
    """Build the prefix tree from lexicographically sorted paths.

    Each subtree is a contiguous range, split where the longest common prefix (LCP) of adjacent paths is shortest.
    """
    order = np.array(
        sorted(indexed_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    )
    lcp = np.array(
        [
            _common_prefix_length(paths[left], paths[right])
            for left, right in pairwise(order)
        ],
        int,
    )
    roots: list[Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, low, high, start = stack.pop()
        members = order[low:high]
        range_lcp = lcp[low : high - 1]
        end = range_lcp.min() if len(range_lcp) else lengths[members[0]]
        node = Node(
            members[0],
            paths[members[0]][start:end],
            lengths[members].max() - end,
            sizes[members].min(),
        )
        siblings.append(node)
        if len(range_lcp):
            child_ranges = pairwise(
                [low, *(np.flatnonzero(range_lcp == end) + low + 1), high]
            )
            stack += [
                (node.children, child_low, child_high, end)
                for child_low, child_high in child_ranges
            ]
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return np.append(left[: len(right)] != right[: len(left)], True).argmax()


def _count_bits(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=1, dtype=int)
