"""Recursive binary partitioning of vectors by hyperplanes through the median."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_DIRECTION = 512
_POWER_ITERATIONS = 6


@dataclass(frozen=True)
class HyperplaneTree:
    """A complete binary tree of hyperplanes: node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    A vector goes to the right child if its projection onto the node's unit normal exceeds the offset.
    Ties are broken by ID, so that even duplicate vectors are distributed evenly.
    """

    normals: np.ndarray
    offsets: np.ndarray
    tie_ids: np.ndarray

    @classmethod
    def through(
        cls, vectors: np.ndarray, ids: np.ndarray, depth: int
    ) -> HyperplaneTree:
        """Fit a tree that splits a sample into ``2 ** depth`` equally sized leaves."""
        num_leaves = 2**depth
        normals = np.zeros((num_leaves, vectors.shape[1]))
        offsets = np.zeros(num_leaves)
        tie_ids = np.zeros(num_leaves, np.int64)
        indices_by_node = {1: np.argsort(ids)}
        for node in range(1, num_leaves):
            indices = indices_by_node.pop(node)
            is_right = np.zeros(len(indices), bool)
            if len(indices) > 1:
                normals[node] = _principal_axis(
                    vectors[indices[:: 1 + len(indices) // _ROWS_PER_DIRECTION]]
                )
                projections = _project(vectors[indices], normals[node])
                order = np.lexsort((ids[indices], projections))
                lower = order[len(indices) // 2 - 1]
                upper = order[len(indices) // 2]
                offsets[node], tie_ids[node] = (
                    projections[lower] + projections[upper]
                ) / 2, ids[indices[lower]]
                is_right[order[len(indices) // 2 :]] = True
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                indices[~is_right],
                indices[is_right],
            )
        return cls(normals, offsets, tie_ids)

    @property
    def parts(self) -> int:
        """The number of leaves."""
        return len(self.offsets)

    def place(self, vectors: np.ndarray, ids: np.ndarray | None = None) -> np.ndarray:
        """Return each vector's leaf index. Without ``ids``, identical vectors always map to the same leaf."""
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(self.parts.bit_length() - 1):
            margins = _project(vectors, self.normals[nodes]) - self.offsets[nodes]
            tie_goes_right = (
                False if ids is None else (margins == 0) & (ids > self.tie_ids[nodes])
            )
            nodes = 2 * nodes + ((margins > 0) | tie_goes_right)
        return nodes - self.parts

    def reach(
        self, vectors: np.ndarray, radii: np.ndarray, shrink_radius: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vector index, leaf index and remaining radius for every leaf within a vector's radius.

        With ``shrink_radius``, the distance to each plane crossed is subtracted, pruning leaves behind many planes.
        """
        queries_by_node = {1: (np.arange(len(vectors)), radii)}
        projections = self.normals @ vectors.T
        for node in range(1, self.parts):
            indices, remaining = queries_by_node.pop(node)
            margins = projections[node, indices] - self.offsets[node]
            for child, distances in (2 * node, np.maximum(margins, 0)), (
                2 * node + 1,
                np.maximum(-margins, 0),
            ):
                queries_by_node[child] = (
                    indices[distances <= remaining],
                    (remaining - shrink_radius * distances)[distances <= remaining],
                )
        indices, remaining = zip(*queries_by_node.values(), strict=True)
        return (
            np.concatenate(indices),
            np.repeat(np.arange(self.parts), list(map(len, indices))),
            np.concatenate(remaining),
        )


def _project(vectors: np.ndarray, normals: np.ndarray) -> np.ndarray:
    """Return row-wise dot products. Unlike with a matrix product, results do not depend on the rest of the batch."""
    return np.einsum(
        "ij,ij->i",
        np.ascontiguousarray(vectors),
        np.broadcast_to(normals, vectors.shape),
    )


def _principal_axis(vectors: np.ndarray) -> np.ndarray:
    """Return the principal axis of the median-centred vectors, normalized so that outliers cannot dominate."""
    centred = vectors - np.median(vectors, axis=0)
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    if not norms.any():
        return np.zeros(vectors.shape[1])
    directions = centred / np.where(norms > 0, norms, 1)
    axis = directions[np.abs(directions @ directions[:16].T).sum(axis=1).argmax()]
    axis = axis if axis.any() else directions[norms.argmax()]
    for _ in range(_POWER_ITERATIONS):
        axis = (directions @ axis) @ directions
        axis /= np.linalg.norm(axis)
    return axis
