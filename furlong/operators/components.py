"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.arrow import chunks, values
from furlong.operators.skew import broadcast_or_salted_join
from furlong.session import pin, count_rows, ship_package

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame,
    locality_cols: Sequence[str] = (),
    links_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Return each ``node`` of the edges (``src``, ``dst``) with its ``component``, identified by its smallest node ID.

    Edges are split into bounded chunks, and each chunk contracts its local components to single nodes.
    Nodes shared between chunks connect the contracted nodes into a much smaller graph, and the process
    repeats until the graph fits in one chunk. Sorting by ``locality_cols``, such as a position, keeps
    neighbouring edges together.
    """
    ship_package(edges.sparkSession)

    def contract_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, links_per_chunk):
            nodes, endpoints = np.unique(
                [values(chunk, "src"), values(chunk, "dst")], return_inverse=True
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes[
                        local_connected_components(
                            len(nodes), *endpoints.reshape(2, -1)
                        )
                    ],
                }
            )

    mappings = []
    sort_cols = [*locality_cols, "dst", "src"]
    edges = pin(edges)
    while count_rows(edges) > links_per_chunk:
        sorted_edges = (
            edges.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select("src", "dst")
        )
        local_roots = pin(
            sorted_edges.mapInArrow(contract_chunks, "node long, root long")
        )
        mappings.append(
            local_roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        shared_nodes = local_roots.join(mappings[-1], "node").filter(
            "root != component"
        )
        edges = pin(
            shared_nodes.selectExpr("root as src", "component as dst").distinct()
        )
        sort_cols = ["dst", "src"]
    final_roots = (
        edges.select("src", "dst")
        .coalesce(1)
        .mapInArrow(contract_chunks, "node long, root long")
    )
    return compose_id_mappings(
        [*mappings, final_roots.withColumnRenamed("root", "component")],
        "node",
        "component",
    )


def compose_id_mappings(
    mappings: Sequence[DataFrame], old_col: str, new_col: str
) -> DataFrame:
    """Return the first ID mapping with each new ID resolved through all subsequent mappings.

    Later mappings are smaller, so they are joined first and the largest is joined only once.
    """
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = broadcast_or_salted_join(
            mapping,
            composed.selectExpr(f"{old_col} as {new_col}", f"{new_col} as _last"),
            [new_col],
            "left",
        )
        composed = joined.withColumn(new_col, F.coalesce("_last", new_col)).select(
            mapping.columns
        )
    return composed


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in the component of each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
