"""Distributed connected components for graphs whose edges do not fit on one machine.

In each iteration, tasks reduce their local edges to star graphs. Joins then connect the stars and
compress paths (Liu and Tarjan, 2019), so long chains converge quickly. The edge count never grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.llm.frames import MaterializedTable
from playcast.shipping import distribute_package

# Approximate number of edges a task merges per batch.
LINKS_PER_MERGE = 2_000_000

LINK_SCHEMA = "node bigint, parent bigint"

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, links_per_merge: int = LINKS_PER_MERGE
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must match ``LINK_SCHEMA`` and is treated as undirected. Root nodes are omitted.
    """
    distribute_package(edges.sparkSession)

    def merge_partition(batches: Batches) -> Batches:
        return map(_link_to_roots, _rebatch(batches, links_per_merge))

    edges = MaterializedTable.of(edges).rows
    while True:
        stars = MaterializedTable.of(edges.mapInArrow(merge_partition, LINK_SCHEMA))
        min_parents = MaterializedTable.of(
            stars.rows.groupBy("node").agg(F.min("parent").alias("root"))
        )
        grandparents = min_parents.for_join.toDF("parent", "grandparent")
        pairs = min_parents.rows.toDF("node", "parent")
        if min_parents.n_rows < stars.n_rows:
            other_parents = stars.rows.join(min_parents.for_join, "node").filter(
                "parent != root"
            )
            pairs = pairs.union(other_parents.select("root", "parent"))
        elif pairs.join(grandparents, "parent", "semi").isEmpty():
            return min_parents.rows
        endpoints = F.col("node"), F.coalesce("grandparent", "parent")
        edges = pairs.join(grandparents, "parent", "left").select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
        edges = edges.coalesce(stars.n_partitions)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. ``roots`` maps an index to its set's minimum."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def build_links_batch(nodes: np.ndarray, parents: np.ndarray) -> pa.RecordBatch:
    """Build a batch of edges matching ``LINK_SCHEMA``, excluding self-loops."""
    not_self_loop = nodes != parents
    return pa.record_batch(
        [nodes[not_self_loop], parents[not_self_loop]], names=["node", "parent"]
    )


def _rebatch(batches: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        while n_buffered >= batch_size:
            combined = pa.concat_batches(buffer)
            yield combined[:batch_size]
            buffer = [combined[batch_size:]]
            n_buffered = n_buffered - batch_size
    if n_buffered:
        yield pa.concat_batches(buffer)


def _link_to_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, indices = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_sets(roots, *indices)
    return build_links_batch(nodes, nodes[roots])
