"""An LSH forest (Bawa, Condie and Ganesan, 2005) for maximum inner product search.

Each tree hashes vectors with random hyperplanes, one sign bit per plane, and stores the hashes in a
sorted array. A subtree, the set of hashes with a common prefix, is then a contiguous range of that
array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

HASH_BITS = 48


class HashForest:
    """An index over the rows of ``vectors``. ``keys`` concatenates the trees' sorted arrays."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int) -> None:
        self.planes = _generate_hyperplanes(
            n_trees, vectors.shape[1] + 1, np.random.default_rng(seed)
        )

        # Append a coordinate to give all vectors the same norm. The largest inner product then has
        # the smallest angle to a query whose extra coordinate is 0 (Neyshabur and Srebro, 2015).
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.einsum("ij,ij->i", scaled, scaled)
        self.row_keys = self._hash(
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        )
        order = self.row_keys.argsort(axis=1)
        self.keys = np.take_along_axis(self.row_keys, order, axis=1).ravel()
        self.rows = order.astype(np.int32).ravel()

    def subtrees(
        self, queries: np.ndarray, quota: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and candidate row indices for each selected subtree.

        A query descends every tree to its longest matching prefix. The prefixes are then shortened
        in lockstep, one bit at a time, until the subtrees total at least ``quota`` leaves. All of
        these leaves are candidates, even if they exceed the quota.
        """
        # Sort the queries by key as well, to improve CPU cache locality in the binary searches.
        keys = self._query_keys(queries)
        query_idx = keys.argsort(axis=1).ravel()
        keys = np.sort(keys, axis=1).ravel()
        depths = self._longest_matches(keys)
        ranges = np.zeros((len(keys), 2), np.int64)
        is_active = np.ones(len(keys), bool)
        for depth in range(depths.max(), -1, -1):
            to_expand = np.flatnonzero(is_active & (depths >= depth))
            starts, stops = self._stretches(keys[to_expand], HASH_BITS - depth)
            ranges[to_expand] = np.column_stack([starts, stops])
            n_leaves = np.bincount(query_idx[to_expand], stops - starts, len(queries))
            is_active &= (n_leaves < quota)[query_idx]
            if not is_active.any():
                break

        order = np.lexsort(ranges.T)
        query_idx = query_idx[order]
        ranges = ranges[order]
        bounds = np.flatnonzero(
            np.diff(ranges, axis=0, prepend=0, append=0).any(axis=1)
        )
        for start, stop in pairwise(bounds.tolist()):
            yield query_idx[start:stop], self.rows[slice(*ranges[start])]

    def quotas_to_reach(
        self, queries: np.ndarray, target_rows: np.ndarray
    ) -> np.ndarray:
        """Return the minimum quota at which each query's target row becomes a candidate."""
        keys = self._query_keys(queries)
        heights = _bit_length((keys ^ self.row_keys[:, target_rows]).min(axis=0))
        starts, stops = self._stretches(keys, np.maximum(heights - 1, 0))
        return 1 + (stops - starts).sum(axis=0) * (heights > 0)

    def _stretches(
        self, keys: np.ndarray, height: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and stop offsets of the subtree rooted ``height`` bits above each key."""
        min_keys = keys >> height << height
        return self.keys.searchsorted(min_keys), self.keys.searchsorted(
            min_keys + (1 << height)
        )

    def _query_keys(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._hash(np.pad(scaled, [(0, 0), (0, 1)]))

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return keys of shape (tree, vector): the tree index followed by ``HASH_BITS`` bits."""
        keys = np.zeros((len(self.planes), len(vectors), 8), np.uint8)
        for tree_keys, planes in zip(keys, self.planes):
            tree_keys[:, -HASH_BITS // 8 :] = np.packbits(vectors @ planes > 0, axis=1)
        return keys.view(">i8")[:, :, 0] | np.arange(len(keys))[:, None] << HASH_BITS

    def _longest_matches(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's longest common prefix length, from its two neighbours in sort order."""
        insert_pos = self.keys.searchsorted(keys)
        diff_bits = [
            self.keys.take(pos, mode="clip") ^ keys
            for pos in (insert_pos - 1, insert_pos)
        ]
        return HASH_BITS - _bit_length(np.minimum(*diff_bits))


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _generate_hyperplanes(
    n_trees: int, n_dimensions: int, rng: np.random.Generator
) -> np.ndarray:
    """Return planes of shape (tree, dimension, bit), block-orthogonalized for better separation."""
    planes = rng.standard_normal((n_trees, n_dimensions, HASH_BITS))
    blocks = np.split(planes, range(n_dimensions, HASH_BITS, n_dimensions), axis=2)
    return np.concatenate([np.linalg.qr(block).Q for block in blocks], axis=2)
