"""Track each query's top-k inner products across blocks of candidates.

Queries that share candidates are scored with one matrix multiplication. Its rounding error depends
on a row's position in the block, so it serves only as a prefilter: potential top-k matches are
rescored with a fixed order of operations. Identical vectors then tie exactly across blocks.
"""

from __future__ import annotations

from itertools import product

import numpy as np

from playcast.llm.batches import rank_within_groups

# Maximum number of queries, and of rows, per matrix multiplication.
TILE_SIZE = 512

# Batch size for rescoring candidate pairs.
PAIRS_PER_PASS = 2_048


class TopKMatches:
    """Track the top ``k`` candidate rows of ``vectors`` per query. Lower row indices win ties."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self._queries = queries
        self._vectors = vectors
        self._k = k
        # Summation order changes an inner product by less than half of the tolerance in _slack.
        error_factor = 4 * queries.shape[1] * np.finfo(np.float64).eps
        self._slack = error_factor * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        self._bars = np.full(len(queries), -np.inf)
        # Each pair is encoded as one integer: query index * len(vectors) + row index.
        self._pairs = np.empty(0, np.int64)
        self._scores = np.empty(0)
        self._contenders, self._n_contenders = [], 0

    def offer(self, query_ids: np.ndarray, row_ids: np.ndarray) -> None:
        """Score distinct candidate rows against distinct queries. Pairs may repeat across calls."""
        for tile in product(
            _split_into_chunks(query_ids, TILE_SIZE),
            _split_into_chunks(row_ids, TILE_SIZE),
        ):
            self._screen(*tile)
            if self._n_contenders > 2 * self._k * len(self._queries):
                self._settle()

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and scores, sorted by query, then descending score."""
        self._settle()
        return *np.divmod(self._pairs, len(self._vectors)), self._scores

    def _screen(self, query_ids: np.ndarray, row_ids: np.ndarray) -> None:
        scores = (
            self._queries.take(query_ids, axis=0)
            @ self._vectors.take(row_ids, axis=0).T
        )
        thresholds = self._bars[query_ids]
        if len(row_ids) >= self._k and thresholds.min() == -np.inf:
            tile_thresholds = (
                np.partition(scores, -self._k)[:, -self._k] - self._slack[query_ids]
            )
            thresholds = self._bars[query_ids] = np.fmax(thresholds, tile_thresholds)
        flat_indices = np.flatnonzero(~(scores < thresholds[:, None]))
        query_pos, row_pos = np.divmod(flat_indices, len(row_ids))
        self._contenders.append(
            query_ids[query_pos] * len(self._vectors) + row_ids[row_pos]
        )
        self._n_contenders += len(flat_indices)

    def _settle(self) -> None:
        """Merge buffered candidates into the current top k and update the pruning thresholds."""
        sorted_pairs = np.sort(np.concatenate([self._pairs, *self._contenders]))
        pairs = sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0]
        scores = np.concatenate(
            [[], *map(self._score, _split_into_chunks(pairs, PAIRS_PER_PASS))]
        )
        query_ids = pairs // len(self._vectors)
        ranks = rank_within_groups(query_ids)
        order = np.lexsort((-scores, query_ids))
        top_k = order[ranks <= self._k]
        is_kth = ranks == self._k
        full_query_ids = query_ids[is_kth]
        self._bars[full_query_ids] = scores[order[is_kth]] - self._slack[full_query_ids]
        self._pairs, self._scores = pairs[top_k], scores[top_k]
        self._contenders, self._n_contenders = [], 0

    def _score(self, pairs: np.ndarray) -> np.ndarray:
        query_ids, row_ids = np.divmod(pairs, len(self._vectors))
        return np.einsum("ij,ij->i", self._queries[query_ids], self._vectors[row_ids])


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]
