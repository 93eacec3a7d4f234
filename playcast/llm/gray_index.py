"""A hierarchical index of 64-bit codes for Hamming search (Tang et al., 2015).

Codes that are adjacent in Gray order share many bits. Each node stores a mask and a pattern for the
bits common to its subtree, excluding those already stored by an ancestor. A search accumulates the
differing bits along its path and prunes a subtree as soon as they exceed the search radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of (query, node) pairs processed at a time, to bound search memory.
FRONTIER = 1 << 16


class HammingRadius(NamedTuple):
    """Maximum Hamming distances for the full code and for its upper 32 bits."""

    whole: int
    leading_half: int

    def admits(self, diff_bits: np.ndarray) -> np.ndarray:
        return (np.bitwise_count(diff_bits) <= self.whole) & (
            np.bitwise_count(diff_bits >> 32) <= self.leading_half
        )


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's position in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> shift
    return codes


class GrayIndex:
    """An index over a non-empty array of distinct ``codes``.

    An entry may represent a group of codes, using any member as its code. In that case ``varying``
    is a mask of the bits that differ within the group, which are ignored during search.
    """

    def __init__(self, codes: np.ndarray, varying: np.ndarray | None = None) -> None:
        ranks = gray_rank(codes)
        order = ranks.argsort()
        starts, self.left, levels = _split_by_rank(ranks[order])
        self.entry = order[starts]
        self.pattern = codes[self.entry]

        shared = ~(
            np.zeros_like(self.pattern) if varying is None else varying[self.entry]
        )
        self.mask = shared.copy()
        for parents in reversed(levels):
            left = self.left[parents]
            right = self.left[parents] + 1
            common = (
                shared[left]
                & shared[right]
                & ~(self.pattern[left] ^ self.pattern[right])
            )
            shared[parents] = self.mask[parents] = common
            self.mask[left] &= ~common
            self.mask[right] &= ~common

    def search(
        self, queries: np.ndarray, radius: HammingRadius
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and entry indices of all matches, in batches of bounded size."""
        query_idx = np.arange(len(queries))
        stack = [(query_idx, np.zeros_like(query_idx), np.zeros_like(queries))]
        while stack:
            frontier = stack.pop()
            if len(frontier[0]) > FRONTIER:
                stack += zip(*(np.array_split(column, 2) for column in frontier))
                continue
            query_idx, nodes, parent_diff = frontier
            diff_bits = (
                parent_diff
                | (queries[query_idx] ^ self.pattern[nodes]) & self.mask[nodes]
            )
            in_radius = np.flatnonzero(radius.admits(diff_bits))
            left = self.left[nodes[in_radius]]
            if len(leaf_idx := in_radius[left == 0]):
                yield query_idx[leaf_idx], self.entry[nodes[leaf_idx]]
            if len(internal_idx := in_radius[left > 0].repeat(2)):
                children = np.add.outer(left[left > 0], [0, 1]).ravel()
                stack.append(
                    (query_idx[internal_idx], children, diff_bits[internal_idx])
                )


def _split_by_rank(
    ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Build a binary radix tree over ascending ranks, splitting at the highest differing bit.

    Returns the index of each node's first rank, each node's left child (0 for a leaf; the right
    child is ``left + 1``), and the internal nodes grouped by level.
    """
    starts = np.array([0])
    ends = np.array([len(ranks) - 1])
    all_starts = []
    left_children = []
    levels = []
    n_nodes = 0
    while len(starts):
        internal_idx = np.flatnonzero(starts < ends)
        levels.append(n_nodes + internal_idx)
        n_nodes += len(starts)
        left = np.zeros(len(starts), np.intp)
        left[internal_idx] = n_nodes + 2 * np.arange(len(internal_idx))
        all_starts.append(starts)
        left_children.append(left)

        starts = starts[internal_idx]
        ends = ends[internal_idx]
        lower_bits = (ranks[starts] ^ ranks[ends]) >> 1
        for shift in (1, 2, 4, 8, 16, 32):
            lower_bits |= lower_bits >> shift
        split_idx = ranks.searchsorted(ranks[ends] & ~lower_bits)
        starts = np.ravel([starts, split_idx], "F")
        ends = np.ravel([split_idx - 1, ends], "F")
    return np.concatenate(all_starts), np.concatenate(left_children), levels
