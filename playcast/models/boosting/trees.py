"""Regression trees stored as NumPy arrays and applied to batches of rows within a task.

A tree is an array of ``NODE_DTYPE`` records with the root first. Input rows are passed as a matrix
of shape ``(n_features, n_rows)``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.recfunctions import repack_fields

# A split's left child is ``offset`` positions after it, followed by the right child. Leaves have
# offset 0 and a NaN threshold, so further traversal steps keep a row at its leaf.
NODE_DTYPE = np.dtype(
    [
        ("offset", np.int32),
        ("feature", np.int16),
        ("depth", np.int16),
        ("threshold", np.float64),
        ("gain", np.float64),
        ("cover", np.float64),
        ("value", np.float64),
    ]
)

# For each boosting round, one tree per class.
Rounds = list[list[np.ndarray]]

# For a tree's first nodes, evaluating every split on all rows with byte arithmetic is faster than
# looking up each row's node. The count is odd so that the cutoff never separates siblings.
TOP_NODES = 63


def create_leaves(count: int) -> np.ndarray:
    leaves = np.zeros(count, NODE_DTYPE)
    leaves["threshold"] = np.nan
    return leaves


def to_routing_tree(tree: np.ndarray) -> np.ndarray:
    """Return a compact copy of the tree with only the fields needed to route rows to leaves."""
    return repack_fields(tree[["offset", "feature", "depth", "threshold"]])


def concat_nodes(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate node arrays as raw bytes, which is many times faster than field by field."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(NODE_DTYPE)


def find_split_nodes(tree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of split nodes (parents before children) and of their left children."""
    splits = np.flatnonzero(tree["offset"])
    return splits, splits + tree["offset"][splits]


def get_children(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return interleaved left and right child indices. A leaf uses its own index for both."""
    offsets = tree["offset"][nodes]
    return np.column_stack([nodes + offsets, nodes + offsets + (offsets > 0)]).ravel()


def get_node_paths(tree: np.ndarray) -> list[str]:
    """Return each node's path from the root as a string of ``L`` and ``R`` branches."""
    paths = [""] * len(tree)
    for split, left in zip(*find_split_nodes(tree)):
        paths[left], paths[left + 1] = paths[split] + "L", paths[split] + "R"
    return paths


def take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take elements along the last axis, skipping the slow bounds check. Indices must be valid."""
    return array.take(indices, axis=-1, mode="wrap")


def find_leaf_indices(tree: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches."""
    # Filled bottom-up: ``targets[i]`` holds the node each row would reach starting from node i.
    top_nodes = tree[:TOP_NODES].tolist()
    targets = list(np.arange(len(top_nodes), dtype=np.uint8))
    pending_depths = []
    scalar_type = matrix.dtype.type
    for index, (offset, feature, depth, threshold, *_) in reversed(
        list(enumerate(top_nodes))
    ):
        if index + offset >= len(top_nodes):
            pending_depths.append(depth)
        elif offset:
            left, right = targets[index + offset : index + offset + 2]
            target = targets[index] = (matrix[feature] >= scalar_type(threshold)).view(
                np.uint8
            )
            if left.ndim or right.ndim:
                target *= right - left
            target += left
    nodes = np.full(matrix.shape[1], targets[0], np.intp)
    return (
        _traverse_tree(tree, matrix, nodes, min(pending_depths))
        if pending_depths
        else nodes
    )


def _traverse_tree(
    tree: np.ndarray, matrix: np.ndarray, nodes: np.ndarray, depth: int
) -> np.ndarray:
    """Route rows from ``nodes`` to leaves. No starting split may be shallower than ``depth``."""
    values = matrix.ravel()
    row_indices = np.arange(matrix.shape[1])
    feature_offsets = tree["feature"].astype(np.intp) * len(row_indices)
    left_children = np.arange(len(tree)) + tree["offset"]
    thresholds = tree["threshold"].copy()
    for _ in range(depth, tree["depth"].max()):
        flat_indices = take_unchecked(feature_offsets, nodes)
        flat_indices += row_indices
        goes_right = take_unchecked(values, flat_indices) >= take_unchecked(
            thresholds, nodes
        )
        nodes = take_unchecked(left_children, nodes)
        nodes += goes_right
    return nodes


def update_margins(
    margins: np.ndarray, trees: Sequence[np.ndarray], matrix: np.ndarray
) -> None:
    """Add the leaf values of each class's tree to that class's ``margins``, in place."""
    for margin, tree in zip(margins, trees):
        margin += take_unchecked(tree["value"], find_leaf_indices(tree, matrix))


def softmax(margins: np.ndarray) -> np.ndarray:
    weights = margins - margins.max(axis=0)
    np.exp(weights, out=weights)
    weights /= weights.sum(axis=0)
    return weights


def predict_class(scores: np.ndarray) -> np.ndarray:
    """Return the index of each row's highest-scoring class. Ties go to the last class."""
    is_best = (scores == scores.max(axis=0)) | np.isnan(scores)
    class_indices = np.arange(len(scores), dtype=np.min_scalar_type(len(scores)))
    return (is_best * class_indices[:, np.newaxis]).max(axis=0).astype(np.intp)
