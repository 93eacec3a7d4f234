"""Sparse histograms of gradient statistics by feature, node and bin.

Histograms are additive, so tasks build them for their own rows and Spark merges them. Only
non-empty cells are stored, since the many small nodes of a deep tree leave most bins empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from playcast.models.boosting.trees import take_unchecked

# Indices of the statistics. In second-order boosting, the curvature (Hessian) is also the weight.
GRADIENT, WEIGHT, CURVATURE = 0, 1, -1

# A cell ID packs the feature index, followed by this many bits each for the node slot and the bin.
FIELD_BITS = 24

# Above this many possible cells per row, sort-based aggregation is faster than a dense array.
DENSE_CELLS_PER_ROW = 8

# Maximum dense cells that a task holds per feature and tree while accumulating blocks.
MAX_DENSE_CELLS = 1 << 21

# Features are bundled while their joint histogram meets this size limit and minimum rows per cell.
MAX_JOINT_CELLS = 1 << 17
ROWS_PER_JOINT_CELL = 8


class Histogram(NamedTuple):
    """Sorted cell IDs and their sums, with shape ``(n_statistics, n_cells)``.

    A node is identified by its slot, which is its index among the requested nodes.
    """

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Histogram]) -> Histogram:
        return cls(*(np.concatenate(arrays, axis=-1) for arrays in zip(*parts)))

    @classmethod
    def merged(cls, parts: Iterable[Histogram]) -> Histogram:
        """Sum partial histograms, dropping cells whose weights cancel out."""
        cells, sums = cls.joined(parts)
        # A stable sort takes advantage of runs that are already sorted.
        order = cells.argsort(kind="stable")
        cells = take_unchecked(cells, order)
        is_first = np.diff(cells, prepend=-1) > 0
        indices, sums = _sum_by_index(
            is_first.cumsum() - 1, take_unchecked(sums, order), len(cells)
        )
        return cls(
            take_unchecked(cells, take_unchecked(np.flatnonzero(is_first), indices)),
            sums,
        )

    def moved(self, target_slots: np.ndarray) -> Histogram:
        """Remap each slot's cells to its target slot, dropping those with a negative target.

        Unless the targets are ascending, the result is only valid as input to :meth:`merged`.
        """
        slots = decode_cells(self.cells)[1]
        target_slots = take_unchecked(target_slots, slots)
        indices = np.flatnonzero(target_slots >= 0)
        cells = self.cells + (target_slots - slots << FIELD_BITS)
        return Histogram(
            take_unchecked(cells, indices), take_unchecked(self.sums, indices)
        )

    def with_ancestors(self, parent_slots: np.ndarray) -> Histogram:
        """Roll sums up to include ancestor nodes, given each slot's parent slot (-1 for none)."""
        levels = [self]
        while len((parent_level := levels[-1].moved(parent_slots)).cells):
            levels.append(Histogram.merged([parent_level]))
        return Histogram.merged(levels) if len(levels) > 1 else self

    def stripes(self, slot_to_stripe: np.ndarray) -> list[Histogram]:
        """Partition the histogram into stripes, keeping each node's cells together."""
        if (n_stripes := slot_to_stripe.max() + 1) == 1:
            return [self]
        cell_stripes = take_unchecked(slot_to_stripe, decode_cells(self.cells)[1])
        indices = (
            np.flatnonzero(cell_stripes == stripe) for stripe in range(n_stripes)
        )
        return [
            Histogram(take_unchecked(self.cells, idx), take_unchecked(self.sums, idx))
            for idx in indices
        ]


def decode_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack cell IDs into feature, slot and bin indices."""
    mask = (1 << FIELD_BITS) - 1
    return cells >> 2 * FIELD_BITS, cells >> FIELD_BITS & mask, cells & mask


def row_statistics(
    probability: np.ndarray,
    n_positive: np.ndarray,
    n_rows: np.ndarray,
    second_order: bool,
) -> np.ndarray:
    """Compute gradient statistics for groups of ``n_rows`` rows, ``n_positive`` in the class."""
    statistics = np.empty((2 if second_order else 3, len(probability)))
    statistics[WEIGHT], statistics[GRADIENT] = n_rows, n_positive
    expected = statistics[WEIGHT] * probability
    hessian = statistics[CURVATURE]
    np.subtract(expected, statistics[GRADIENT], out=statistics[GRADIENT])
    np.subtract(1, probability, out=hessian)
    hessian *= expected
    if second_order:
        hessian *= 2
    return statistics


def quantize_statistics(statistics: np.ndarray, total_rows: int) -> np.ndarray:
    """Quantize statistics in place to the smallest step at which float64 sums are exact.

    This makes sums order-independent, so models are reproducible across clusters.
    """
    step = math.ulp(2.0 * total_rows)
    statistics *= 1 / step
    np.rint(statistics, out=statistics)
    np.maximum(statistics[CURVATURE], 1, out=statistics[CURVATURE])
    statistics *= step
    return statistics


class BinnedRows:
    """Per-feature ``bins`` for a set of rows, with joint bins cached for reuse across trees."""

    def __init__(self, bins: np.ndarray, widths: np.ndarray) -> None:
        self.bins = bins
        self.widths = widths
        self._joint = {}

    def joint_bins(self, bundle: tuple[int, ...]) -> np.ndarray:
        if bundle not in self._joint:
            min_dtype = np.min_scalar_type(self.widths.take(bundle).prod())
            joint = self.bins[bundle[0]].astype(min_dtype)
            for feature in bundle[1:]:
                joint *= int(self.widths[feature])
                joint += self.bins[feature]
            self._joint[bundle] = joint
        return self._joint[bundle]


class HistogramAccumulator:
    """Accumulate the histogram of ``n_slots`` nodes, block by block, over about ``n_rows`` rows.

    Features with few bins are bundled. Each row is added once per bundle to a joint histogram,
    whose marginals are the per-feature sums. Two statistics are packed into a complex number and
    added in one operation. Slot ``n_slots`` is a sentinel for rows outside all of the nodes.
    """

    def __init__(
        self, n_slots: int, widths: np.ndarray, features: Sequence[int], n_rows: int
    ) -> None:
        self.n_slots, self.widths = n_slots, widths
        max_width = min(DENSE_CELLS_PER_ROW * n_rows, MAX_DENSE_CELLS) // n_slots
        self.sparse = [feature for feature in features if widths[feature] > max_width]
        self.bundles = bundle_features(
            {
                feature: int(widths[feature])
                for feature in features
                if widths[feature] <= max_width
            },
            min(n_rows // ROWS_PER_JOINT_CELL, MAX_JOINT_CELLS) // n_slots,
        )
        self._tables: dict[tuple[int, ...], list[np.ndarray]] = {}
        self._sparse_rows: list[tuple[np.ndarray, ...]] = []

    def add(
        self,
        rows: BinnedRows,
        row_indices: np.ndarray | None,
        slots: np.ndarray,
        statistics: np.ndarray,
    ) -> None:
        """Add the rows at ``row_indices`` (all rows if None), given their slots and statistics."""
        packed = np.empty(len(slots), np.complex128)
        packed.real, packed.imag = statistics[:2]
        stat_arrays = [packed, *statistics[2:]]
        for bundle, width in self.bundles.items():
            if bundle not in self._tables:
                size = (self.n_slots + 1) * width
                self._tables[bundle] = [
                    np.zeros(size, values.dtype) for values in stat_arrays
                ]
            joint = rows.joint_bins(bundle)
            cell_indices = slots * width
            cell_indices += (
                joint if row_indices is None else take_unchecked(joint, row_indices)
            )
            for table, values in zip(self._tables[bundle], stat_arrays):
                np.add.at(table, cell_indices, values)
        if self.sparse and len(active := np.flatnonzero(slots < self.n_slots)):
            bins = take_unchecked(
                rows.bins,
                active if row_indices is None else take_unchecked(row_indices, active),
            )
            self._sparse_rows.append(
                (
                    bins,
                    take_unchecked(statistics, active),
                    take_unchecked(slots, active),
                )
            )

    def total(self) -> Histogram | None:
        """Return the accumulated histogram, or None if no row belonged to any of the nodes."""
        parts = [part for bundle in self._tables for part in self._margins(bundle)]
        if self._sparse_rows:
            rows = [
                np.concatenate(arrays, axis=-1) for arrays in zip(*self._sparse_rows)
            ]
            parts += [
                build_histogram(*rows, self.widths, [feature])
                for feature in self.sparse
            ]
        if not any(len(part.cells) for part in parts):
            return None
        return Histogram.joined(sorted(parts, key=lambda part: part.cells[0]))

    def _margins(self, bundle: tuple[int, ...]) -> Iterator[Histogram]:
        tables = [table[: -self.bundles[bundle]] for table in self._tables[bundle]]
        for feature in bundle:
            width, marginals = int(self.widths[feature]), tables
            if feature != bundle[-1]:
                cubes = [table.reshape(self.n_slots, width, -1) for table in tables]
                marginals, tables = (
                    [cube.sum(axis).ravel() for cube in cubes] for axis in (2, 1)
                )
            occupied = np.flatnonzero(marginals[0].imag > 0)
            packed, *extra_stats = (
                take_unchecked(marginal, occupied) for marginal in marginals
            )
            sums = np.array([packed.real, packed.imag, *extra_stats])
            yield Histogram(_encode_cells(occupied, feature, width), sums)


def bundle_features(
    widths: dict[int, int], max_width: int
) -> dict[tuple[int, ...], int]:
    """Greedily bundle features, fewest bins first, and map each bundle to its joint bin count."""
    bundles, bundle = {}, ()
    for feature in sorted(widths, key=widths.get):
        if bundle and bundles[bundle] * widths[feature] > max_width:
            bundle = ()
        width = bundles.pop(bundle, 1) * widths[feature]
        bundle = (*bundle, feature)
        bundles[bundle] = width
    return bundles


def _encode_cells(indices: np.ndarray, feature: int, width: int) -> np.ndarray:
    """Convert flat ``indices`` in a feature's table (``width`` bins per slot) to cell IDs."""
    return (
        indices
        + indices // width * ((1 << FIELD_BITS) - width)
        + (feature << 2 * FIELD_BITS)
    )


def build_histogram(
    bins: np.ndarray,
    statistics: np.ndarray,
    slots: np.ndarray,
    widths: np.ndarray,
    features: Sequence[int],
) -> Histogram:
    """Sum row statistics by feature, node slot and bin. ``features`` must be in ascending order."""
    parts, n_slots = [], slots.max() + 1
    for feature in features:
        width = int(widths[feature])
        indices, sums = _sum_by_index(
            slots * width + bins[feature], statistics, n_slots * width
        )
        parts.append(Histogram(_encode_cells(indices, feature, width), sums))
    return Histogram.joined(parts)


def _sum_by_index(
    indices: np.ndarray, statistics: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct indices and the summed statistics for each."""
    if n_cells > DENSE_CELLS_PER_ROW * len(indices):
        occupied, indices = np.unique(indices, return_inverse=True)
        return occupied, np.array(
            [np.bincount(indices, values) for values in statistics]
        )
    sums = [np.bincount(indices, values) for values in statistics]
    occupied = np.flatnonzero(sums[WEIGHT] > 0)
    return occupied, np.array(
        [take_unchecked(stat_sums, occupied) for stat_sums in sums]
    )
