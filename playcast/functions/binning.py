"""Numeric binning: named tiers, histogram bins and split thresholds."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tier:
    """A named range that starts where the previous tier ends.

    The upper bound is either ``up_to`` (inclusive) or ``below`` (exclusive). If neither is set, the
    tier covers all remaining values.
    """

    name: str
    up_to: float | None = None
    below: float | None = None

    def reaches(self, value: Column) -> Column:
        if self.up_to is not None:
            return value <= self.up_to
        if self.below is not None:
            return value < self.below
        return value.isNotNull() & ~F.isnan(value)


def assign_tier(value: Column, tiers: Sequence[Tier]) -> Column:
    """Return the name of the first match in the ascending ``tiers``, or null for null input."""
    return F.coalesce(*(F.when(tier.reaches(value), tier.name) for tier in tiers))


def histogram_bins(
    value: Column, breaks: Sequence[float]
) -> list[tuple[float, float, Column]]:
    """Return each bin's edges and predicate. The first bin is ``[a, b]``, the rest ``(a, b]``."""
    return [
        (
            low,
            high,
            (value >= low if low == breaks[0] else value > low) & (value <= high),
        )
        for low, high in pairwise(breaks)
    ]


def split_threshold(low: Column, high: Column) -> Column:
    """Return a finite threshold in ``(low, high]``, using the midpoint where possible."""
    midpoint = low / 2 + high / 2
    return F.least(
        F.when(midpoint > low, midpoint).otherwise(high), F.lit(sys.float_info.max)
    )
