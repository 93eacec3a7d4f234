"""Helpers for collision-free temporary columns and materialized tables with size statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.operators.bounds import BROADCAST_BYTES, estimate_size
from playcast.workspace import checkpoint

PARTITION_BYTES = 16 << 20


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a column name that is not already in ``rows`` (case-insensitive)."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row. Limited to one per ``select``.

    Spark inlines a regular column's expression wherever a downstream filter references it, but
    cannot inline the output of a generator.
    """
    return F.explode(F.array(expr))


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column wrapped in :func:`evaluate_once`."""
    return rows.withColumn(name, evaluate_once(expr))


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame checkpointed to shared storage and coalesced according to its size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> MaterializedTable:
        rows = checkpoint(df)
        n_rows, n_bytes = estimate_size(rows)
        return cls(rows.coalesce(_estimate_partitions(n_bytes)), n_rows, n_bytes)

    @property
    def n_partitions(self) -> int:
        return _estimate_partitions(self.n_bytes)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast threshold.

        Otherwise both sides of the join are shuffled, and adaptive query execution handles skew.
        """
        return F.broadcast(self.rows) if self.n_bytes <= BROADCAST_BYTES else self.rows

    def updated(self, df: DataFrame) -> MaterializedTable:
        """Checkpoint a new version with the same keys and columns, reusing the size statistics."""
        return replace(self, rows=checkpoint(df).coalesce(self.n_partitions))


def _estimate_partitions(n_bytes: int) -> int:
    return max(1, math.ceil(n_bytes / PARTITION_BYTES))
