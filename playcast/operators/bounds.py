"""Collect or broadcast a table only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from playcast.functions.combine import sum_columns
from playcast.workspace import checkpoint

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 << 20
N_SALTS = 32

# Estimated size of one value in a row or hash table, excluding string contents.
FIELD_BYTES = 16


def estimate_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated in-memory size in bytes. This runs a full scan."""
    lengths = [
        F.coalesce(F.octet_length(df[index].cast("string")), F.lit(0)).cast("long")
        for index, field in enumerate(df.schema)
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = sum_columns([F.lit(FIELD_BYTES * len(df.columns)), *lengths])
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows, n_bytes or 0


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return rows


def join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table that is unique on ``join_key``, broadcasting it if small enough.

    A larger table is replicated once per salt, which spreads a skewed key across that many tasks.
    Streaming queries need this because Spark doesn't apply skew join optimisation to them.
    """
    checkpointed_df = checkpoint(lookup_df)
    n_rows, n_bytes = estimate_size(checkpointed_df)
    if n_rows <= BROADCAST_ROWS and n_bytes <= BROADCAST_BYTES:
        return df.join(F.broadcast(checkpointed_df), join_key, "left")
    salted_df = df.withColumn("_salt", F.spark_partition_id() % N_SALTS)
    replicated_df = checkpointed_df.withColumn(
        "_salt", F.explode(F.lit(list(range(N_SALTS))))
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")
