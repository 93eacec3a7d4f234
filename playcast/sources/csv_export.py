"""Write CSV files with headers that round-trip losslessly, optionally sorted by key.

An export overwrites an earlier one from the same application. It fails if the folder contains any
other files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playcast.operators.ordering import running_totals
from playcast.sources.file_system import (
    reserve_output_folder,
    set_mtimes_in_name_order,
    list_names,
)
from playcast.workspace import checkpoint

DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads unquoted empty fields and its null marker as null. The default marker is the empty
# string, which would turn "" into null too.
UNUSED_NULL_MARKER = uuid.uuid4().hex

# Multiline CSV files aren't splittable (one task reads each file), so limit their size.
ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, folder: str, rows_per_file: int | None = ROWS_PER_FILE
) -> None:
    """Write ``df`` to ``folder``, encoding nulls as empty fields and empty strings as ``""``."""
    writer = df.write.options(**DIALECT, maxRecordsPerFile=rows_per_file or 0)
    writer.csv(folder, mode=reserve_output_folder(df.sparkSession, folder))


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any record that doesn't match ``schema``."""
    return spark.read.options(**DIALECT).csv(
        folder,
        schema=schema,
        multiLine=True,
        nullValue=UNUSED_NULL_MARKER,
        mode="FAILFAST",
    )


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back."""
    write_csv(df, folder)
    return read_export(df.sparkSession, folder, df.schema)


def write_sorted_csv(
    df: DataFrame,
    folder: str,
    key: str,
    rows_per_file: int = ROWS_PER_FILE,
    min_files: int = 1,
) -> None:
    """Write ``df`` to ``folder`` sorted by ``key``, in files of about ``rows_per_file`` rows.

    The file count scales with the row count, and a skewed key spans several files even if its rows
    are all duplicates. File names follow key order, and a file stream reads them in that order.
    """
    n_files = max(min_files, math.ceil(df.count() / rows_per_file))
    # Range partitioning reads its input twice (once to sample), so checkpoint to keep IDs stable.
    with_ids = checkpoint(df.select(F.struct("*"), F.monotonically_increasing_id()))
    sort_keys = F.col("row")[key], "serial"
    partitioned = with_ids.toDF("row", "serial").repartitionByRange(n_files, *sort_keys)
    write_csv(
        partitioned.sortWithinPartitions(*sort_keys).select("row.*"),
        folder,
        rows_per_file=None,
    )
    set_mtimes_in_name_order(df.sparkSession, folder)


def write_ordered_shards(
    df: DataFrame,
    folder: str,
    key: str,
    n_shards: int,
    secondary_keys: Sequence[str] = (),
) -> None:
    """Write ``df`` to at most ``n_shards`` files, globally sorted by ``key`` in file name order.

    Rows with the same key stay in one file. Boundaries use exact counts rather than sampling, so no
    file exceeds an even split by more than one key's rows. A file stream reads the files in order.
    """
    boundaries = _compute_shard_boundaries(df, key, n_shards)
    lower_bounds = F.filter(
        F.array(*map(F.lit, boundaries)), lambda bound: bound <= F.col(key)
    )
    shards = df.repartitionById(len(boundaries) + 1, F.size(lower_bounds))
    write_csv(
        shards.sortWithinPartitions(key, *secondary_keys), folder, rows_per_file=None
    )
    set_mtimes_in_name_order(df.sparkSession, folder)


def read_shards(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read :func:`write_ordered_shards` output, adding 0-based ``shard_no`` and 1-based ``row_no``.

    Each file is written and read by a single task, so numbering needs no shuffle or checkpoint.
    """
    # Spark's IDs hold the partition ID in the upper bits and the row index in the lower 33 bits.
    row_no = F.monotonically_increasing_id() % 2**33 + 1
    shards = (
        read_export(spark, f"{folder}/{name}", schema).select(
            F.lit(shard_no).alias("shard_no"), row_no.alias("row_no"), "*"
        )
        for shard_no, name in enumerate(list_names(spark, folder))
    )
    return reduce(DataFrame.union, shards)


def _compute_shard_boundaries(df: DataFrame, key: str, n_shards: int) -> list:
    """Return the start key of every shard except the first (fewer than ``n_shards`` values)."""
    key_counts = running_totals(
        df.groupBy(key).agg(F.count("*").alias("size")), [key], ["size"]
    )
    shard = F.floor(
        (F.col("size_so_far") - F.col("size")) * n_shards / F.col("size_total")
    )
    boundaries = key_counts.groupBy(shard.alias("shard")).agg(F.min(key).alias("start"))
    return [row.start for row in boundaries.filter(F.col("shard") > 0).collect()]
