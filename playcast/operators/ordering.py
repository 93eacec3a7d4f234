"""Row numbers, running totals and top-N rows, without sorting a whole table in one task.

An unpartitioned or heavily skewed window runs in a single task. These operators range-partition
the rows, compute within each partition, and add an offset from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcast.workspace import checkpoint

# The largest group that a plain window may sort in one task.
MAX_WINDOW_ROWS = 1_000_000

Order = Sequence[Column | str]


def top_n_rows(
    df: DataFrame, order_by: Order, n: int, output_column: str = "row_no"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1. Each task keeps only its top n."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(output_column), "*")


def with_row_number(
    df: DataFrame, order_by: Order, output_column: str = "row_no"
) -> DataFrame:
    """Sort all rows and number them consecutively from 1, shuffling them once.

    Ties are broken by source partition ID, so even duplicate rows are spread across several range
    partitions.
    """
    partitioned = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_range"))
    offsets = partitioned.groupBy("_range").agg(
        (cumulative_count - F.max("_serial")).alias("_shift")
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        (F.col("_serial") + F.col("_shift")).alias(output_column), *df.columns
    )


def running_totals(
    df: DataFrame,
    order_by: Order,
    sum_columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    with_next: str | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and the group total ``<column>_total``.

    ``order_by`` must be unique within a group, and ``sum_columns`` must not contain nulls. If rows
    ascend by the column ``with_next``, its value in the next row is added as ``<with_next>_next``.
    Pass an upper bound on group size as ``largest_group`` to skip range partitioning when the
    bound is at most ``MAX_WINDOW_ROWS``.
    """
    if largest_group is not None and largest_group <= MAX_WINDOW_ROWS:
        return _windowed_totals(df, order_by, sum_columns, by, with_next)

    # Range boundaries are sampled, so checkpoint to give both uses below the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    if partitioned.rdd.getNumPartitions() <= 1:
        return _windowed_totals(
            partitioned.drop("_range"), order_by, sum_columns, by, with_next
        )

    min_exprs = [F.min(with_next).alias(with_next)] if with_next else []
    sum_exprs = [F.sum(name).alias(name) for name in sum_columns]
    partition_sums = partitioned.groupBy(*by, "_range").agg(*sum_exprs, *min_exprs)
    # A struct join key makes the join null-safe on the grouping columns.
    join_key = F.struct(*by, "_range").alias("_part")
    cumulative_sums = _windowed_totals(
        partition_sums, ["_range"], sum_columns, by, with_next
    )
    partition_lookup = cumulative_sums.select(join_key, F.struct("*").alias("_all"))
    joined = partitioned.select("*", join_key).join(partition_lookup, "_part")

    partition_stats = F.col("_all")
    global_columns = {}
    for name in sum_columns:
        running_column = f"{name}_so_far"
        global_columns[running_column] = (
            partition_stats[running_column]
            - partition_stats[name]
            + F.col(running_column)
        )
        global_columns[f"{name}_total"] = partition_stats[f"{name}_total"]
    if with_next:
        global_columns[f"{with_next}_next"] = F.coalesce(
            f"{with_next}_next", partition_stats[f"{with_next}_next"]
        )
    local_totals = _windowed_totals(joined, order_by, sum_columns, ["_part"], with_next)
    return local_totals.withColumns(global_columns).drop("_range", "_part", "_all")


def _windowed_totals(
    df: DataFrame,
    order_by: Order,
    sum_columns: Sequence[str],
    by: Sequence[str],
    with_next: str | None,
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"{name}_so_far")
            for name in sum_columns
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_columns),
        *(
            [F.lead(with_next).over(window).alias(f"{with_next}_next")]
            if with_next
            else []
        ),
    )
