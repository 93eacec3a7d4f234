"""Frequency tables. Each scans its input once and aggregates map-side before shuffling."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playcast.functions.binning import histogram_bins
from playcast.functions.combine import named_struct
from playcast.operators.prepare import to_long


def count_by(
    rows: DataFrame, keys: Sequence[Column | str], count_col: str = "n"
) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias(count_col))


def value_counts(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each ``value`` per ``stat``, as ``n``."""
    return count_by(to_long(rows, measures, by), ["stat", *by, "value"])


def class_mix(rows: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each class's count ``n`` and ``share`` of its group.

    The window runs after aggregation, so each of its partitions has only one row per class.
    """
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*by))
    return count_by(rows, [*by, label]).withColumn("share", share)


def class_counts(label: str, classes: Sequence[str]) -> list[Column]:
    """Return an ``n_<class>`` count aggregate for each class. Absent classes count as 0."""
    return [F.count_if(F.col(label) == name).alias(f"n_{name}") for name in classes]


def cross_tabulate(
    rows: DataFrame, measures: Sequence[str], label: str, classes: Sequence[str]
) -> DataFrame:
    """Return one row per ``stat`` and ``value``, with a count column for each class."""
    long_df = to_long(rows, measures, [label])
    return long_df.groupBy("stat", "value").agg(*class_counts(label, classes))


def count_values(rows: DataFrame, column: str, requested: Sequence[str]) -> DataFrame:
    """Count each value in a column, including a zero count for absent ``requested`` values."""
    requested_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(requested))).alias(column), F.lit(0).alias("weight")
    )
    return (
        rows.select(column, F.lit(1).alias("weight"))
        .unionByName(requested_df)
        .groupBy(column)
        .agg(
            F.coalesce(F.col(column).isin(*requested), F.lit(False)).alias(
                "is_requested"
            ),
            F.sum("weight").alias("n_rows"),
        )
    )


def histograms(rows: DataFrame, breaks: Mapping[str, Sequence[float]]) -> DataFrame:
    """Return the count and density per bin for each column in ``breaks``, including empty bins.

    Values outside a column's bin range are counted in ``n_outside`` and excluded from the density.
    """
    bins = []
    for name, edges in breaks.items():
        is_in_range = F.col(name).between(edges[0], edges[-1])
        edge_type = (
            "bigint" if all(isinstance(edge, int) for edge in edges) else "double"
        )
        for low, high, is_in_bin in histogram_bins(F.col(name), edges):
            n = F.count_if(is_in_bin)
            bins.append(
                named_struct(
                    stat=F.lit(name),
                    bin_low=F.lit(low).cast(edge_type),
                    bin_high=F.lit(high).cast(edge_type),
                    n=n,
                    density=F.try_divide(n / (high - low), F.count_if(is_in_range)),
                    n_outside=F.count_if(~is_in_range),
                )
            )
    return rows.agg(F.array(*bins).alias("bins")).select(F.inline("bins"))


def cumulative_filters(filters: Mapping[str, Column]) -> dict[str, Column]:
    """Combine each filter condition with all preceding conditions using AND."""
    return dict(zip(filters, accumulate(filters.values(), operator.and_)))


def funnel_counts(
    rows: DataFrame, flows: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Count the rows matching each ``stage`` condition of each ``flow``, as ``n_rows``."""
    stages = [
        named_struct(flow=F.lit(flow), stage=F.lit(stage), n_rows=F.count_if(condition))
        for flow, conditions in flows.items()
        for stage, condition in conditions.items()
    ]
    return rows.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))
