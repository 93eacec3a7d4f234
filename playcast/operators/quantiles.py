"""Exact quartiles and box plots.

Spark's exact ``percentile`` collects a group's distinct values in one task's memory. These
operators instead count each value and derive the quantiles from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.operators.counting import value_counts
from playcast.operators.ordering import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_COLUMNS = ("n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers")

# Tukey's fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def ranked_values(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative counts to :func:`value_counts` output for :func:`exact_quantile`.

    Null and NaN values are dropped.
    """
    return running_totals(
        counts.filter(is_number(F.col("value"))), ["value"], ["n"], ["stat", *by]
    )


def is_number(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def exact_quantile(p: float) -> Column:
    """Aggregate :func:`ranked_values` to the interpolated value at rank ``1 + (n - 1) p``."""

    def quantile_rank(n_total: Column) -> Column:
        return 1 + (n_total - 1) * p

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("n_so_far") >= rank, F.col("value"))).cast("double")

    lower = value_at_rank(F.floor(quantile_rank(F.col("n_total"))))
    upper = value_at_rank(F.ceil(quantile_rank(F.col("n_total"))))
    interpolated = lower + (quantile_rank(F.max("n_total")) % 1) * (upper - lower)
    return F.when(lower == upper, lower).otherwise(interpolated)


def exact_quartiles() -> list[Column]:
    return [exact_quantile(p).alias(name) for name, p in QUARTILES.items()]


def is_within_fences(value: Column, q1: Column, q3: Column) -> Column:
    margin = IQR_MULTIPLIER * (q3.cast("double") - q1)
    return value.between(q1 - margin, q3 + margin)


def boxplots(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``BOX_COLUMNS`` per group and measure, with the measure name in ``stat``.

    Quartiles are joined to the value counts rather than the input rows, so large groups stay cheap.
    """
    ranked = ranked_values(value_counts(rows, measures, by), by)
    group_key = F.struct("stat", *by).alias("_group")
    is_inlier = is_within_fences(F.col("value"), F.col("q1"), F.col("q3"))
    return (
        ranked.select(group_key, "value", "n")
        .join(ranked.groupBy(group_key).agg(*exact_quartiles()), "_group")
        .groupBy("_group", *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
        .select("_group.*", *BOX_COLUMNS)
    )
