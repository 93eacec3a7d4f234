"""Approximate profiles for high-cardinality columns whose values are too expensive to shuffle.

Each task aggregates its rows into fixed-size sketches. These are merged in two stages, so no single
task has to read a sketch from every other task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from playcast.functions.combine import named_struct
from playcast.functions.parsing import quoted
from playcast.operators.bounds import join_lookup
from playcast.operators.profile import describe_schema
from playcast.operators.quantiles import (
    BOX_COLUMNS,
    QUARTILES,
    is_number,
    is_within_fences,
)
from playcast.session import sql_settings

# At this size, a KLL sketch's rank error is within 0.04% with 99% confidence, and ranks are exact
# for up to this many values (Karnin, Lang and Liberty, 2016).
QUANTILE_SKETCH_SIZE = 8_000

# A theta sketch of 2^14 hashes is exact up to that cardinality, with 0.8% standard error above it.
DISTINCT_SKETCH_BITS = 14

MERGE_GROUPS = 512

# Above this many groups per task, Spark falls back from hash-based to sort-based aggregation.
HASH_AGGREGATE_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512"
}


def approximate_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``n_values`` and estimated ``n_distinct``.

    Duplicate values don't affect the estimate.
    """

    def build_aggregates(value: Column) -> dict[str, Column]:
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return {
            "n": F.count(value),
            "sketch": F.theta_sketch_agg(hashed, DISTINCT_SKETCH_BITS),
        }

    merged = F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    stats = (
        _partial_aggregates(df, df.columns, [], build_aggregates)
        .groupBy("stat")
        .agg(
            F.sum("n").alias("n_values"),
            F.theta_sketch_estimate(merged).alias("n_distinct"),
        )
    )
    return _left_join_to_column_names(df, stats).fillna(0)


def approximate_summary(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Compute each numeric column's exact count, min, max and mean, and approximate quartiles."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in numeric))
    return _left_join_to_column_names(
        numeric_df, _summaries(numeric_df, numeric, [])
    ).fillna(0, ["n"])


def approximate_boxplots(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute box plots from approximate quartiles. A second scan finds their exact whiskers."""
    group_key = F.struct(*by).alias("_group")
    group_quartiles = (
        _summaries(df, measures, by)
        .groupBy(group_key)
        .agg(
            *(
                F.max(F.when(F.col("stat") == name, F.struct(*QUARTILES))).alias(
                    f"_box_{name}"
                )
                for name in measures
            )
        )
    )

    def build_boxplot_struct(name: str) -> Column:
        value = _number_or_null(F.col(name))
        box = F.col(f"_box_{name}")
        inlier = F.when(is_within_fences(value, box["q1"], box["q3"]), value)
        quartiles = (F.max(box[quartile]) for quartile in QUARTILES)
        n = F.count(value)
        stats = (n, *quartiles, F.min(inlier), F.max(inlier), n - F.count(inlier))
        return named_struct(stat=F.lit(name), **dict(zip(BOX_COLUMNS, stats)))

    with sql_settings(df.sparkSession, HASH_AGGREGATE_SETTINGS):
        joined = join_lookup(
            df.select(group_key, *by, *measures), group_quartiles, "_group"
        )
    return (
        joined.groupBy(*by)
        .agg(F.array(*map(build_boxplot_struct, measures)).alias("boxes"))
        .select(*by, F.inline("boxes"))
        .filter(F.col("n") > 0)
        .select("stat", *by, *BOX_COLUMNS)
    )


def _summaries(df: DataFrame, measures: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute count, min, max, mean and non-interpolated quartiles per ``stat`` and group."""
    if all(isinstance(df.schema[name].dataType, IntegralType) for name in measures):
        dtype, sketch_agg, merge_agg = (
            "bigint",
            F.kll_sketch_agg_bigint,
            F.kll_merge_agg_bigint,
        )
        get_quantile = F.kll_sketch_get_quantile_bigint
    else:
        dtype, sketch_agg, merge_agg = (
            "double",
            F.kll_sketch_agg_double,
            F.kll_merge_agg_double,
        )
        get_quantile = F.kll_sketch_get_quantile_double

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "n": F.count(value),
            "total": F.sum(value.cast("double")),
            "low": F.min(value),
            "high": F.max(value),
            "sketch": sketch_agg(value, QUANTILE_SKETCH_SIZE),
        }

    numeric_df = df.withColumns(
        {name: _number_or_null(F.col(name)).cast(dtype) for name in measures}
    )
    merged = merge_agg("sketch", QUANTILE_SKETCH_SIZE)
    return (
        _partial_aggregates(numeric_df, measures, by, build_aggregates)
        .filter(F.col("n") > 0)
        .groupBy("stat", *by)
        .agg(
            F.sum("n").alias("n"),
            F.min("low").alias("min_value"),
            *(
                get_quantile(merged, F.lit(rank)).alias(name)
                for name, rank in QUARTILES.items()
            ),
            F.max("high").alias("max_value"),
            (F.sum("total") / F.sum("n")).alias("mean"),
        )
    )


def _partial_aggregates(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    build_aggregates: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Pre-aggregate to at most ``MERGE_GROUPS`` rows per group and column (named in ``stat``)."""
    structs = (
        named_struct(stat=F.lit(name), **build_aggregates(F.col(quoted(name))))
        for name in columns
    )
    return (
        df.withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(*by, "_merge_group")
        .agg(F.array(*structs).alias("records"))
        .select(*by, F.inline("records"))
    )


def _left_join_to_column_names(df: DataFrame, stats: DataFrame) -> DataFrame:
    column_names = describe_schema(df).select("column_name")
    return column_names.join(
        stats.withColumnRenamed("stat", "column_name"), "column_name", "left"
    )


def _number_or_null(value: Column) -> Column:
    return F.when(is_number(value), value)
