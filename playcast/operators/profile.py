"""Profile the columns of a table: types, nulls, categorical levels and numeric summaries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playcast.functions.parsing import quoted
from playcast.operators.counting import count_by, value_counts
from playcast.operators.quantiles import exact_quartiles, ranked_values
from playcast.sources.tables import create_small_dataframe


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return each column's ``column_name``, 1-based ``ordinal`` and ``data_type``."""
    columns = [
        (name, index + 1, dtype) for index, (name, dtype) in enumerate(rows.dtypes)
    ]
    schema = "column_name string, ordinal int, data_type string"
    return create_small_dataframe(rows.sparkSession, columns, schema)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Extend :func:`describe_schema` with exact ``n_rows``, ``n_null`` and ``n_distinct`` counts.

    Columns of the same type are counted together in long format. Every column is still read once,
    and the shuffled rows are far narrower than with one ``count_distinct`` per column.
    """
    columns_by_type: dict[str, list[str]] = {}
    for name, dtype in rows.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    stats = reduce(
        DataFrame.union,
        (_compute_column_counts(rows, columns) for columns in columns_by_type.values()),
    )
    return describe_schema(rows).join(stats, "column_name", "left").fillna(0)


def _compute_column_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    exploded = rows.select(
        F.posexplode(F.array(*map(quoted, columns))).alias("place", "value")
    )
    return (
        count_by(exploded, exploded.columns)
        .groupBy(F.get(F.lit(columns), "place").alias("column_name"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_null"),
            F.count("value").alias("n_distinct"),
        )
    )


def summarize(
    rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Compute summary statistics, with one ``value`` per ``column_name`` and ``statistic``.

    Reports min, max, exact quartiles and mean for numeric columns, and a count per level for
    categorical columns.
    """
    value = F.col("value").cast("double")
    numeric_stats = (
        ranked_values(value_counts(rows, numeric))
        .groupBy(F.col("stat").alias("column_name"))
        .agg(
            F.min(value).alias("min"),
            *exact_quartiles(),
            (F.sum(value * F.col("n")) / F.sum("n")).alias("mean"),
            F.max(value).alias("max"),
        )
        .unpivot("column_name", None, "statistic", "value")
    )
    if not categorical:
        return numeric_stats
    categorical_df = rows.select(*(F.col(name).cast("string") for name in categorical))
    level_counts = value_counts(categorical_df, categorical).filter(
        F.col("value").isNotNull()
    )
    return numeric_stats.union(
        level_counts.select("stat", F.concat(F.lit("count_"), "value"), "n")
    )
