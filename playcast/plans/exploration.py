"""Exploratory analysis tables for the study's charts: how play types vary by game situation."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.football import (
    CLASSES,
    HISTOGRAM_BREAKS,
    LABEL,
    NUMERIC_COLUMNS,
    TEAM_RENAMES,
)
from playcast.operators.counting import (
    class_mix,
    cross_tabulate,
    histograms,
    value_counts,
)
from playcast.operators.ordering import top_n_rows
from playcast.operators.prepare import to_long, normalize_codes
from playcast.operators.profile import profile_columns, summarize
from playcast.operators.quantiles import boxplots
from playcast.operators.sketches import approximate_boxplots
from playcast.plans.datasets import LEVELS, STUDY_COLUMNS, read_study_rows, with_tiers
from playcast.plans.ingest import clean_study_files
from playcast.sources.csv_input import open_csv
from playcast.sources.tables import table_path, write_table, write_tables
from playcast.workspace import new_scratch_path

PREVIEW_ROWS = 6
CATEGORICAL = (LABEL, "down")
NUMERIC = tuple(name for name in STUDY_COLUMNS if name not in CATEGORICAL)

# The transform that builds each table from the study rows, regardless of their source.
TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "profile": profile_columns,
    "summary": partial(summarize, numeric=NUMERIC, categorical=CATEGORICAL),
    "class_shares": partial(class_mix, label=LABEL),
    "mix_by_down": partial(class_mix, label=LABEL, by=["down"]),
    "mix_by_yards": partial(
        cross_tabulate,
        measures=["ydstogo", "yardline_100"],
        label=LABEL,
        classes=CLASSES,
    ),
    "mix_by_tier": lambda plays: class_mix(with_tiers(plays), LABEL, by=list(LEVELS)),
    "value_counts": partial(value_counts, measures=NUMERIC_COLUMNS),
    "histograms": partial(histograms, breaks=HISTOGRAM_BREAKS),
    "boxplots_by_class": partial(boxplots, measures=NUMERIC_COLUMNS, by=[LABEL]),
    "boxplots_by_class_and_down": partial(
        boxplots, measures=NUMERIC_COLUMNS, by=[LABEL, "down"]
    ),
}


def explore(spark: SparkSession, study_csv: str, output_dir: str) -> DataFrame:
    """Clean the study's CSV files once, write all exploration tables, and return row counts."""
    plays = write_table(
        clean_study_files(open_csv(spark, study_csv)), output_dir, "study_plays"
    )
    written_tables = write_tables(
        {name: transform(plays) for name, transform in TABLES.items()}, output_dir
    )
    row_counts = (
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, table in {"study_plays": plays, **written_tables}.items()
    )
    return reduce(DataFrame.union, row_counts)


def study_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables for the archived study files and return their row counts."""
    output_dir = output_dir or new_scratch_path(spark, "exploration")
    return explore(spark, table_path(data_dir, "study_lines"), output_dir)


def head_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the study's first plays, ordered by ``play_id``."""
    plays = read_study_rows(spark, data_dir).select("play_id", *STUDY_COLUMNS)
    return top_n_rows(plays, ["play_id"], PREVIEW_ROWS)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min, max, exact quartiles and mean of numeric columns, and categorical counts."""
    return TABLES["summary"](read_study_rows(spark, data_dir))


def class_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportions of the four play types to show class imbalance."""
    return TABLES["class_shares"](read_study_rows(spark, data_dir))


def play_mix_by_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the play type distribution for each down."""
    return TABLES["mix_by_down"](read_study_rows(spark, data_dir))


def play_mix_by_yards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count play types by yards to a first down and by yards to the end zone."""
    return TABLES["mix_by_yards"](read_study_rows(spark, data_dir))


def tier_play_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the play type distribution by down, distance tier and score tier.

    Used to evaluate the tiers as predictors.
    """
    return TABLES["mix_by_tier"](read_study_rows(spark, data_dir))


def measure_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unbinned distributions of time remaining, distance, field position and score."""
    return TABLES["value_counts"](read_study_rows(spark, data_dir))


def histogram_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of distance and score with uneven bins, for choosing tiers."""
    return TABLES["histograms"](read_study_rows(spark, data_dir))


def boxplot_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plots of the four measures by play type."""
    return TABLES["boxplots_by_class"](read_study_rows(spark, data_dir))


def boxplot_by_class_and_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plots of the four measures by play type and down."""
    return TABLES["boxplots_by_class_and_down"](read_study_rows(spark, data_dir))


def approx_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plots from approximate quartiles by offensive team and play type."""
    plays = read_study_rows(spark, data_dir).filter(F.col("posteam").isNotNull())
    normalized = normalize_codes(plays, ["posteam"], TEAM_RENAMES)
    return approximate_boxplots(normalized, NUMERIC_COLUMNS, by=["posteam", LABEL])


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the study's four measures to long format, for charts faceted by measure."""
    id_columns = [
        name for name in ("play_id", *STUDY_COLUMNS) if name not in NUMERIC_COLUMNS
    ]
    return to_long(read_study_rows(spark, data_dir), NUMERIC_COLUMNS, keep=id_columns)
