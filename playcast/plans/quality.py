"""Data quality jobs that profile the archive before model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.football import (
    ARCHIVE_TYPES,
    CLASSES,
    FEED_FEATURES,
    FEED_COLUMN_RENAMES,
    GAME_IDS_PER_SEASON,
    HOLDOUT_START,
    HISTORY_START,
    LABEL,
    TEAM_RENAMES,
)
from playcast.functions.codes import replace_values
from playcast.operators.counting import (
    count_values,
    count_by,
    funnel_counts,
    cumulative_filters,
)
from playcast.operators.ordering import with_row_number
from playcast.operators.prepare import TEST, TRAIN, is_complete, to_long
from playcast.operators.profile import profile_columns
from playcast.operators.sketches import approximate_distinct_counts, approximate_summary
from playcast.plans.datasets import (
    read_archive,
    as_feed_records,
    modelling_filters,
    study_filters,
)

NUMERIC_COLUMNS = (
    "game_id",
    "half_seconds_remaining",
    "ydstogo",
    "yardline_100",
    "yards_gained",
    "wind_speed",
    "posteam_timeouts_remaining",
    "score_differential",
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, null count and exact distinct count of each archive column."""
    return profile_columns(read_archive(spark, data_dir))


def approx_column_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count, for data too large to shuffle for an exact count."""
    return approximate_distinct_counts(read_archive(spark, data_dir))


def approx_summary_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and approximate quartiles of the archive's numeric columns."""
    return approximate_summary(read_archive(spark, data_dir), NUMERIC_COLUMNS)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning step for the study and forest datasets."""
    forest_columns = (
        name
        for name in ARCHIVE_TYPES
        if FEED_COLUMN_RENAMES.get(name, name) in FEED_FEATURES
    )
    forest_filters = {
        **modelling_filters(HISTORY_START),
        "complete": is_complete(forest_columns),
    }
    funnels = {
        "study": _funnel_stages(study_filters()),
        "forest": _funnel_stages(forest_filters),
    }
    return funnel_counts(read_archive(spark, data_dir), funnels)


def _funnel_stages(filters: dict[str, Column]) -> dict[str, Column]:
    stages = cumulative_filters({"raw": F.lit(True), **filters})
    passes_filters = stages["complete"]
    game_id = F.col("game_id")
    return stages | {
        TRAIN: passes_filters & (game_id < HOLDOUT_START),
        TEST: passes_filters & (game_id > HOLDOUT_START),
        "unassigned": passes_filters & (game_id == HOLDOUT_START),
    }


def play_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw label value, to detect a class filter that matches nothing."""
    return count_values(read_archive(spark, data_dir), LABEL, CLASSES)


def team_code_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw team code with its normalized code and play counts on offence and defence."""
    codes = to_long(read_archive(spark, data_dir), ["posteam", "defteam"]).filter(
        "value IS NOT NULL"
    )
    return codes.groupBy(F.col("value").alias("raw_code")).agg(
        replace_values(F.col("value"), TEAM_RENAMES).alias("current_code"),
        F.count_if(F.col("stat") == "posteam").alias("n_offence"),
        F.count_if(F.col("stat") == "defteam").alias("n_defence"),
    )


def plays_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct plays per modelled game, to size files and spot incomplete games."""
    plays = as_feed_records(read_archive(spark, data_dir), "play_id")
    return plays.groupBy("game_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("play_id").alias("n_plays")
    )


def season_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and rows per modelled season."""
    games = count_by(as_feed_records(read_archive(spark, data_dir)), ["game_id"])
    season = F.expr(f"game_id DIV {GAME_IDS_PER_SEASON}")
    return games.groupBy(season.alias("season")).agg(
        F.count("*").alias("n_games"),
        F.sum("n").alias("n_rows"),
        F.avg("n").alias("rows_per_game"),
    )


def sort_plays_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the whole archive in game order, with null game IDs first."""
    plays = read_archive(spark, data_dir).select("game_id", "play_id", "posteam", LABEL)
    return with_row_number(plays, ["game_id", "play_id"])
