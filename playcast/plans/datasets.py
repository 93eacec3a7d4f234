"""The two shared datasets derived from the play archive.

The *study* dataset is used to compare tree methods on game situation features, from 2015 on. The
*history* dataset is used to train the live forest on the feed's columns, which include the teams
but not the down, from 2014 on. Both hold out the 2018 season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.football import (
    CLASSES,
    DISTANCE_TIERS,
    DOWNS,
    FEED_FEATURES,
    FEED_COLUMN_RENAMES,
    FEED_TEAMS,
    FEED_TYPES,
    HOLDOUT_START,
    HISTORY_START,
    LABEL,
    SCORE_TIERS,
    SITUATION_COLUMNS,
    STUDY_START,
    TEAM_RENAMES,
)
from playcast.functions.binning import assign_tier
from playcast.functions.codes import indicator_names
from playcast.models.design import Design
from playcast.operators.prepare import (
    TrainTestSplit,
    is_complete,
    apply_filters,
    split_by_cutoff,
    normalize_codes,
    one_hot_encode,
    with_split_label,
)
from playcast.sources.tables import read_table

STUDY_COLUMNS = ("game_id", LABEL, *SITUATION_COLUMNS)

# The study's categorical columns and their sorted levels. Fixed levels keep the encoded schema
# stable regardless of which levels appear in a table.
LEVELS = {
    "down": DOWNS,
    "yds_factor": sorted(tier.name for tier in DISTANCE_TIERS),
    "score_factor": sorted(tier.name for tier in SCORE_TIERS),
}
TIER_COLUMNS = {"ydstogo": "yds_factor", "score_differential": "score_factor"}


def _build_design(columns: list[str]) -> Design:
    features = []
    for name in columns:
        features += indicator_names(name, LEVELS[name]) if name in LEVELS else [name]
    return Design(LABEL, CLASSES, tuple(features))


STUDY_DESIGN = _build_design(list(SITUATION_COLUMNS))
TIERED_DESIGN = _build_design(
    [TIER_COLUMNS.get(name, name) for name in SITUATION_COLUMNS]
)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plays")


def modelling_filters(after_game_id: int) -> dict[str, Column]:
    """Return filters for recent seasons and the four classes, excluding plays such as kickoffs."""
    return {
        "seasons": F.col("game_id") > after_game_id,
        "classes": F.col(LABEL).isin(*CLASSES),
    }


def study_filters() -> dict[str, Column]:
    return {
        **modelling_filters(STUDY_START),
        "complete": is_complete(SITUATION_COLUMNS),
    }


def read_study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plays of the four classes from 2015 on with no null features, keeping duplicates."""
    return apply_filters(read_archive(spark, data_dir), study_filters())


def with_tiers(plays: DataFrame) -> DataFrame:
    return plays.withColumns(
        {
            "yds_factor": assign_tier(F.col("ydstogo"), DISTANCE_TIERS),
            "score_factor": assign_tier(F.col("score_differential"), SCORE_TIERS),
        }
    )


def with_study_features(plays: DataFrame) -> DataFrame:
    """One-hot encode ``down`` so that all features of ``STUDY_DESIGN`` are present."""
    return one_hot_encode(plays, {"down": DOWNS})


def split_seasons(plays: DataFrame) -> TrainTestSplit:
    """Split plays into earlier seasons and the holdout season. No game appears in both."""
    return split_by_cutoff(plays, "game_id", HOLDOUT_START)


def with_season_split_label(plays: DataFrame) -> DataFrame:
    """Return both splits of :func:`split_seasons` in one table, labelled in the column ``side``."""
    return with_split_label(plays, "game_id", HOLDOUT_START)


def study_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Return the study's training and test sets: ``play_id``, the label and the eight features."""
    split = split_seasons(with_study_features(read_study_rows(spark, data_dir)))
    return TrainTestSplit(
        *(df.select("play_id", LABEL, *STUDY_DESIGN.features) for df in split)
    )


def as_feed_records(plays: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter archive rows to the four classes from 2014 on and map them to the feed schema."""
    recent_plays = apply_filters(plays, modelling_filters(HISTORY_START))
    return recent_plays.withColumnsRenamed(FEED_COLUMN_RENAMES).select(
        *FEED_TYPES, *extra_columns
    )


def normalize_team_codes(records: DataFrame) -> DataFrame:
    return normalize_codes(records, FEED_TEAMS, TEAM_RENAMES)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plays with no null features as feed records with ``play_id`` and current team codes."""
    records = as_feed_records(read_archive(spark, data_dir), "play_id")
    return normalize_team_codes(records.filter(is_complete(FEED_FEATURES)))
