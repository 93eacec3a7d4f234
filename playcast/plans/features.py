"""Feature engineering jobs that build model inputs from plays."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from playcast.football import FEED_FEATURES, FEED_TEAMS, LABEL
from playcast.operators.codebook import Codebook
from playcast.operators.prepare import is_complete, one_hot_encode
from playcast.plans.datasets import (
    LEVELS,
    STUDY_DESIGN,
    TIER_COLUMNS,
    read_archive,
    read_history,
    split_seasons,
    read_study_rows,
    study_split,
    with_season_split_label,
    with_study_features,
    with_tiers,
)
from playcast.plans.presets import FEED_ENCODING, FOLDS
from playcast.sources.tables import read_table, write_table
from playcast.workspace import new_scratch_path


def situation_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance tier and score tier of every play in the archive."""
    return with_tiers(read_archive(spark, data_dir).select("play_id", *TIER_COLUMNS))


def factor_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a codebook for the study's categorical columns, ordered by value."""
    codebook = Codebook.by_value(
        with_tiers(read_study_rows(spark, data_dir)), [LABEL, *LEVELS]
    )
    saved_codes = codebook.save(output_dir or new_scratch_path(spark, "levels"))
    return saved_codes.withColumnRenamed("column_name", "factor")


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the down and both tiers, dropping the first level of each."""
    plays = with_tiers(read_study_rows(spark, data_dir))
    return one_hot_encode(plays.select("play_id", LABEL, *LEVELS), LEVELS)


def study_train_test_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the study's label and eight features to a table partitioned by ``side``."""
    plays = with_season_split_label(
        with_study_features(read_study_rows(spark, data_dir))
    )
    study_plays = plays.select("play_id", "side", LABEL, *STUDY_DESIGN.features)
    output_dir = output_dir or new_scratch_path(spark, "study-tables")
    return write_table(study_plays, output_dir, "study_plays", partition_by=["side"])


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the study's plays as indexed labels and feature arrays."""
    plays = with_season_split_label(
        with_study_features(read_study_rows(spark, data_dir))
    )
    return STUDY_DESIGN.matrix(plays, keep=["play_id", "side"])


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training play to a cross-validation fold."""
    training = study_split(spark, data_dir).train
    return training.select("play_id", LABEL, FOLDS.column().alias("fold"))


def frequency_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the forest's codebook for both teams and the label, most frequent first."""
    training = split_seasons(read_history(spark, data_dir)).train
    codebook = Codebook.by_frequency(training, [*FEED_TEAMS, LABEL])
    return codebook.save(output_dir or new_scratch_path(spark, "codes"))


def forest_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode live plays as forest feature vectors, using team codes fitted on training data."""
    encoder = FEED_ENCODING.fit(split_seasons(read_history(spark, data_dir)).train)
    feed = read_table(spark, data_dir, "live_plays").filter(is_complete(FEED_FEATURES))
    return encoder.transform(feed).select(
        "feed_id", vector_to_array("features").alias("features")
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the forest's feature vectors, using ranges from the training seasons."""
    plays = read_history(spark, data_dir)
    encoder = FEED_ENCODING.fit(split_seasons(plays).train, scale=True)
    return encoder.transform(with_season_split_label(plays)).select(
        "play_id", "side", vector_to_array("scaled_features").alias("scaled_features")
    )
