"""Tests for random forest training and scoring consistency."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from playcast.football import FEED_FEATURES
from playcast.plans.datasets import read_history
from playcast.plans.ingest_sql import CURATED_PLAYS
from playcast.plans.presets import FOREST
from playcast.session import sql_settings
from playcast.sources.tables import read_table, write_table
from playcast.workspace import checkpoint
from tests.support import assert_rows

HAS_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in FEED_FEATURES)
NUMBERS = (
    "yardline_100, yds_till_first, half_sec_remaining, score_differential, play_type"
)


def assert_beats_majority_baseline(scored_df):
    actual, predicted = np.transpose(scored_df.dropna().collect())
    baseline_accuracy = np.unique(actual, return_counts=True)[1].max() / len(actual)
    assert np.mean(actual == predicted) > baseline_accuracy + 0.02


def test_forest_is_independent_of_file_count_and_parallelism(
    spark, small_data, tmp_path, monkeypatch
):
    plays_df = read_history(spark, small_data)
    duplicates_df = plays_df.limit(1).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), 9_000))
    )
    plays_df = checkpoint(plays_df.union(duplicates_df.drop("copy")))
    results = []
    for n_files, n_cores in ((1, 2), (7, 64)):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        train_df = write_table(
            plays_df.repartition(n_files), str(tmp_path), f"in_{n_files}_files"
        )
        with sql_settings(spark, {"spark.sql.shuffle.partitions": str(n_cores)}):
            model = replace(FOREST, n_trees=5).fit(train_df)
        results.append(
            model.transform(plays_df).select("play_id", "probability").distinct()
        )
    assert_rows(results[0], results[1].collect(), tolerance=0)
