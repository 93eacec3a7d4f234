"""Check that every job with an exact result matches its reference SQL run in DuckDB."""

import math

import pytest

from playcast.plans import (
    exploration,
    exploration_sql,
    features,
    features_sql,
    feeds,
    feeds_sql,
    forecasts,
    forecasts_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    saved_models,
    saved_models_sql,
    single_trees,
    single_trees_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    ingest.csv_scan_inferred: ingest_sql.TYPED_RAW_EXPORT,
    ingest.csv_inferred_schema: ingest_sql.INFERRED_COLUMN_TYPES,
    ingest.trim_raw_export: ingest_sql.TRIMMED_EXPORT,
    ingest.curate_raw_plays: ingest_sql.CURATED_PLAYS,
    ingest.prepare_curated_history: ingest_sql.CURATED_HISTORY,
    ingest.curated_malformed_audit: ingest_sql.DROPPED_LINES_PER_FILE,
    ingest.study_clean_table: ingest_sql.CLEAN_STUDY_TABLE,
    quality.column_profile: quality_sql.COLUMN_PROFILE,
    quality.cleaning_funnel: quality_sql.CLEANING_FUNNEL,
    quality.play_type_census: quality_sql.PLAY_TYPE_COUNTS,
    quality.team_code_rewrites: quality_sql.TEAM_CODE_REWRITES,
    quality.plays_per_game: quality_sql.PLAYS_PER_GAME,
    quality.season_game_counts: quality_sql.GAMES_PER_SEASON,
    quality.sort_plays_by_game: quality_sql.PLAYS_IN_GAME_ORDER,
    exploration.head_plays: exploration_sql.PLAYS_PREVIEW,
    exploration.summary_stats: exploration_sql.SUMMARY,
    exploration.class_proportions: exploration_sql.CLASS_PROPORTIONS,
    exploration.play_mix_by_down: exploration_sql.PLAY_MIX_BY_DOWN,
    exploration.play_mix_by_yards: exploration_sql.PLAY_MIX_BY_YARDS,
    exploration.tier_play_mix: exploration_sql.PLAY_MIX_BY_TIER,
    exploration.measure_value_counts: exploration_sql.VALUE_COUNTS,
    exploration.histogram_density: exploration_sql.HISTOGRAMS,
    exploration.boxplot_by_class: exploration_sql.BOXPLOTS_BY_CLASS,
    exploration.boxplot_by_class_and_down: exploration_sql.BOXPLOTS_BY_CLASS_AND_DOWN,
    exploration.unpivot_measures: exploration_sql.UNPIVOTED_MEASURES,
    features.situation_tiers: features_sql.SITUATION_TIERS,
    features.factor_levels: features_sql.SORTED_LEVELS,
    features.dummy_encode: features_sql.INDICATORS,
    features.study_train_test_tables: features_sql.TRAINING_AND_TEST_PLAYS,
    features.design_matrix: features_sql.DESIGN_MATRIX,
    features.frequency_index: features_sql.FREQUENCY_CODES,
    features.forest_feature_vectors: features_sql.FEED_VECTORS,
    features.minmax_scale: features_sql.SCALED_VECTORS,
    forecasts.forecast_decode: forecasts_sql.DECODED_FORECASTS,
    forecasts.forecast_accuracy: forecasts_sql.ACCURACY_BY_SPLIT,
    forecasts.forecast_logloss: forecasts_sql.LOG_LOSS_BY_SPLIT,
    forecasts.confusion_matrix: forecasts_sql.CONFUSION_MATRICES,
    forecasts.confusion_symmetry_test: forecasts_sql.SYMMETRY_TESTS,
    forecasts.class_statistics: forecasts_sql.CLASS_STATISTICS,
    forecasts.forecast_head_to_head: forecasts_sql.PAIRWISE_MCNEMAR_TESTS,
    forecasts.prediction_view_team_accuracy: forecasts_sql.ACCURACY_BY_TEAM,
    saved_models.saved_model_batch_score: saved_models_sql.ARCHIVE_SCORES,
    saved_models.saved_model_staged_score: saved_models_sql.STAGED_SCORES,
    saved_models.saved_model_logloss_curve: saved_models_sql.LOSS_CURVES,
    saved_models.saved_model_node_statistics: saved_models_sql.NODE_STATISTICS,
    saved_models.feature_importance: saved_models_sql.FEATURE_IMPORTANCE,
    saved_models.ensemble_projection: saved_models_sql.SPLITS_BY_NODE_PATH,
    saved_models.leaf_depth_profile: saved_models_sql.LEAF_DEPTHS,
    single_trees.root_split_ranking: single_trees_sql.ROOT_SPLIT_RANKING,
    feeds.stream_csv_ingest: feeds_sql.FEED_RECORDS,
    feeds.stream_feed_validation: feeds_sql.FEED_FILE_CHECKS,
    feeds.stream_game_play_mix: feeds_sql.PLAY_MIX_BY_GAME,
    feeds.stream_running_accuracy: feeds_sql.RUNNING_ACCURACY,
    feeds.stream_saved_model_score: feeds_sql.BOOSTED_PREDICTIONS,
}

JOBS_REQUIRING_TRAINING_DATA = (features.forest_feature_vectors, features.minmax_scale)


@pytest.mark.parametrize("tables", ["tiny_data", "odd_data", "no_data"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "no_data" and job in JOBS_REQUIRING_TRAINING_DATA:
        with pytest.raises(ValueError, match="no usable training rows"):
            job(spark, data_dir)
    else:
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


def test_best_round_is_earliest_when_log_loss_ties(spark, odd_data):
    curve_df = saved_models.saved_model_logloss_curve(spark, odd_data).filter(
        "model_name = 'deep'"
    )
    rounds = {row.round_no: row for row in curve_df.collect()}
    assert [rounds[round_no].test_logloss for round_no in (5, 10)] == pytest.approx(
        [math.log(4)] * 2
    )
    assert [round_no for round_no, row in rounds.items() if row.is_best] == [5]
