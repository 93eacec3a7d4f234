"""Streaming jobs that support the live predictor: ingestion, validation and running metrics.

A job that streams from a table resumes when rerun with the same ``output_dir``, and reads only
the files added to the table since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.football import (
    ARCHIVE_TYPES,
    CLASSES,
    DELIVERY_TYPES,
    FEED_FEATURES,
    FEED_TEAMS,
    FEED_TYPES,
    PREDICTION_TYPES,
    HISTORY_START,
    LABEL,
    SITUATION_COLUMNS,
    TEAM_RENAMES,
)
from playcast.functions.combine import any_of
from playcast.functions.codes import encode_category, replace_values
from playcast.functions.probabilities import log_loss
from playcast.operators.counting import class_counts
from playcast.operators.evaluation import is_correct
from playcast.operators.bounds import join_lookup
from playcast.operators.prepare import is_complete, to_long
from playcast.plans.datasets import read_archive, split_seasons
from playcast.plans.forecasts import decode
from playcast.plans.ingest import open_archived_csv
from playcast.plans.saved_models import load_saved_model, select_scorable_plays
from playcast.streaming.inbox import deliver_csv
from playcast.streaming.sinks import StreamTable
from playcast.streaming.watch import watch_csv, watch_table
from playcast.workspace import checkpoint, new_scratch_path

STREAMING_MODEL = "shallow"


def _stream_table(
    spark: SparkSession, output_dir: str | None, table_name: str
) -> StreamTable:
    return StreamTable.under(
        output_dir or new_scratch_path(spark, "stream"), table_name
    )


def ingest_feed_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Append the feed's new CSV files to a typed table, one file per micro-batch."""
    records = watch_csv(spark, input_dir, FEED_TYPES)
    return StreamTable.under(output_dir, "feed_records").catch_up(records)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed table from the archived curated files."""
    run_dir = new_scratch_path(spark, "ingest")
    deliver_csv(open_archived_csv(spark, data_dir, "curated_lines"), f"{run_dir}/inbox")
    return ingest_feed_files(spark, f"{run_dir}/inbox", run_dir)


def known_teams(plays: DataFrame) -> DataFrame:
    """Return the distinct normalized ``team`` codes in the forest's training seasons."""
    training = split_seasons(plays.filter(F.col("game_id") > HISTORY_START)).train
    codes = to_long(training, ["posteam", "defteam"]).filter(F.col("value").isNotNull())
    return codes.select(
        replace_values(F.col("value"), TEAM_RENAMES).alias("team")
    ).distinct()


def validate_feed(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Count rows per ``file_no`` with a missing feature or label, or an unknown team or label."""
    teams = checkpoint(teams)
    unseen_conditions = []
    for team_col in FEED_TEAMS:
        lookup = teams.select(
            F.col("team").alias(team_col), F.lit(True).alias(f"knows_{team_col}")
        )
        feed = join_lookup(feed, lookup, team_col)
        unseen_conditions.append(
            F.col(team_col).isNotNull() & F.col(f"knows_{team_col}").isNull()
        )
    return feed.groupBy("file_no").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_complete(FEED_FEATURES)).alias("n_unscorable"),
        F.count_if(any_of(unseen_conditions)).alias("n_unseen_team"),
        F.count_if(F.col(LABEL).isNull()).alias("n_unlabelled"),
        F.count_if(~F.col(LABEL).isin(*CLASSES)).alias("n_other_label"),
    )


def stream_feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each feed file for rows the forest can't score and categories unseen in training."""
    feed = watch_table(spark, data_dir, "live_plays", DELIVERY_TYPES)
    checks = validate_feed(feed, known_teams(read_archive(spark, data_dir)))
    return _stream_table(spark, output_dir, "feed_checks").catch_up(
        checks, keys=["file_no"]
    )


def stream_game_play_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of play types per game and offence.

    The feed has no event time and plays can arrive arbitrarily late, so state is never evicted.
    """
    keys = ["game_id", "pos_team"]
    schema = {name: FEED_TYPES[name] for name in (*keys, LABEL)}
    feed = watch_table(spark, data_dir, "live_plays", schema).filter(is_complete(keys))
    play_counts = feed.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *class_counts(LABEL, CLASSES),
        (F.count("*") - F.count_if(F.col(LABEL).isin(*CLASSES))).alias("n_other"),
    )
    return _stream_table(spark, output_dir, "game_play_mix").catch_up(play_counts, keys)


def stream_running_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each model's running accuracy and log-loss as its forecasts are logged."""
    loss = log_loss(F.col("probability"), encode_category(F.col("actual"), CLASSES))
    evaluated = decode(
        watch_table(spark, data_dir, "forecasts", PREDICTION_TYPES)
    ).select("model_name", is_correct().alias("is_correct"), loss.alias("loss"))
    n_usable = F.count("is_correct")
    n_correct = F.count_if("is_correct")
    metrics = evaluated.groupBy("model_name").agg(
        F.count("*").alias("n_seen"),
        n_usable.alias("n_usable"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n_usable).alias("accuracy"),
        F.avg("loss").alias("logloss"),
    )
    return _stream_table(spark, output_dir, "running_accuracy").catch_up(
        metrics, keys=["model_name"]
    )


def stream_saved_model_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score a stream of plays with a saved boosted ensemble, appending each prediction once."""
    schema = {
        name: ARCHIVE_TYPES[name] for name in ("play_id", "game_id", *SITUATION_COLUMNS)
    }
    plays = select_scorable_plays(
        watch_table(spark, data_dir, "plays", schema), "play_id", "game_id"
    )
    scored = load_saved_model(spark, data_dir, STREAMING_MODEL).transform(plays)
    confidence = F.array_max("probability").alias("confidence")
    predictions = scored.select("play_id", "game_id", "predicted", confidence)
    return _stream_table(spark, output_dir, "boosted_predictions").catch_up(predictions)
