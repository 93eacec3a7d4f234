"""Jobs that evaluate the class probabilities logged by earlier models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.football import CLASSES, LABEL, TEAM_RENAMES
from playcast.functions.codes import decode_category
from playcast.functions.probabilities import (
    is_probability_array,
    argmax_last,
    class_probability_columns,
)
from playcast.operators.evaluation import (
    ConfusionMatrix,
    accuracy,
    pairwise_mcnemar_test,
    is_correct,
    mean_log_loss,
)
from playcast.operators.prepare import normalize_codes
from playcast.plans.datasets import split_seasons, with_season_split_label
from playcast.sources.tables import read_table

FORECAST_VIEW = "decoded_forecasts"


def decode(forecasts: DataFrame) -> DataFrame:
    """Add ``predicted_index`` and ``predicted`` by argmax, choosing the last class on ties.

    An array without one valid probability per class becomes null, as do the two new columns.
    ``actual`` is the observed play type, or null if it isn't one of the classes.
    """
    probability = F.col("probability")
    cleaned_columns = {
        "probability": F.when(
            is_probability_array(probability, len(CLASSES)), probability
        ),
        "actual": F.when(F.col(LABEL).isin(*CLASSES), F.col(LABEL)),
    }
    return (
        forecasts.withColumns(cleaned_columns)
        .withColumn("predicted_index", argmax_last(probability))
        .withColumn("predicted", decode_category(F.col("predicted_index"), CLASSES))
    )


def valid_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded forecasts that have valid probabilities and a known class label."""
    is_valid = F.col(LABEL).isin(*CLASSES) & is_probability_array(
        F.col("probability"), len(CLASSES)
    )
    return decode(read_table(spark, data_dir, "forecasts").filter(is_valid))


def _confusion_matrix(spark: SparkSession, data_dir: str) -> ConfusionMatrix:
    return ConfusionMatrix.of(
        valid_forecasts(spark, data_dir), CLASSES, by=["model_name"]
    )


def forecast_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged forecast with per-class probabilities and the predicted play type."""
    return decode(read_table(spark, data_dir, "forecasts")).select(
        "forecast_id",
        "model_name",
        *class_probability_columns(F.col("probability"), CLASSES),
        "predicted_index",
        "predicted",
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy on the training seasons and the held-out season."""
    return accuracy(
        with_season_split_label(valid_forecasts(spark, data_dir)),
        by=["model_name", "side"],
    )


def forecast_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log-loss on the training seasons and the held-out season."""
    forecasts = with_season_split_label(valid_forecasts(spark, data_dir))
    return mean_log_loss(forecasts, CLASSES, by=["model_name", "side"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix of predicted versus actual play types."""
    return _confusion_matrix(spark, data_dir).matrix()


def overall_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy with its confidence interval, p-value and kappa."""
    return _confusion_matrix(spark, data_dir).overall_statistics()


def confusion_symmetry_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each model's confusion matrix for symmetry."""
    return _confusion_matrix(spark, data_dir).symmetry_test()


def class_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's sensitivity, precision and related metrics per play type."""
    return _confusion_matrix(spark, data_dir).class_statistics(LABEL)


def class_recall_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall per play type, with an exact 95% confidence interval."""
    return _confusion_matrix(spark, data_dir).recall(LABEL)


def forecast_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run McNemar's test for each pair of models on the held-out plays that both scored.

    Valid forecasts are deduplicated per model and play, keeping the latest one logged.
    """
    held_out = split_seasons(valid_forecasts(spark, data_dir)).test
    latest_is_correct = F.max_by(is_correct(), "forecast_id")
    outcomes = held_out.groupBy("play_id", "model_name").agg(
        latest_is_correct.alias("is_right")
    )
    return pairwise_mcnemar_test(outcomes, model="model_name", case="play_id")


def prediction_view_team_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``decoded_forecasts`` temp view and query accuracy per model and offence."""
    forecasts = normalize_codes(
        valid_forecasts(spark, data_dir), ["pos_team"], TEAM_RENAMES
    )
    forecasts.createOrReplaceTempView(FORECAST_VIEW)
    return spark.sql(f"""
        SELECT model_name, pos_team, count(*) AS n, count_if(predicted = actual) AS n_correct,
               count_if(predicted = actual) / count(*) AS accuracy
        FROM {FORECAST_VIEW}
        WHERE pos_team IS NOT NULL
        GROUP BY model_name, pos_team
        """)
