"""Scoring, replay and inspection jobs for the boosted ensembles in the ``saved_trees`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.football import CLASSES, LABEL, SITUATION_COLUMNS
from playcast.functions.probabilities import class_probability_columns
from playcast.models import inspection
from playcast.models.boosting.ensemble import NODE_COLUMNS, TreeEnsemble, load_ensembles
from playcast.models.boosting.estimator import Progress, boost, progress_table
from playcast.models.boosting.replay import (
    NODE_KEY,
    compute_loss_curves,
    add_node_statistics,
    sum_node_gradients,
    count_node_visits,
)
from playcast.models.boosting.settings import Fit
from playcast.models.folds import HeldOut
from playcast.models.tuning import is_best_round
from playcast.operators.prepare import TEST, is_complete
from playcast.plans.datasets import (
    STUDY_DESIGN,
    read_archive,
    read_study_rows,
    study_split,
    with_season_split_label,
    with_study_features,
)
from playcast.plans.presets import REGULARIZED_BOOSTING
from playcast.sources.tables import read_table, table_path, write_table
from playcast.workspace import new_scratch_path

BATCH_MODEL = "deep"
REFRESHED_MODEL = "shallow"
STAGES = (10, 25, 50)

# The saved table has no nulls: leaves use this placeholder feature, and unused numeric fields are 0.
LEAF_FEATURE = "leaf"


def saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_trees")


def load_saved_model(spark: SparkSession, data_dir: str, name: str) -> TreeEnsemble:
    nodes = saved_trees(spark, data_dir).filter(F.col("model_name") == name)
    return TreeEnsemble.from_node_table(nodes, STUDY_DESIGN)


def select_scorable_plays(plays: DataFrame, *keep: str) -> DataFrame:
    """Return features for every play with complete inputs, regardless of season or outcome."""
    return with_study_features(
        plays.filter(is_complete(SITUATION_COLUMNS)).select(*keep, *SITUATION_COLUMNS)
    )


def saved_model_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full archive, returning class probabilities and the predicted play type."""
    plays = select_scorable_plays(read_archive(spark, data_dir), "play_id", LABEL)
    scored = load_saved_model(spark, data_dir, BATCH_MODEL).transform(plays)
    return scored.select(
        "play_id",
        LABEL,
        *class_probability_columns(F.col("probability"), CLASSES),
        "predicted",
    )


def saved_model_staged_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out season at each round in ``STAGES`` to show the effect of early stopping."""
    test = study_split(spark, data_dir).test
    scored = load_saved_model(spark, data_dir, BATCH_MODEL).transform_staged(
        test, STAGES
    )
    return scored.select(
        "play_id",
        "n_rounds",
        F.col(LABEL).alias("actual"),
        *class_probability_columns(F.col("probability"), CLASSES),
        "predicted",
    )


def saved_model_logloss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble's training and test log-loss per round and flag the best round."""
    models = load_ensembles(saved_trees(spark, data_dir), STUDY_DESIGN)
    plays = with_season_split_label(
        with_study_features(read_study_rows(spark, data_dir))
    )
    is_best = is_best_round("test_logloss", by=["model_name"])
    return compute_loss_curves(models, plays).withColumn("is_best", is_best)


def watched_boosting_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume boosting a saved ensemble on the training seasons and return its loss curve.

    Losses are appended to the ``losses`` table after each round, starting with those of the saved
    ensemble, so a long fit can be monitored. Both existing and new nodes are written to
    ``trees``. ``output_dir`` must not contain losses from a previous run.
    """
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    saved_nodes = saved_trees(spark, data_dir).filter(
        F.col("model_name") == REFRESHED_MODEL
    )
    base_model = TreeEnsemble.from_node_table(saved_nodes, STUDY_DESIGN)

    def write_losses(progress: Progress) -> None:
        losses = progress_table(spark, [progress]).selectExpr(
            "round_no",
            "n_training AS n_train",
            "n_held_out AS n_test",
            "training_logloss AS train_logloss",
            "held_out_logloss AS test_logloss",
        )
        mode = (
            "append" if progress.round_no > len(base_model.rounds) else "errorifexists"
        )
        losses.write.parquet(table_path(output_dir, "losses"), mode)

    plays = with_season_split_label(
        with_study_features(read_study_rows(spark, data_dir))
    )
    fits = [Fit(REGULARIZED_BOOSTING, held_out_fold=1)]
    held_out = HeldOut(F.col("side") == TEST)
    model = boost(
        plays, STUDY_DESIGN, fits, held_out, start=base_model, watch=write_losses
    ).models[0]
    new_nodes = model.node_table(spark).filter(
        F.col("round_no") > len(base_model.rounds)
    )
    nodes = saved_nodes.select(*NODE_COLUMNS).union(
        new_nodes.fillna(0.0).fillna(LEAF_FEATURE)
    )
    write_table(nodes, output_dir, "trees")
    return read_table(spark, output_dir, "losses")


def saved_model_node_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each saved node's row count, cover and gain on the current training seasons."""
    nodes = saved_trees(spark, data_dir)
    sums = sum_node_gradients(
        load_ensembles(nodes, STUDY_DESIGN), study_split(spark, data_dir).train
    )
    node_stats = add_node_statistics(nodes.select("node_id", *NODE_KEY), sums)
    return node_stats.select(
        "node_id", "model_name", "round_no", "n_rows", "cover", "gain"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ensemble's features by their share of its total gain."""
    return inspection.feature_importance(
        saved_trees(spark, data_dir), by=["model_name"]
    )


def ensemble_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each ensemble onto a single tree, listing the top features at each node position."""
    return inspection.overlay_trees(saved_trees(spark, data_dir), by=["model_name"])


def leaf_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ensemble's complexity: leaves per depth and the training plays reaching them."""
    nodes = saved_trees(spark, data_dir)
    visits = count_node_visits(
        load_ensembles(nodes, STUDY_DESIGN), study_split(spark, data_dir).train
    )
    return inspection.leaf_depths(
        nodes.join(visits, list(NODE_KEY), "left"), by=["model_name"]
    )
