"""Jobs for the study's single decision trees: the baseline and a small, interpretable tree."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.concurrency import concurrently
from playcast.models.comparison import Comparison, judge
from playcast.models.decision_tree import DecisionTree
from playcast.operators.prepare import one_hot_encode
from playcast.plans.datasets import (
    LEVELS,
    STUDY_DESIGN,
    TIERED_DESIGN,
    split_seasons,
    read_study_rows,
    study_split,
    with_tiers,
)
from playcast.plans.presets import BASELINE_TREE, PRUNED_TREE
from playcast.sources.tables import create_small_dataframe, write_tables
from playcast.workspace import new_scratch_path


def root_split_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the gain of their best root split on the training plays."""
    tree = DecisionTree(STUDY_DESIGN, BASELINE_TREE)
    ranking = tree.rank_root_splits(study_split(spark, data_dir).train)
    return ranking.withColumnRenamed("gain", "deviance_saved")


def baseline_tree_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the baseline tree and return its confusion matrix on the held-out season.

    Also writes the tree, its training time, accuracy and per-class recall.
    """
    estimators = {"decision_tree": DecisionTree(STUDY_DESIGN, BASELINE_TREE)}
    study = Comparison.run(estimators, study_split(spark, data_dir), STUDY_DESIGN)
    tables = {
        "tree": study.fits["decision_tree"].result.segments(spark),
        **study.report(),
    }
    report = write_tables(
        tables, output_dir or new_scratch_path(spark, "baseline-tree")
    )
    return report["confusion_matrix"].drop("method")


def pruned_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned tree's nodes with their gain and the SQL predicate selecting their plays."""
    train = study_split(spark, data_dir).train
    return DecisionTree(STUDY_DESIGN, PRUNED_TREE).fit(train).segments(spark)


def pruned_tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pruned tree's game situation segments with their play type distributions."""
    return pruned_tree_rules(spark, data_dir).drop("rule", "gain")


def tiered_versus_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline tree accuracy with numeric versus binned distance and score features."""
    train, test = split_seasons(
        one_hot_encode(with_tiers(read_study_rows(spark, data_dir)), LEVELS)
    )
    designs = {"numeric": STUDY_DESIGN, "tiered": TIERED_DESIGN}
    fit_tasks = {
        name: partial(DecisionTree(design, BASELINE_TREE).fit, train)
        for name, design in designs.items()
    }
    trees = concurrently(spark, fit_tasks)
    leaf_counts = [(name, tree.n_leaves) for name, tree in trees.items()]
    tree_sizes = create_small_dataframe(
        spark, leaf_counts, "method string, n_leaves int"
    )
    return tree_sizes.join(judge(trees, test, STUDY_DESIGN).totals(), "method").select(
        F.col("method").alias("feature_set"),
        "n_leaves",
        F.col("n").alias("n_test"),
        "accuracy",
    )
