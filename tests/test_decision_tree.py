"""Tests for decision tree fitting, pruning and conversion to and from segments."""

import numpy as np
import pytest
from playcast.models.decision_tree import (
    DecisionTree,
    DecisionTreeModel,
    Node,
    TreeSettings,
    gini,
)
from playcast.models.design import Design
from playcast.sources.tables import read_table
from tests.samples import DESIGN, SCHEMA, make_noisy_sample
from tests.support import assert_rows


@pytest.fixture(scope="module")
def sample(spark):
    return make_noisy_sample(spark, 1500)


@pytest.fixture(scope="module")
def gini_tree(sample):
    return DecisionTree(DESIGN, TreeSettings(gini, max_depth=4, min_leaf_rows=3)).fit(
        sample.rows
    )


def tree_to_dict(model: DecisionTreeModel) -> dict:
    tree = {path: {"counts": node.counts} for path, node in model.nodes.items()}
    for path, node in model.nodes.items():
        if node.feature:
            feature_index = model.design.features.index(node.feature)
            tree[path].update(feature=feature_index, threshold=node.threshold)
    return tree


def test_split_is_pruned_when_gain_equals_complexity_penalty():
    nodes = {
        "": Node((30, 10, 0), "flag", 0.5),
        "L": Node((30, 7, 0)),
        "R": Node((0, 3, 0)),
    }
    tree = DecisionTreeModel(DESIGN, nodes)
    assert (tree.pruned(0.3).n_leaves, tree.pruned(0.29).n_leaves) == (1, 2)


def test_tie_breaking_prefers_first_feature_lowest_threshold_and_first_class(spark):
    df = spark.createDataFrame(
        [(0, 3, "b"), (1, 2, "a"), (2, 1, "b")], ["up", "down", "y"]
    )
    design = Design.from_all_columns(df, "y", ["a", "b"])
    tree = DecisionTree(design, TreeSettings(max_depth=1)).fit(df)
    assert (tree.nodes[""].feature, tree.nodes[""].threshold) == ("up", 0.5)
    assert_rows(
        tree.transform(df).select("up", "probability", "predicted"),
        [(0, [0.0, 1.0], "b"), (1, [0.5, 0.5], "a"), (2, [0.5, 0.5], "a")],
    )


def test_segment_rules_reproduce_node_row_counts(spark, sample, gini_tree):
    segments = gini_tree.segments(spark).collect()
    counts_df = DESIGN.usable(sample.rows).selectExpr(
        *(f"count_if({row.rule})" for row in segments)
    )
    assert list(counts_df.first()) == [row.n_rows for row in segments]


def test_tree_round_trips_through_segments(spark, gini_tree):
    loaded_tree = DecisionTreeModel.from_segments(gini_tree.segments(spark), DESIGN)
    assert loaded_tree.nodes == gini_tree.nodes


def test_empty_input_produces_root_only_tree(spark):
    tree = DecisionTree(DESIGN, TreeSettings(gini)).fit(
        spark.createDataFrame([], SCHEMA)
    )
    assert_rows(
        tree.segments(spark), [("", "true", None, None, None, 0, "a", None, None, None)]
    )
