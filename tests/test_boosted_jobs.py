"""Test the study's full-size boosted models against exact greedy boosting."""

import math
from dataclasses import replace

import numpy as np
import pytest

from playcast.football import CLASSES
from playcast.models.boosting.ensemble import TreeEnsemble
from playcast.models.boosting.replay import compute_loss_curves
from playcast.plans import saved_models, study
from playcast.plans.datasets import (
    STUDY_DESIGN,
    read_study_rows,
    study_split,
    with_season_split_label,
    with_study_features,
)
from playcast.plans.presets import REGULARIZED_BOOSTING
from playcast.sources.tables import read_table, write_table
from tests.samples import query_study_split
from tests.support import assert_rows

pytestmark = pytest.mark.slow

PROBABILITY_COLUMNS = [f"p_{name}" for name in CLASSES]


@pytest.fixture(scope="module")
def training(small_data):
    return query_study_split(small_data, "train")


@pytest.fixture(scope="module")
def held_out(small_data):
    return query_study_split(small_data, "test")


def majority_class_share(y: np.ndarray) -> float:
    return np.bincount(y).max() / len(y)


def validate_probabilities(predictions, held_out) -> np.ndarray:
    """Validate the held-out predictions and return their probabilities, ordered by ``play_id``."""
    scored = predictions.sort("play_id").toPandas()
    probs = scored[PROBABILITY_COLUMNS].to_numpy()
    assert list(scored.play_id) == list(held_out[0].play_id)
    assert list(scored.actual) == list(held_out[0].play_type)
    assert list(scored.predicted) == [
        CLASSES[3 - index] for index in probs[:, ::-1].argmax(axis=1)
    ]
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    return probs


def test_all_methods_meet_minimum_macro_recall(spark, small_data, held_out):
    recalls = (
        study.model_recall_comparison(spark, small_data).sort("play_type").toPandas()
    )
    assert recalls.method.nunique() == 3
    for _, metrics in recalls.groupby("method"):
        assert list(metrics.n) == list(np.bincount(held_out[2]))
        assert metrics.recall.between(metrics.recall_low, metrics.recall_high).all()
        assert metrics.recall.mean() >= 0.65


def test_refresh_preserves_saved_trees_and_has_reproducible_losses(
    spark, small_data, tmp_path
):
    loss_curve = saved_models.watched_boosting_refresh(spark, small_data, str(tmp_path))
    nodes = read_table(spark, str(tmp_path), "trees")
    saved_nodes = saved_models.saved_trees(spark, small_data).where(
        "model_name = 'shallow'"
    )
    assert_rows(
        nodes.where("round_no <= 30"),
        saved_nodes.select(*nodes.columns).collect(),
        tolerance=0,
    )

    plays = with_season_split_label(
        with_study_features(read_study_rows(spark, small_data))
    )
    recomputed_curve = compute_loss_curves(
        {"reloaded": TreeEnsemble.from_node_table(nodes, STUDY_DESIGN)}, plays
    )
    split_sizes = [split_df.count() for split_df in study_split(spark, small_data)]
    expected = [
        (round_no, *split_sizes, *losses)
        for _, round_no, *losses in sorted(recomputed_curve.collect())[29:]
    ]
    assert_rows(loss_curve, expected)
    assert len(expected) == 51 and (np.diff([row[3] for row in expected]) < 0).all()


def test_refresh_returns_null_losses_for_empty_input(spark, no_data, monkeypatch):
    two_round_config = replace(REGULARIZED_BOOSTING, n_rounds=2)
    monkeypatch.setattr(saved_models, "REGULARIZED_BOOSTING", two_round_config)
    loss_curve = saved_models.watched_boosting_refresh(spark, no_data)
    assert_rows(loss_curve.drop("round_no"), [(0, 0, None, None)] * 3)
