"""Tests for physical plan properties whose performance impact only shows on large tables."""

import re

import pytest

from playcast.plans import (
    exploration,
    features,
    forecasts,
    ingest,
    quality,
    saved_models,
)
from tests.support import physical_plan


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_data, capsys):
    plan = physical_plan(exploration.play_mix_by_down(spark, tiny_data), capsys)
    (filters,), (schema,) = (
        re.findall(f"{key}: .*", plan) for key in ("PushedFilters", "ReadSchema")
    )
    assert "GreaterThan(game_id,2015000000)" in filters and "In(play_type" in filters
    assert "IsNotNull(down)" in filters
    assert "play_desc" not in schema and "play_id" not in schema


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (ingest.study_clean_table, 0),
        (exploration.head_plays, 0),
        (exploration.unpivot_measures, 0),
        (features.dummy_encode, 0),
        (features.cv_fold_assignment, 0),
        (features.forest_feature_vectors, 0),
        (forecasts.forecast_decode, 0),
        (saved_models.saved_model_batch_score, 0),
        (saved_models.saved_model_staged_score, 0),
        (quality.cleaning_funnel, 1),
        (exploration.histogram_density, 1),
        (exploration.measure_value_counts, 1),
        (forecasts.overall_statistics, 2),
        (quality.approx_summary_quartiles, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, tiny_data, capsys, job, n_shuffles
):
    plan_nodes = operators(physical_plan(job(spark, tiny_data), capsys))
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, n_shuffles)
    assert (
        plan_nodes.count("ArrowEvalPython") <= 1 and "BatchEvalPython" not in plan_nodes
    )


def test_each_csv_line_is_parsed_once(spark, tiny_data, capsys):
    assert (
        physical_plan(ingest.study_clean_table(spark, tiny_data), capsys).count(
            "from_csv"
        )
        == 1
    )
