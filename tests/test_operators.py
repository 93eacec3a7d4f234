"""Tests for the generic DataFrame operators, using non-football data."""

import math
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from playcast.models.design import Design
from playcast.operators.counting import count_values, histograms
from playcast.operators.evaluation import ConfusionMatrix
from playcast.operators.ordering import with_row_number, running_totals
from playcast.operators.bounds import join_lookup
from playcast.operators.prepare import split_by_cutoff
from playcast.operators.profile import profile_columns, summarize
from playcast.operators.quantiles import boxplots
from playcast.operators.sketches import approximate_distinct_counts, approximate_summary
from playcast.session import sql_settings
from tests.support import assert_rows, physical_plan


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Stop AQE coalescing small tables into one partition, which hides cross-partition bugs."""
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_row_numbers_are_consecutive_across_partitions_with_skewed_keys(spark):
    keys = [None] * 5 + list(range(100)) + [50] * 400
    df = spark.createDataFrame([(key,) for key in keys], "key long").repartition(16)
    numbered_df = with_row_number(df, ["key"])
    assert_rows(numbered_df, enumerate([None] * 5 + sorted(keys[5:]), start=1))
    assert max_partition_size(numbered_df) < 150


@pytest.mark.parametrize("largest_group", [None, 200])
def test_running_totals_restart_in_each_group(spark, largest_group):
    groups = {"big": list(range(0, 600, 3)), None: [5, 6, 9], "single": [4]}
    rows = [(group, x, x % 7) for group, values in groups.items() for x in values]
    totals_df = running_totals(
        spark.createDataFrame(rows, "g string, x long, w long"),
        ["x"],
        ["w"],
        by=["g"],
        with_next="x",
        largest_group=largest_group,
    )
    expected = [
        (group, x, x % 7, running_total, sum(value % 7 for value in values), next_x)
        for group, values in groups.items()
        for x, running_total, next_x in zip(
            values, accumulate(value % 7 for value in values), [*values[1:], None]
        )
    ]
    assert_rows(totals_df, expected)


def test_boxplots_match_known_values(spark):
    values = [("a", float(x)) for x in (1, 2, 3, 4, 5, 6, 7, 100)]
    values += [("a", None), ("a", math.nan), (None, 3.0)]
    assert_rows(
        boxplots(spark.createDataFrame(values, "g string, x double"), ["x"], by=["g"]),
        [
            ("x", "a", 8, 2.75, 4.5, 6.25, 1.0, 7.0, 1),
            ("x", None, 1, 3.0, 3.0, 3.0, 3.0, 3.0, 0),
        ],
    )


def test_summary_of_continuous_values_matches_numpy(spark):
    x = np.random.default_rng(1).normal(size=502)
    summary_df = summarize(
        spark.createDataFrame([(v,) for v in x.tolist()], "x double"), ["x"], []
    )
    stat_names = ("min", "q1", "median", "q3", "max", "mean")
    expected = (*np.quantile(x, [0, 0.25, 0.5, 0.75, 1]), x.mean())
    assert_rows(
        summary_df, [("x", name, value) for name, value in zip(stat_names, expected)]
    )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    n = 600_000
    df = spark.range(n, numPartitions=12).select((F.col("id") * 7919 % n).alias("x"))
    summary = approximate_summary(df, ["x"]).first()
    quartiles = [summary.q1, summary.median, summary.q3]
    assert quartiles == pytest.approx([n / 4, n / 2, 3 * n / 4], abs=0.001 * n)
    estimate = approximate_distinct_counts(df).first().n_distinct
    assert estimate == pytest.approx(n, rel=0.05)
    assert (
        approximate_distinct_counts(df.union(df).repartition(5)).first().n_distinct
        == estimate
    )


def test_profiling_handles_dotted_column_names(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], ["yards.gained"])
    assert_rows(profile_columns(df), [("yards.gained", 1, "bigint", 3, 1, 1)])
    assert_rows(approximate_distinct_counts(df), [("yards.gained", 2, 1)])


def test_operators_handle_empty_input(spark):
    empty_df = spark.createDataFrame([], "x long, kind string")
    expected_profile = [("x", 1, "bigint", 0, 0, 0), ("kind", 2, "string", 0, 0, 0)]
    assert_rows(profile_columns(empty_df), expected_profile)
    assert_rows(approximate_distinct_counts(empty_df), [("x", 0, 0), ("kind", 0, 0)])
    assert_rows(histograms(empty_df, {"x": (0, 2)}), [("x", 0, 2, 0, None, 0)])
    assert_rows(count_values(empty_df, "kind", ["a"]), [("a", True, 0)])
    assert_rows(summarize(empty_df, ["x"], ["kind"]), [])
    assert_rows(with_row_number(empty_df, ["x"]), [])


def test_cutoff_key_is_in_test_split_only_when_requested(spark):
    df = spark.range(3)
    assert_rows(split_by_cutoff(df, "id", 1).train, [(0,)])
    assert_rows(split_by_cutoff(df, "id", 1).test, [(2,)])
    assert_rows(split_by_cutoff(df, "id", 1, test_cutoff=True).test, [(1,), (2,)])


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, capsys, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("playcast.operators.bounds.BROADCAST_ROWS", limit)
    skewed_df = spark.range(-980, 20, numPartitions=32).selectExpr(
        "greatest(id, 0) AS key"
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "id * id AS square")
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_lookup(skewed_df, lookup_df, "key")
        assert ("Broadcast" in physical_plan(joined_df, capsys)) == is_broadcast
        keys = [0] * 980 + list(range(20))
        assert_rows(joined_df, [(key, key * key if key < 10 else None) for key in keys])
        assert max_partition_size(joined_df) < 400


def test_lookup_over_byte_limit_is_not_broadcast(spark, capsys, monkeypatch):
    monkeypatch.setattr("playcast.operators.bounds.BROADCAST_BYTES", 1_500)
    lookup_df = spark.range(2).selectExpr("id AS key", "repeat('x', 1000) AS note")
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_lookup(spark.range(1, 3).toDF("key"), lookup_df, "key")
        assert "Broadcast" not in physical_plan(joined_df, capsys)
        assert_rows(joined_df, [(1, "x" * 1_000), (2, None)])


def test_confusion_matrix_statistics_match_known_values(spark):
    cells = {
        "aa": 4,
        "ad": 1,
        "bb": 12,
        "bc": 1,
        "bd": 5,
        "ca": 1,
        "cc": 4,
        "db": 4,
        "dd": 8,
    }
    pairs = [tuple(cell) for cell, n in cells.items() for _ in range(n)] + [
        ("a", "z"),
        (None, "a"),
    ]
    confusion = ConfusionMatrix.of(
        spark.createDataFrame(pairs, ["predicted", "actual"]), "abcd"
    ).stored()
    assert_rows(
        confusion.matrix().filter("n > 0"), [(*cell, n) for cell, n in cells.items()]
    )
    expected_overall = [(40, 0.7, 0.534684, 0.834373, 0.4, 0.000119269, 0.561243)]
    assert_rows(confusion.overall_statistics(), expected_overall, 1e-6)
    assert_rows(confusion.symmetry_test(), [(2, None, None)])
    expected_recall = [
        ("a", 5, 4, 0.8, 0.283582, 0.994949),
        ("b", 16, 12, 0.75, 0.476229, 0.927338),
        ("c", 5, 4, 0.8, 0.283582, 0.994949),
        ("d", 14, 8, 0.571429, 0.288609, 0.823389),
    ]
    assert_rows(confusion.recall(), expected_recall, 1e-6)


def test_kappa_is_null_when_expected_agreement_is_one(spark):
    scored_df = spark.createDataFrame([("a", "a")], ["predicted", "actual"])
    stats_df = ConfusionMatrix.of(scored_df, "ab").overall_statistics()
    assert_rows(stats_df, [(1, 1.0, 0.025, 1.0, 1.0, 1.0, None)])


def test_design_matrix_stores_feature_names_in_metadata(spark):
    df = spark.createDataFrame([(7, 1, "b", 2.5)], ["key", "x", "y", "z"])
    matrix_df = Design.from_all_columns(df, "y", "ab", without=["key"]).matrix(
        df, keep=["key"]
    )
    assert matrix_df.schema["features"].metadata == {"feature_names": ["x", "z"]}
    assert_rows(matrix_df, [(7, 1.0, [1.0, 2.5])])
