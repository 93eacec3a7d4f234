"""End-to-end tests that run jobs through the CLI on a directory of CSV files."""

import pytest

from playcast import cli
from playcast.plans import exploration
from playcast.plans.datasets_sql import SPLIT_LABEL
from playcast.plans.ingest_sql import CLEAN_STUDY_TABLE
from playcast.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, query


@pytest.fixture(scope="module")
def study_folder(small_data, tmp_path_factory) -> str:
    csv_dir = tmp_path_factory.mktemp("study_csv")
    lines = query(small_data, "SELECT * FROM study_lines ORDER BY line_no")
    for name, file_lines in lines.groupby("file_name"):
        (csv_dir / name).write_text(
            "\n".join(file_lines.line_text) + "\n", encoding="utf-8"
        )
    return str(csv_dir)


def test_explore_output_matches_for_csv_and_archive_inputs(
    spark, small_data, study_folder, tmp_path
):
    csv_output_dir = str(tmp_path / "folder")
    archive_output_dir = str(tmp_path / "archive")
    cli.run_command(
        spark, cli.parse_arguments(["explore", study_folder, csv_output_dir])
    )
    row_counts = dict(
        exploration.study_exploration_report(
            spark, small_data, archive_output_dir
        ).collect()
    )

    assert row_counts.keys() == {"study_plays", *exploration.TABLES}
    for name, n_rows in row_counts.items():
        rows = read_table(spark, archive_output_dir, name).collect()
        assert len(rows) == n_rows > 0
        assert_rows(read_table(spark, csv_output_dir, name), rows)
    assert_matches_sql(
        read_table(spark, csv_output_dir, "study_plays"), small_data, CLEAN_STUDY_TABLE
    )


@pytest.mark.slow
def test_study_compares_three_methods(spark, small_data, study_folder, tmp_path):
    cli.run_command(spark, cli.parse_arguments(["study", study_folder, str(tmp_path)]))
    plays = query(
        small_data,
        f"SELECT play_type, {SPLIT_LABEL} AS side FROM ({CLEAN_STUDY_TABLE})",
    )
    test_labels = plays[plays.side == "test"].play_type
    baseline_accuracy = 100 * test_labels.value_counts(normalize=True).max()

    min_improvements = {
        "decision_tree": 5,
        "gradient_boosting": 10,
        "regularized_boosting": 10,
    }
    for row in read_table(spark, str(tmp_path), "comparison").collect():
        assert (row.n_train, row.n_test) == (
            (plays.side == "train").sum(),
            len(test_labels),
        )
        assert row.accuracy_rate >= baseline_accuracy + min_improvements.pop(row.method)
        assert (row.is_fast, row.is_accurate) == (
            row.runtime_seconds < 20,
            row.accuracy_rate >= 65,
        )
    assert not min_improvements
    assert read_table(spark, str(tmp_path), "confusion_matrix").count() == 3 * 16
    assert read_table(spark, str(tmp_path), "recall").count() == 3 * 4
    settings = read_table(spark, str(tmp_path), "settings").collect()
    assert ("decision_tree", "impurity", "deviance") in settings


def test_serve_trigger_interval_defaults_to_ten_seconds():
    assert (
        cli.parse_arguments(["serve", "in", "out", "--model", "m"]).interval
        == "10 seconds"
    )
