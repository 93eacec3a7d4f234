"""Tests for scratch paths and overwrite protection of files the application did not write."""

from unittest.mock import Mock

import pytest

from playcast.sources.csv_export import write_csv
from playcast.sources.tables import write_table
from playcast.workspace import SHARED_FOLDER_SETTING, new_scratch_path


def make_mock_session(master: str, settings: dict[str, str]) -> Mock:
    spark = Mock(conf=settings)
    context = spark.sparkContext
    context.master = master
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return spark


def test_scratch_paths_are_unique_and_under_shared_directory():
    spark = make_mock_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith("hdfs:///shared/playcast/job-")
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_session_requires_shared_directory():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(make_mock_session("yarn", {}), "job")


def test_local_session_falls_back_to_temp_directory(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert new_scratch_path(make_mock_session("local[2]", {}), "job").startswith(
        str(tmp_path)
    )


def test_application_can_overwrite_its_own_output(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert write_table(spark.range(2), f"file:{tmp_path}/", "numbers").count() == 2


def test_external_files_are_not_overwritten(spark, tmp_path):
    external_file = tmp_path / "numbers.parquet"
    external_file.write_text("precious")
    with pytest.raises(FileExistsError, match="did not write"):
        write_table(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(FileExistsError, match="did not write"):
        write_csv(spark.range(2), str(tmp_path))
    assert (
        list(tmp_path.iterdir()) == [external_file]
        and external_file.read_text() == "precious"
    )
