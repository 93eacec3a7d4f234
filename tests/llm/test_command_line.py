from playcast.llm import jobs
from playcast.llm.__main__ import parse_arguments, run_job
from playcast.llm.archive import PageArchive
from playcast.sources.tables import read_table
from tests.support import assert_rows


def test_output_table_is_named_after_job(spark, tiny_data, tmp_path):
    run_job(spark, parse_arguments(["license_scan", tiny_data, str(tmp_path)]))
    expected = jobs.license_scan(spark, tiny_data).collect()
    assert_rows(read_table(spark, str(tmp_path), "license_scan"), expected)


def test_archive_is_written_to_output_dir(spark, tiny_data, tmp_path):
    manifest_df = run_job(
        spark, parse_arguments(["page_archive", tiny_data, str(tmp_path)])
    )
    n_pages = read_table(spark, tiny_data, "pages").count()
    assert (
        PageArchive(str(tmp_path / "archive")).records(spark).count()
        == manifest_df.count()
        == n_pages
    )
