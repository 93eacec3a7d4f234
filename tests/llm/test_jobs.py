"""Test that every job returns the expected schema and values for empty and all-null inputs."""

import pytest

from playcast.llm import jobs
from playcast.sources.tables import create_small_dataframe, write_table
from tests.llm import corpus

TABLES = {
    "documents": corpus.DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Schema of each job's leading columns, and their expected values for an all-null input row.
RESULTS = {
    jobs.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
        (None, 0, 0, 0.0, 0),
    ),
    jobs.license_scan: (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double",
        (None, 0, 0, None, None, "", "", 0.0),
    ),
    jobs.token_counts: (
        "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
        (None, 0, 0, False),
    ),
    jobs.page_archive: (
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
        "refers_to bigint",
        (None, 0, EMPTY_SHA256, "response", None),
    ),
    jobs.language_id: (
        "doc_id bigint, held_out boolean, lang_pred string, score double",
        (None, False, "und", 0.0),
    ),
    jobs.simhash_groups: (
        "doc_id bigint, fingerprint string, component_id bigint",
        (None, "0" * 16, None),
    ),
    jobs.benchmark_overlap: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean",
        (None, 0, 0, 0, EMPTY_SHA256, False),
    ),
    jobs.nearest_neighbours: (
        "query_id bigint, rank int, vec_id bigint, score double",
        None,
    ),
    jobs.quality_scores: (
        "doc_id bigint, held_out boolean, score double, predicted int",
        (None, False, 0.5, 0),
    ),
    jobs.url_verdicts: (
        "page_id bigint, host string, path string, rule string, verdict string",
        (None, "", "", None, "allow"),
    ),
}


@pytest.fixture(scope="module", params=[0, 2], ids=["no_rows", "null_rows"])
def blank_tables(spark, tmp_path_factory, request):
    data_dir = str(tmp_path_factory.mktemp("blank"))
    for name, schema in TABLES.items():
        df = create_small_dataframe(
            spark, [[None] * len(schema.split(","))] * request.param, schema
        )
        write_table(corpus.with_clashing_columns(df), data_dir, name)
    return data_dir, request.param


@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_job_handles_empty_and_all_null_inputs(spark, blank_tables, job):
    (data_dir, n_rows), (schema, expected_row) = blank_tables, RESULTS[job]
    columns = [tuple(column.split()) for column in schema.split(", ")]
    result_df = job(spark, data_dir)
    assert result_df.dtypes[: len(columns)] == columns
    assert [row[: len(columns)] for row in result_df.collect()] == [expected_row] * (
        n_rows if expected_row else 0
    )
