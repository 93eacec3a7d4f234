import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playcast.llm import jobs, jobs_sql
from playcast.llm.archive import PageArchive
from playcast.llm.warc import header_field, build_record_headers, read_warc, write_warc
from playcast.session import sql_settings
from playcast.sources.tables import create_small_dataframe, write_table
from tests.llm import corpus
from tests.support import assert_matches_sql, assert_rows, physical_plan

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURED = datetime(2020, 2, 3, 4, 5, 6, tzinfo=UTC)

# Synthetic pages, some of which attempt WARC header or record injection.
PAGES = [
    (9, "http://a.test/", "é" * 50),
    (10, None, "é" * 50),
    (-3, "http://b.test/\r\nWARC-Type: revisit\r\n\r\n", "é" * 50),
    (4, "http://c.test/", "x" * 99),
    (5, "http://c.test/", "x" * 99),
    (6, "", None),
    (7, "http://d.test/", ""),
    (8, "http://é.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00" * 50_000),
]


def _make_warc_record(
    record_type: bytes, block: bytes, extra_headers: bytes = b""
) -> bytes:
    headers = b"warc-type:  %b\r\n%bcontent-length: %d\r\n" % (
        record_type,
        extra_headers,
        len(block),
    )
    return b"WARC/1.0\r\n" + headers + b"\r\n" + block + b"\r\n\r\n"


def _collect_contents(records_df):
    return sorted(map(tuple, records_df.select("head", "payload").collect()))


def test_job_matches_reference_sql(spark, tiny_data):
    assert_matches_sql(
        jobs.page_archive(spark, tiny_data), tiny_data, jobs_sql.ARCHIVED_PAGES_SQL
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_job_matches_reference_sql_on_edge_cases(spark, tmp_path, rows):
    data_dir = str(tmp_path)
    pages_df = create_small_dataframe(spark, rows, PAGE_SCHEMA)
    write_table(corpus.with_clashing_columns(pages_df), data_dir, "pages")
    assert_matches_sql(
        jobs.page_archive(spark, data_dir), data_dir, jobs_sql.ARCHIVED_PAGES_SQL
    )


def test_records_round_trip_through_archive_and_warc_files(spark, tmp_path):
    pages = PAGES + PAGES[:3] + [(None, None, "é" * 50)]
    pages_df = create_small_dataframe(spark, pages, PAGE_SCHEMA)
    archive = PageArchive(str(tmp_path / "it's an archive"))
    archive.store_pages(pages_df, CAPTURED)
    assert spark.read.parquet(f"{archive.path}/payloads").count() == 4
    records_df = archive.records(spark)
    expected_headers = build_record_headers(pages_df, CAPTURED).collect()
    assert_rows(records_df.select("head", F.sha2("payload", 256)), expected_headers)
    payloads_df = records_df.select(
        header_field("Page-ID").cast("long"), "full_payload"
    )
    assert_rows(
        payloads_df, [(page_id, (html or "").encode()) for page_id, _, html in pages]
    )
    write_warc(records_df, str(tmp_path / "files"))
    assert _collect_contents(
        read_warc(spark, str(tmp_path / "files"))
    ) == _collect_contents(records_df)

    header_names = (
        "WARC-Type",
        "WARC-Record-ID",
        "WARC-Refers-To",
        "Page-ID",
        "warc-date",
    )
    headers = records_df.select(*map(header_field, header_names)).collect()
    (response_id,) = {
        row[1] for row in headers if row[3] == "-3" and row[0] == "response"
    }
    assert [row[2] for row in headers if row[0] == "revisit"] == [response_id] * 5
    assert {row[4] for row in headers} == {"2020-02-03T04:05:06Z"}


@pytest.mark.parametrize("hot_records", [1_000, 2])
def test_external_warc_round_trips_byte_for_byte(spark, tmp_path, hot_records):
    image = bytes(range(256))
    http_header = b"Content-Type: application/http\r\n"
    digest_header = (
        b"WARC-Payload-Digest: sha256:%b\r\n"
        % hashlib.sha256(image).hexdigest().encode()
    )
    original_records = [
        _make_warc_record(b"warcinfo", b"software: none\r\n\r\nmore"),
        *(
            _make_warc_record(
                b"response", b"HTTP/1.1 200 \xff%d\n\n" % n + image, http_header
            )
            for n in range(30)
        ),
        _make_warc_record(b"resource", b""),
        _make_warc_record(
            b"revisit", b"HTTP/1.1 304\r\n\r\n", http_header + digest_header
        ),
        _make_warc_record(b"revisit", b"", b"WARC-Payload-Digest: sha1:UNKNOWN\r\n"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, original_records))
    )
    archive = PageArchive(str(tmp_path / "archive"))
    archive.store(
        read_warc(spark, str(tmp_path / "crawl.warc.gz")).withColumn(
            "address", F.lit(1)
        )
    )
    rows = archive.records(spark, hot_records).orderBy("offset").collect()
    assert [row["head"] + row.payload + b"\r\n\r\n" for row in rows] == original_records
    assert [row.full_payload for row in rows[-4:]] == [image, b"", image, None]
    assert rows[1].offset == len(original_records[0]) and {
        row.address for row in rows
    } == {1}
    assert spark.read.parquet(f"{archive.path}/payloads").count() == 3


def test_reading_does_not_shuffle_payloads(spark, tmp_path, capsys):
    archive = PageArchive(str(tmp_path / "archive"))
    archive.store_pages(create_small_dataframe(spark, PAGES[:4], PAGE_SCHEMA), CAPTURED)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(archive.records(spark), capsys)
    assert "Bucketed: true" in plan and plan.count(") Exchange") == 1


@pytest.mark.parametrize(
    "payloads, complaint", [([b"forged"], "doesn't match"), ([], "missing")]
)
def test_corrupt_or_missing_payload_raises(spark, tmp_path, payloads, complaint):
    archive = PageArchive(str(tmp_path / "archive"))
    archive.store_pages(create_small_dataframe(spark, PAGES[:1], PAGE_SCHEMA), CAPTURED)
    (part_file,) = tmp_path.glob("archive/payloads/*.parquet")
    digests = pq.read_table(part_file)["digest"][: len(payloads)]
    pq.write_table(
        pa.table({"digest": digests, "payload": pa.array(payloads, pa.binary())}),
        part_file,
    )
    part_file.with_name(f".{part_file.name}.crc").unlink()
    with pytest.raises(PySparkException, match=complaint):
        archive.records(spark).collect()


def test_truncated_warc_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(_make_warc_record(b"resource", b"whole")[:-6])
    with pytest.raises(PySparkException, match="malformed"):
        read_warc(spark, str(tmp_path / "cut.warc")).collect()
