"""Build WARC records (ISO 28500) from pages, and read and write WARC files as DataFrames.

A record is a binary ``head`` followed by a binary ``payload``. The head holds the WARC header and,
for HTTP records, the HTTP header. The payload is empty for records that don't store their own.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.llm.batches import SLICE_BYTES
from playcast.llm.frames import MaterializedTable
from playcast.shipping import distribute_package
from playcast.workspace import checkpoint

# Smaller payloads aren't deduplicated, since a revisit record would take more space.
MIN_REVISIT_BYTES = 100

EMPTY_DIGEST = hashlib.sha256().hexdigest()

CRLF = "\r\n"
RECORD_END = 2 * CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILE_SCHEMA = "file string, offset bigint, head binary, payload binary"

_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def encode_payload(html_col: str = "html") -> Column:
    """Encode a page's text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")


def build_record_headers(
    pages_df: DataFrame,
    captured_at: datetime,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Return each page's record ``head`` and the ``digest`` of the payload that record stores.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest key becomes a response record and the rest become revisit records. Null keys sort last,
    and exact duplicates of the first row are also responses. Non-null keys are written to the
    ``Page-ID`` and ``Refers-To-Page-ID`` fields. A null URL becomes ``about:blank``, and line
    breaks in URLs are percent-encoded. Page content is read once and never shuffled.
    """
    metadata_df = pages_df.select(
        F.struct(
            F.col(key_col).isNull().alias("lacks_key"),
            F.col(key_col).alias("key"),
            F.coalesce(F.col(url_col).cast("string"), F.lit("about:blank")).alias(
                "url"
            ),
        ).alias("page"),
        F.sha2(encode_payload(html_col), 256).alias("digest"),
        F.length(encode_payload(html_col)).alias("n_bytes"),
    )
    metadata_df = checkpoint(metadata_df)
    duplicates = MaterializedTable.of(
        metadata_df.filter(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("first"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )

    page = F.col("page")
    canonical_page = F.col("first")
    is_revisit = F.coalesce(page != canonical_page, F.lit(False))
    stored_bytes = F.when(is_revisit, 0).otherwise(F.col("n_bytes"))
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    revisit_fields = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(canonical_page, date),
        "WARC-Refers-To-Target-URI": canonical_page["url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": canonical_page["key"],
    }
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("n_bytes"),
        },
    )
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(page, date),
            "WARC-Date": date,
            "WARC-Target-URI": page["url"],
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "Page-ID": page["key"],
            **{
                name: F.when(is_revisit, value)
                for name, value in revisit_fields.items()
            },
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + stored_bytes,
        },
    )
    return metadata_df.join(duplicates.for_join, "digest", "left").select(
        F.concat(warc_header, http_header).cast("binary").alias("head"),
        F.when(is_revisit, EMPTY_DIGEST).otherwise(F.col("digest")).alias("digest"),
    )


def header_field(name: str, head: str = "head") -> Column:
    """Extract a WARC header field by case-insensitive name, or null if it is missing or empty."""
    header = F.substring_index(
        F.make_valid_utf8(F.col(head).cast("string")), RECORD_END, 1
    )
    value = F.regexp_extract(header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def write_warc(records_df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to the new directory ``path``, compressed per file."""
    content = F.concat("head", "payload").cast("string")
    records_df.select(content).write.text(
        path, compression=compression, lineSep=RECORD_END
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB each into a DataFrame with ``FILE_SCHEMA``.

    ``offset`` is measured in uncompressed bytes. Malformed or truncated records raise an error.
    """
    distribute_package(spark)
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select("path", "content").mapInArrow(_split_files, FILE_SCHEMA)


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Join the start line, non-null fields and a blank line, percent-encoding CR/LF in values."""
    lines = []
    for name, value in fields.items():
        value = F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D"))
        lines.append(
            F.concat(F.lit(f"{name}: "), F.replace(value, F.lit("\n"), F.lit("%0A")))
        )
    return F.concat_ws(CRLF, F.lit(start_line), *lines, F.lit(CRLF))


def _record_id(page: Column, date: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record."""
    name_hash = F.sha2(F.concat_ws(" ", "digest", date, F.to_json(page)), 256)
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.open(stream)
            rows, flushed_offset = [], 0
            for offset, head, payload in _split_records(stream, path):
                rows.append(
                    {"file": path, "offset": offset, "head": head, "payload": payload}
                )
                if offset + len(payload) - flushed_offset >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, flushed_offset = [], offset + len(payload)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[int, bytes, bytes]]:
    offset = 0
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"No WARC record starts at byte {offset} of {path}")
        while (line := stream.readline()).strip():
            header += line
        header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(f"The WARC record at byte {offset} of {path} is malformed")
        separator = _HTTP_CONTENT_TYPE_PATTERN.search(
            header
        ) and _BLANK_LINE_PATTERN.search(block)
        payload_start = separator.end() if separator else 0
        yield offset, header + block[:payload_start], block[payload_start:]
        offset += len(header) + len(block) + len(RECORD_END)
