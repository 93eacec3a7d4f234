"""A content-addressed archive of WARC records, stored as two Parquet tables in one directory.

``payloads`` holds deduplicated payloads keyed by SHA-256. ``heads`` holds each record's raw header
bytes and payload digest. Joining them reconstructs the records byte for byte.

Payloads are shuffled once, on write. Their table is bucketed by digest, so reads shuffle only the
headers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.parsing import quoted
from playcast.llm.frames import unique_column_name, with_column_evaluated_once
from playcast.llm.warc import (
    EMPTY_DIGEST,
    header_field,
    build_record_headers,
    encode_payload,
)
from playcast.sources.file_system import qualify_path

# To reduce join skew, digests with more than HOT_KEY_THRESHOLD records are spread over N_SALTS
# salts. Only the MAX_HOT_DIGESTS most frequent are salted; any hot digest beyond that limit
# accounts for less than 1 / MAX_HOT_DIGESTS of the records.
HOT_KEY_THRESHOLD = 1_000
MAX_HOT_DIGESTS = 1_000
N_SALTS = 64


@dataclass(frozen=True)
class PageArchive:
    """An archive stored under ``path``. The manifest is written last as a completion marker."""

    path: str

    def store(self, records: DataFrame) -> None:
        """Write records with ``head``, ``payload`` and any extra columns to a new archive.

        Null payloads are stored as empty bytes, and duplicate records are preserved.
        """
        digest_col = unique_column_name(records, "digest")
        payload = F.coalesce("payload", F.lit(b""))
        headers = records.withColumn(digest_col, F.sha2(payload, 256)).drop("payload")
        self._write(headers, digest_col, records.select(payload.alias("payload")))

    def store_pages(
        self,
        pages: DataFrame,
        captured_at: datetime,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
    ) -> None:
        """Write one record per page to a new archive. See :func:`build_record_headers`."""
        headers = build_record_headers(pages, captured_at, id_col, url_col, html_col)
        self._write(
            headers, "digest", pages.select(encode_payload(html_col).alias("payload"))
        )

    def records(
        self, spark: SparkSession, hot_key_threshold: int = HOT_KEY_THRESHOLD
    ) -> DataFrame:
        """Read the records, adding ``full_payload`` and its hex SHA-256, ``payload_digest``.

        For revisit records, the full payload is looked up by the SHA-256 in the header. Both
        columns are null if there is no match. Payload checksums are verified on read, and a
        mismatch or missing payload raises an error.
        """
        manifest = spark.read.schema("n_buckets int, address string").json(
            f"{self.path}/manifest"
        )
        n_buckets, digest_col = manifest.first()
        headers = spark.read.parquet(f"{self.path}/heads")
        join_key = unique_column_name(headers, "link")
        match_col = unique_column_name(headers, "found")

        header_digest = F.regexp_extract(
            header_field("WARC-Payload-Digest"), r"(?i)^sha-?256:(\w+)", 1
        )
        is_empty = F.col(digest_col) == EMPTY_DIGEST
        is_reference = is_empty & (header_field("WARC-Type") == "revisit")
        lookup_digest = F.when(
            is_reference, F.coalesce(F.lower(header_digest), F.lit(""))
        ).otherwise(F.col(digest_col))
        keyed_headers = with_column_evaluated_once(headers, join_key, lookup_digest)
        payloads = self._payloads(spark, n_buckets)
        joined = _join_payloads(
            keyed_headers, join_key, payloads, match_col, hot_key_threshold
        )

        full_payload = F.col(match_col)["payload"]
        required_payload = _value_or_raise(
            full_payload, full_payload.isNotNull(), "A payload is missing"
        )
        payload = F.when(is_empty, b"").otherwise(required_payload)
        new_columns = {
            "payload": payload,
            "full_payload": full_payload,
            "payload_digest": F.col(match_col)["digest"],
        }
        return joined.withColumns(new_columns).drop(digest_col, join_key, match_col)

    def _write(self, headers: DataFrame, digest_col: str, payloads: DataFrame) -> None:
        """Write the archive, using a second, independent hash to detect digest collisions.

        Partial aggregation deduplicates payloads within each task. The bucket count equals the
        number of shuffle partitions.
        """
        spark = headers.sparkSession
        checksum = F.xxhash64("payload")
        headers.write.parquet(f"{self.path}/heads", compression="zstd")
        unique_payload = _value_or_raise(
            F.first("payload"), F.min(checksum) == F.max(checksum), "Digests collide"
        )
        digest = F.sha2("payload", 256).alias("digest")
        payloads = payloads.groupBy(digest).agg(unique_payload.alias("payload"))
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with _temp_table_name(spark) as name:
            payloads.write.bucketBy(n_buckets, "digest").sortBy("digest").saveAsTable(
                name,
                format="parquet",
                path=self._payloads_uri(spark),
                compression="zstd",
            )
        manifest = [
            F.lit(n_buckets).alias("n_buckets"),
            F.lit(digest_col).alias("address"),
        ]
        spark.range(1, numPartitions=1).select(*manifest).write.json(
            f"{self.path}/manifest"
        )

    def _payloads(self, spark: SparkSession, n_buckets: int) -> DataFrame:
        """Read payloads via a temporary external table, as bucketing requires catalog metadata."""
        location = self._payloads_uri(spark).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} (digest string, payload binary) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return spark.table(name)

    def _payloads_uri(self, spark: SparkSession) -> str:
        """Return a fully qualified URI, as the catalog resolves relative paths in its warehouse."""
        return qualify_path(spark, f"{self.path}/payloads")


def _join_payloads(
    headers: DataFrame,
    join_key: str,
    payloads: DataFrame,
    match_col: str,
    hot_key_threshold: int,
) -> DataFrame:
    """Left join on ``join_key``, adding a ``match_col`` struct of digest and verified payload."""
    hot_key_counts = (
        headers.groupBy(join_key).count().filter(F.col("count") > hot_key_threshold)
    )
    hot_keys = [
        row[0]
        for row in hot_key_counts.orderBy(F.desc("count"), join_key)
        .limit(MAX_HOT_DIGESTS)
        .collect()
    ]

    digest_matches = F.sha2("payload", 256) == F.col("digest")
    entry = F.struct("digest", "payload")
    verified_entry = _value_or_raise(
        entry, digest_matches, "A payload doesn't match its digest"
    )
    payloads = payloads.select(
        F.col("digest").alias(join_key), verified_entry.alias(match_col)
    )
    if not hot_keys:
        return headers.join(payloads, join_key, "left")

    is_hot = F.col(join_key).isin(hot_keys)
    salt_col = unique_column_name(headers, "salt")
    # Hot payloads are replicated for every salt, so a row's salt does not affect the join result.
    salted_headers = headers.filter(is_hot).withColumn(
        salt_col, F.pmod(F.hash("head", F.spark_partition_id()), N_SALTS)
    )
    replicated_payloads = payloads.filter(is_hot).withColumn(
        salt_col, F.explode(F.lit(list(range(N_SALTS))))
    )
    hot_joined = salted_headers.join(
        replicated_payloads, [join_key, salt_col], "left"
    ).drop(salt_col)
    return (
        headers.filter(~is_hot).join(payloads, join_key, "left").unionByName(hot_joined)
    )


def _value_or_raise(value: Column, condition: Column, error_message: str) -> Column:
    return F.when(condition, value).otherwise(F.raise_error(error_message))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, preserving its data files."""
    name = quoted(f"payloads_{uuid.uuid4().hex}")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
