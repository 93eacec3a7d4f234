"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``
- ``labels``: ``doc_id`` and a ``quality`` of 0 or 1, for a subset of the documents
- ``benchmark``: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
- ``embeddings``: ``vec_id``, ``embedding``
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.llm.archive import PageArchive
from playcast.llm.decontamination import find_benchmark_passages
from playcast.llm.language import LanguageModel, LanguageTrainer
from playcast.llm.licenses import scan_licenses
from playcast.llm.mixing import SourceMixer, count_words
from playcast.llm.neighbours import NeighbourSearch
from playcast.llm.quality import MIN_SCORE, QualityModel, QualityTrainer
from playcast.llm.simhash import SimHash
from playcast.llm.tokens.counting import ByteLevelBpe, count_tokens
from playcast.llm.urls import ALLOW, BLOCK, filter_urls
from playcast.llm.warc import header_field
from playcast.sources.tables import read_table
from playcast.workspace import checkpoint, new_scratch_path

MIXER = SourceMixer(weights=(1, 2, 3), max_rate=3)
SIMHASH = SimHash(shingle_words=3, max_distance=3)
NEIGHBOUR_SEARCH = NeighbourSearch(k=20)
QUERY_SAMPLE_INTERVAL = 20

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Pages have no fetch timestamp. A fixed date keeps the output byte-identical across runs.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and its sampled words."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = checkpoint(docs.select("doc_id", "source", count_words().alias("size")))
    return MIXER.assign_copies(doc_sizes, F.col("size")).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
        "source",
        "mix.rate",
        "mix.copies",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family match positions, detected licences and their terms."""
    findings = F.col("license.findings")
    name_findings = F.filter(findings, lambda finding: finding["kind"] == "name")

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs).select(
        "doc_id",
        "license.n_words",
        F.size(name_findings).cast("long").alias("n_base"),
        F.array_min(name_findings["word"]).alias("first_word"),
        F.array_max(name_findings["word"]).alias("last_word"),
        format_labels(name_findings).alias("base_labels"),
        format_labels(findings).alias("labels"),
        "license.score",
        "license.terms",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE``. It defaults to the ``TOKENIZER_DIR`` env var.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), ByteLevelBpe.from_file(path)
    )
    over_limit = F.col("tokens.n_tokens") > TOKEN_LIMIT
    return counts.select("doc_id", "tokens.*", over_limit.alias("over_limit"))


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC records to the new directory ``output_dir``, and read them back."""
    pages = read_table(spark, data_dir, "pages")
    archive = PageArchive(output_dir or new_scratch_path(spark, "page-archive"))
    archive.store_pages(pages, UNKNOWN_CAPTURE_TIME)
    key_type = pages.schema["page_id"].dataType
    return archive.records(spark).select(
        header_field("Page-ID").cast(key_type).alias("page_id"),
        F.length("full_payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        header_field("Refers-To-Page-ID").cast(key_type).alias("refers_to"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, and flag documents in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_language_model(docs)
        .identify(docs)
        .select(
            "doc_id",
            _is_language_holdout().alias("held_out"),
            F.col("language.lang").alias("lang_pred"),
            "language.score",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate cluster."""
    groups = SIMHASH.group(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's contaminated words and matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_hit = F.size("overlap.hit_words").cast("long")
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "overlap.n_words",
        n_hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other vectors for each ``vec_id`` divisible by ``QUERY_SAMPLE_INTERVAL``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NEIGHBOUR_SEARCH.find(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and flag the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return (
        fit_quality_model(docs, read_table(spark, data_dir, "labels"))
        .score(docs)
        .select(
            "doc_id",
            _is_quality_holdout().alias("held_out"),
            "quality.score",
            (F.col("quality.score") >= MIN_SCORE).cast("int").alias("predicted"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, with the deciding rule or score."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, URL_RULES).select("page_id", "url_filter.*")


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train on 80% of the documents, holding out the rest for evaluation."""
    return LanguageTrainer().fit(docs.filter(~_is_language_holdout()))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on 75% of the labels, holding out the rest for evaluation."""
    return QualityTrainer().fit(docs, labels.filter(~_is_quality_holdout()))


def _is_language_holdout() -> Column:
    return _is_in_fold(0, n_folds=5)


def _is_quality_holdout() -> Column:
    return _is_in_fold(2, n_folds=4)


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
