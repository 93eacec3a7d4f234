"""Build a training corpus: filter by language and quality, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is checkpointed to Parquet, so losing an executor recomputes at most one stage.

Every stage except the last preserves the input schema, including extra columns. Empty input
produces empty output, and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playcast.llm import jobs
from playcast.llm.decontamination import drop_contaminated
from playcast.llm.mixing import count_words
from playcast.session import build_session
from playcast.sources.tables import read_table, write_table
from playcast.workspace import new_scratch_path

# Low enough to keep texts split evenly between two languages, which score just under 0.5.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below the language threshold.

    The model is trained on the ``lang`` column of ``docs``. Rows with a null ``lang`` and duplicate
    rows are scored like any other row.
    """
    return jobs.fit_language_model(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Filter texts with a quality model trained on ``labels``. Null text is treated as empty.

    Duplicate rows get the same result. If no document is labeled, all rows are kept.
    """
    return jobs.fit_quality_model(
        docs, read_table(spark, tables_dir, "labels")
    ).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near-duplicates.

    Identical rows count as duplicates, and all texts without words form a single group.
    """
    return jobs.SIMHASH.keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Drop texts that contain a passage from ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words meets its target weight.

    Copies are numbered in ``copy_no``, overwriting any existing column of that name. A null source
    is treated as a separate source, and texts without words are dropped. Duplicate rows are counted
    individually and sampled the same number of times.
    """
    return jobs.MIXER.mix(docs, count_words())


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_filter", keep_good_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run_pipeline(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on ``documents``, writing one table per stage to ``output_dir``.

    ``output_dir`` defaults to a new directory under the session's shared directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, tables_dir), output_dir, name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for each stage's table")
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    args = parser.parse_args()
    with build_session(args.master) as spark:
        run_pipeline(spark, args.tables, args.output)
        for name, _ in PIPELINE_STAGES:
            print(f"{name}: {read_table(spark, args.output, name).count():,} rows")


if __name__ == "__main__":
    main()
