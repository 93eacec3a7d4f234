"""Run one corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playcast.llm import jobs
from playcast.session import build_session
from playcast.sources.tables import write_table

JOBS = (
    jobs.source_mix,
    jobs.license_scan,
    jobs.token_counts,
    jobs.page_archive,
    jobs.language_id,
    jobs.simhash_groups,
    jobs.benchmark_overlap,
    jobs.nearest_neighbours,
    jobs.quality_scores,
    jobs.url_verdicts,
)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m playcast.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="name", metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("tables", help="folder with the input tables")
        subparser.add_argument(
            "output", help="folder for the result, a table named after the job"
        )
        subparser.set_defaults(job=job)
    return parser.parse_args(argv)


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write and return the job's result. A page archive is written next to its result table."""
    is_archive_job = args.job is jobs.page_archive
    options = {"output_dir": f"{args.output}/archive"} if is_archive_job else {}
    result = args.job(spark, args.tables, **options)
    return write_table(result, args.output, args.name)


def main() -> None:
    args = parse_arguments()
    with build_session(args.master) as spark:
        run_job(spark, args).show()


if __name__ == "__main__":
    main()
