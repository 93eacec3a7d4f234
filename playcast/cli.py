"""Run the library's end-to-end jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playcast.football import FEED_TYPES
from playcast.models.forest import ForestModel
from playcast.plans.exploration import explore
from playcast.plans.feeds import ingest_feed_files
from playcast.plans.live import run_live_predictor, start_scoring
from playcast.plans.study import run_study
from playcast.session import build_session
from playcast.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    StreamTable,
    await_termination,
)
from playcast.streaming.watch import watch_csv

# Each job takes a SparkSession, a CSV input path and an output directory.
FILE_JOBS = {
    "explore": explore,
    "study": run_study,
    "predict": run_live_predictor,
    "ingest": ingest_feed_files,
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="playcast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in {**FILE_JOBS, "serve": serve}.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("input", help="folder of CSV files")
        subparser.add_argument("output", help="folder for the results")
        if job is serve:
            subparser.add_argument(
                "--model", required=True, help="folder of a saved forest"
            )
            subparser.add_argument(
                "--interval", default=DEFAULT_TRIGGER_INTERVAL, help="time per file"
            )
    return parser.parse_args(argv)


def serve(
    spark: SparkSession, input_dir: str, output_dir: str, model_path: str, interval: str
) -> None:
    """Score incoming feed files with a saved forest model until stopped."""
    predictions = StreamTable.under(output_dir, "live_predictions")
    feed = watch_csv(spark, input_dir, FEED_TYPES)
    await_termination(
        start_scoring(ForestModel.load(model_path), feed, predictions, interval)
    )


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command in FILE_JOBS:
        FILE_JOBS[args.command](spark, args.input, args.output).show(truncate=False)
    else:
        serve(spark, args.input, args.output, args.model, args.interval)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playcast").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run_command(spark, args)
