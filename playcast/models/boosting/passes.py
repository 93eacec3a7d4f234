"""Spark jobs that run boosting passes over the cached training blocks.

Each pass covers all trees being grown, across all classes and fits, so five-fold cross-validation
takes no more jobs than a single fit. Training rows are never moved out of their task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playcast.models.boosting.blocks import (
    BLOCK_SCHEMA,
    LESSON_COLUMNS,
    STATE_COLUMNS,
    Cohort,
    Figures,
    build_blocks,
    pack,
    read_blocks,
    unpack,
)
from playcast.models.boosting.growth import SPLIT, best_splits, splits_at
from playcast.models.boosting.histograms import Histogram
from playcast.models.boosting.lessons import (
    Request,
    read_lessons,
    splits_of_all_levels,
    sum_leaves,
)
from playcast.models.boosting.lookahead import Lookahead
from playcast.models.boosting.routing import value_routers
from playcast.models.boosting.trees import Rounds
from playcast.models.boosting.workers import prepare_worker
from playcast.session import sql_settings
from playcast.workspace import checkpoint

# Each merge sums at most MERGE_FAN_IN histograms of about STRIPE_CELLS cells (32 bytes per cell).
MERGE_FAN_IN = 32
STRIPE_CELLS = 1 << 17

# Merge on the driver to avoid a shuffle when the total cell count across tasks cannot exceed this.
# The limit is only one megabyte because a fit runs hundreds of passes.
COLLECTED_CELLS = 1 << 15

# After an executor is lost, its blocks are recomputed for at most this many boosting rounds.
ROUNDS_PER_CHECKPOINT = 5

# Send blocks to Python roughly one at a time, so buffers are reused and stay in the CPU cache.
# By default, a task's blocks would be copied into one batch, newly allocated on every pass.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(256 << 10)}

HISTOGRAM_SCHEMA = pa.schema(
    {
        "request_no": pa.int32(),
        "stripe": pa.int32(),
        "cells": pa.binary(),
        "sums": pa.binary(),
    }
)
SPLIT_SCHEMA = pa.schema({"request_no": pa.int32(), "splits": pa.binary()})

Batches = Iterator[pa.RecordBatch]


class HistogramStripe(NamedTuple):
    """The histogram for one stripe (subset) of a request's nodes."""

    request_no: int
    stripe: int
    histogram: Histogram


class PassRunner:
    """Runs passes over the cached blocks of a cohort of fits, all initialised from ``start``."""

    def __init__(self, situations: DataFrame, cohort: Cohort, start: Rounds) -> None:
        self.blocks, self.n_shards = build_blocks(situations, cohort)
        self.cohort, self.round_no = cohort, 0
        self._settled: dict[tuple[int, int], np.ndarray] = {}
        self._ahead: dict[tuple[int, int], Lookahead] = {}
        self.at_start = self.advance(dict.fromkeys(range(len(cohort.fits)), start))

    def best_splits(self, requests: list[Request]) -> list[np.ndarray]:
        """Return each request's best splits. Histogram merges are exact wherever they run."""
        if self.n_shards > 1:
            return self._look_ahead(requests)
        # A single shard needs no merge between levels, so a round's first pass computes them all.
        if roots := [request for request in requests if len(request.tree) == 1]:
            self._settled = dict(
                zip((root.key for root in roots), self._run_pass(roots))
            )
        return [
            splits_at(self._settled[request.key], request.nodes) for request in requests
        ]

    def advance(self, rounds: dict[int, Rounds]) -> dict[int, Figures]:
        """Update each fit's probabilities with its finished trees and return its metrics.

        Fits missing from ``rounds`` are dropped.
        """
        fits = self.cohort.fits
        next_round = self.round_no + 1
        router_args = self.cohort.widths, self.cohort.n_situations // self.n_shards

        def add_trees(batches: Batches) -> Batches:
            prepare_worker()
            for fit_no, fit_blocks in groupby(
                read_blocks(batches), lambda block: block.fit_no
            ):
                if fit_no in rounds:
                    args = (
                        fits[fit_no],
                        value_routers(rounds[fit_no], *router_args),
                        next_round,
                    )
                    last_block, metrics = None, []
                    for block in fit_blocks:
                        if last_block:
                            yield last_block.to_batch()
                        last_block = block.advanced(*args)
                        metrics.append(last_block.figures())
                    yield last_block.to_batch(np.sum(metrics, axis=0))

        previous_df = self.blocks
        with sql_settings(previous_df.sparkSession, SMALL_ARROW_BATCH_CONF):
            updated_df = previous_df.selectExpr(*STATE_COLUMNS).mapInArrow(
                add_trees, BLOCK_SCHEMA
            )
            # Skip caching after the last round, when only the metrics are read.
            if next_round <= self.cohort.n_rounds:
                if self.round_no % ROUNDS_PER_CHECKPOINT == 0:
                    updated_df = checkpoint(updated_df)
                updated_df.persist()
            self.blocks, self.round_no = updated_df, next_round
            try:
                metric_rows = (
                    self.blocks.selectExpr("fit_no", "figures").dropna().collect()
                )
            finally:
                previous_df.unpersist()
        totals = {fit_no: np.zeros(len(Figures._fields)) for fit_no in rounds}
        for fit_no, metrics in metric_rows:
            totals[fit_no] += metrics
        return {
            fit_no: Figures(*metrics.tolist()) for fit_no, metrics in totals.items()
        }

    def close(self) -> None:
        self.blocks.unpersist()

    def _look_ahead(self, requests: list[Request]) -> list[np.ndarray]:
        """Reuse splits from the round's earlier passes, running another only for missing ones."""
        for root in (request for request in requests if len(request.tree) == 1):
            max_leaves = STRIPE_CELLS // int(self.cohort.widths[root.features].sum())
            self._ahead[root.key] = Lookahead(
                root, self._ahead.get(root.key), max_leaves
            )
        pending = [self._ahead[request.key].draft(request) for request in requests]
        if pending := [request for request in pending if request]:
            for pending_request, splits in zip(pending, self._run_pass(pending)):
                self._ahead[pending_request.key].learn(pending_request, splits)
        return [self._ahead[request.key].answer() for request in requests]

    def _run_pass(self, requests: list[Request]) -> list[np.ndarray]:
        task = _LevelTask(self.cohort, requests, STRIPE_CELLS, self.n_shards)
        with sql_settings(self.blocks.sparkSession, SMALL_ARROW_BATCH_CONF):
            splits_table = self._find_splits(task)
        chunks_by_request = [[] for _ in requests]
        for request_no, splits in zip(*splits_table.to_pydict().values()):
            chunks_by_request[request_no].append(splits)
        return [np.frombuffer(b"".join(chunks), SPLIT) for chunks in chunks_by_request]

    def _find_splits(self, task: _LevelTask) -> pa.Table:
        df = self.blocks.selectExpr(*LESSON_COLUMNS)
        if self.n_shards == 1:
            return df.mapInArrow(
                task.sum_and_choose, from_arrow_schema(SPLIT_SCHEMA)
            ).toArrow()
        partial_df = df.mapInArrow(task.sum_up, from_arrow_schema(HISTOGRAM_SCHEMA))
        if self.n_shards * sum(map(task.max_cells, task.requests)) <= COLLECTED_CELLS:
            return task.merge_and_choose(partial_df.toArrow())
        return self._choose_on_cluster(partial_df, task).toArrow()

    def _choose_on_cluster(self, partial_df: DataFrame, task: _LevelTask) -> DataFrame:
        """Merge each stripe's histograms, in stages if there are many, and pick the best splits."""
        keys = ["request_no", "stripe"]

        def merge_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            return _to_table(_merge_histograms(table)).append_column(
                "part", pa.array([key[-1]])
            )

        def select_splits(table: pa.Table) -> pa.Table:
            return task.merge_and_choose(table)

        partition_id = F.spark_partition_id()
        n_partitions = self.n_shards
        while n_partitions > MERGE_FAN_IN:
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            salted_df = partial_df.withColumn("part", partition_id % n_partitions)
            partial_df = salted_df.groupBy(*keys, "part").applyInArrow(
                merge_group, salted_df.schema
            )
            partition_id = F.col("part")
        return partial_df.groupBy(*keys).applyInArrow(
            select_splits, from_arrow_schema(SPLIT_SCHEMA)
        )


class _LevelTask(NamedTuple):
    """Task-side logic that computes histograms and splits for the requests in one pass."""

    cohort: Cohort
    requests: list[Request]
    stripe_cells: int
    n_shards: int

    def max_cells(self, request: Request) -> int:
        widths = self.cohort.widths[request.features]
        return int(
            np.minimum(len(request.nodes) * widths, self.cohort.n_situations).sum()
        )

    def sum_up(self, batches: Batches) -> Batches:
        for request_no, _, histogram in self._histograms(batches):
            request = self.requests[request_no]
            stripes = request.stripes(
                math.ceil(self.max_cells(request) / self.stripe_cells)
            )
            parts = (
                HistogramStripe(request_no, *item)
                for item in enumerate(histogram.stripes(stripes))
            )
            yield from _to_table(
                part for part in parts if len(part.histogram.cells)
            ).to_batches()

    def sum_and_choose(self, batches: Batches) -> Batches:
        """Find all splits for single-shard fits, whose size is bounded by ``MAX_TASK_LOAD``."""
        prepare_worker()
        for fit_no, fit_data in read_lessons(batches, self.cohort.widths):
            shard = list(fit_data)
            for request_no, root in self._requests_of(fit_no).items():
                levels = splits_of_all_levels(root, shard, self.cohort)
                splits = b"".join(level.tobytes() for level in levels)
                yield pa.record_batch([[request_no], [splits]], schema=SPLIT_SCHEMA)

    def merge_and_choose(self, table: pa.Table) -> pa.Table:
        request_nos, splits = [], []
        for request_no, _, histogram in _merge_histograms(table):
            request = self.requests[request_no]
            settings = self.cohort.fits[request.fit_no].settings
            nodes = np.append(request.nodes, request.above)
            full_histogram = histogram.with_ancestors(request.parent_slots())
            request_nos.append(request_no)
            splits.append(best_splits(full_histogram, nodes, settings).tobytes())
        return pa.table([request_nos, splits], schema=SPLIT_SCHEMA)

    def _histograms(self, batches: Batches) -> Iterator[HistogramStripe]:
        """Yield one histogram per request, aggregated over this task's rows for its fit."""
        prepare_worker()
        n_situations = self.cohort.n_situations // self.n_shards
        for fit_no, fit_data in read_lessons(batches, self.cohort.widths):
            requests = self._requests_of(fit_no)
            sums = sum_leaves(
                list(requests.values()), fit_data, self.cohort, n_situations
            )
            yield from (
                HistogramStripe(i, 0, histogram)
                for i, histogram in zip(requests, sums)
                if histogram
            )

    def _requests_of(self, fit_no: int) -> dict[int, Request]:
        return {
            i: request
            for i, request in enumerate(self.requests)
            if request.fit_no == fit_no
        }


def _to_table(parts: Iterable[HistogramStripe]) -> pa.Table:
    rows = [
        (request_no, stripe, *map(pack, histogram))
        for request_no, stripe, histogram in parts
    ]
    return pa.table(
        [list(map(itemgetter(index), rows)) for index in range(4)],
        schema=HISTOGRAM_SCHEMA,
    )


def _merge_histograms(table: pa.Table) -> Iterator[HistogramStripe]:
    histograms = defaultdict(list)
    for request_no, stripe, *tensors in zip(
        *table.select(HISTOGRAM_SCHEMA.names).columns
    ):
        histograms[request_no.as_py(), stripe.as_py()].append(
            Histogram(*map(unpack, tensors))
        )
    return (
        HistogramStripe(*key, Histogram.merged(parts))
        for key, parts in histograms.items()
    )
