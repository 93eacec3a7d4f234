"""Compute loss curves and node statistics by scoring labelled rows one tree at a time.

Rows are first aggregated into situations (distinct feature combinations). Each task then keeps
running totals proportional to model size, so no rows-by-trees result is materialised or shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.probabilities import PROBABILITY_FLOOR
from playcast.models.boosting.binning import in_bin_numbers, with_thresholds_of
from playcast.models.boosting.ensemble import TreeEnsemble, to_feature_matrix
from playcast.models.boosting.histograms import BinnedRows, row_statistics
from playcast.models.boosting.routing import (
    MAX_TABLE_WORDS,
    add_outcomes,
    value_routers,
)
from playcast.models.boosting.trees import (
    Rounds,
    find_leaf_indices,
    get_node_paths,
    take_unchecked,
    softmax,
    find_split_nodes,
)
from playcast.models.boosting.workers import prepare_worker
from playcast.models.design import Design
from playcast.operators.prepare import TEST, TRAIN
from playcast.sources.tables import to_ddl_schema, create_small_dataframe

NODE_KEY = ("model_name", "round_no", "class_index", "node_path")


def compute_loss_curves(
    models: Mapping[str, TreeEnsemble],
    rows: DataFrame,
    subsets: Sequence[str] = (TRAIN, TEST),
) -> DataFrame:
    """Return a ``<side>_logloss`` column for each subset, by ``model_name`` and ``round_no``."""
    spark = rows.sparkSession
    design = _get_shared_design(models)
    broadcasts = {name: model.broadcast(spark) for name, model in models.items()}
    rounds = [
        (name, i + 1)
        for name, model in models.items()
        for i in range(len(model.rounds))
    ]
    sum_cols = [f"{metric}_{subset}" for metric in ("loss", "n") for subset in subsets]

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepare_worker()
        binned = [
            _BinnedModel(model.value, len(design.features))
            for model in broadcasts.values()
        ]
        totals = np.zeros((len(rounds), 2, len(subsets)))
        for batch in batches:
            matrix, counts = _to_arrays(batch, design)
            subset_mask = np.equal.outer(
                subsets, batch["side"].to_numpy(zero_copy_only=False)
            )
            totals[:, 1] += (subset_mask * counts.sum(axis=0)).sum(axis=1)
            curves = (model.losses(matrix, counts) for model in binned)
            totals[:, 0] += [
                (subset_mask * loss).sum(axis=1) for curve in curves for loss in curve
            ]
        columns = [np.arange(len(rounds)), *totals.reshape(len(rounds), -1).T]
        yield pa.record_batch(columns, names=["step", *sum_cols])

    schema = ", ".join(["step bigint", *(f"`{name}` double" for name in sum_cols)])
    mean_exprs = (
        F.try_divide(F.sum(f"loss_{subset}"), F.sum(f"n_{subset}")).alias(
            f"{subset}_logloss"
        )
        for subset in subsets
    )
    situations = design.situations(rows, by=["side"])
    losses_df = (
        situations.mapInArrow(sum_losses, schema).groupBy("step").agg(*mean_exprs)
    )
    steps_df = create_small_dataframe(
        spark,
        [(step, *key) for step, key in enumerate(rounds)],
        "step bigint, model_name string, round_no int",
    )
    return steps_df.join(losses_df, "step", "left").drop("step")


def count_node_visits(models: Mapping[str, TreeEnsemble], rows: DataFrame) -> DataFrame:
    """Count the rows reaching each node as ``n_rows``, by ``NODE_KEY``. Omit unvisited nodes."""
    return _sum_by_node(models, rows, _leaf_counts, [])


def sum_node_gradients(
    models: Mapping[str, TreeEnsemble], rows: DataFrame
) -> DataFrame:
    """Return the :func:`count_node_visits` columns plus each node's ``gradient`` and ``cover``.

    These sum ``p - y`` and ``2p(1 - p)``, using probabilities from the preceding boosting rounds.
    """
    return _sum_by_node(models, rows, _leaf_gradients, ["gradient", "cover"])


def add_node_statistics(
    nodes_df: DataFrame, sums_df: DataFrame, l2_penalty: float = 1.0
) -> DataFrame:
    """Add ``n_rows``, ``cover`` and ``gain`` to the nodes, joining on ``NODE_KEY``.

    ``sums_df`` is the output of :func:`sum_node_gradients`. The gain may be negative. It is 0 for
    leaves and for splits where one child receives no rows.
    """
    tree_key, path = NODE_KEY[:-1], F.col("node_path")
    score = F.col("gradient") ** 2 / (F.col("cover") + l2_penalty)

    def build_target(node_path: Column, is_child: bool) -> Column:
        return F.struct(node_path.alias("node_path"), F.lit(is_child).alias("is_child"))

    # Emit each node under both its own path and its parent's to avoid a self-join.
    parent_path = F.when(path != "", F.left(path, F.length(path) - 1))
    targets = F.inline(
        F.array(build_target(path, False), build_target(parent_path, True))
    )
    is_child = F.col("is_child")
    gain = F.sum(F.when(is_child, score).otherwise(-score))
    stats_df = (
        sums_df.select(*tree_key, targets, "n_rows", "gradient", "cover")
        .groupBy(*NODE_KEY)
        .agg(
            F.sum(F.when(~is_child, F.col("n_rows"))).alias("n_rows"),
            F.sum(F.when(~is_child, F.col("cover"))).alias("cover"),
            F.when(F.count_if(is_child) == 2, gain).alias("gain"),
        )
    )
    return nodes_df.join(stats_df, list(NODE_KEY), "left").fillna(
        0, ["n_rows", "cover", "gain"]
    )


def _sum_by_node(
    models: Mapping[str, TreeEnsemble],
    rows: DataFrame,
    aggregate_leaves: Callable[[Rounds, np.ndarray, np.ndarray], Iterator[np.ndarray]],
    metrics: list[str],
) -> DataFrame:
    """Sum row counts and ``metrics`` by node.

    ``aggregate_leaves`` yields one array per tree: each leaf's row count, then its ``metrics``.
    """
    design = _get_shared_design(models)
    broadcasts = {
        name: model.broadcast(rows.sparkSession) for name, model in models.items()
    }
    columns = [*NODE_KEY, "n_rows", *metrics]

    def sum_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            matrix, counts = _to_arrays(batch, design)
            for name, model in broadcasts.items():
                for tree_no, sums in enumerate(
                    aggregate_leaves(model.value, matrix, counts)
                ):
                    totals[name, *divmod(tree_no, len(design.classes))] += sums
        records = []
        for (name, round_index, class_index), sums in totals.items():
            tree = broadcasts[name].value[round_index][class_index]
            for split, left in reversed(list(zip(*find_split_nodes(tree)))):
                sums[split] = sums[left] + sums[left + 1]
            records += [
                (name, round_index + 1, class_index, path, int(n_rows), *metric_values)
                for path, (n_rows, *metric_values) in zip(
                    get_node_paths(tree), sums.tolist()
                )
                if n_rows
            ]
        if records:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*records)], names=columns
            )

    types = [
        "string",
        "bigint",
        "bigint",
        "string",
        "bigint",
        *["double"] * len(metrics),
    ]
    partial_df = design.situations(rows).mapInArrow(
        sum_nodes, to_ddl_schema(dict(zip(columns, types)))
    )
    sum_exprs = (F.sum(name).alias(name) for name in ["n_rows", *metrics])
    return partial_df.groupBy(*NODE_KEY).agg(*sum_exprs)


def _to_arrays(batch: pa.RecordBatch, design: Design) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and class count matrices, each with one column per situation."""
    return (
        to_feature_matrix(batch.select(design.features).columns),
        to_feature_matrix(batch.select(design.count_columns).columns),
    )


def _get_shared_design(models: Mapping[str, TreeEnsemble]) -> Design:
    designs = {model.design for model in models.values()}
    if len(designs) != 1:
        raise ValueError("Replaying takes one or more models with the same design")
    return designs.pop()


class _BinnedModel:
    """An ensemble that bins rows by its thresholds once, then looks up their leaves."""

    def __init__(self, rounds: Rounds, n_features: int) -> None:
        self.thresholds = with_thresholds_of(rounds, [np.empty(0)] * n_features)
        self.widths = np.array([len(edges) + 1 for edges in self.thresholds])
        binned = [
            [in_bin_numbers(tree, self.thresholds) for tree in trees]
            for trees in rounds
        ]
        self.rounds = value_routers(binned, self.widths, MAX_TABLE_WORDS)

    def losses(self, matrix: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the total log-loss of each situation's rows after each boosting round."""
        bins = [
            edges.searchsorted(values, "right")
            for edges, values in zip(self.thresholds, matrix)
        ]
        rows = BinnedRows(
            np.array(bins, np.min_scalar_type(self.widths.max())), self.widths
        )
        margins = np.zeros(counts.shape)
        for routers in self.rounds:
            add_outcomes(margins, routers, rows)
            yield -(
                counts * np.log(np.maximum(softmax(margins), PROBABILITY_FLOOR))
            ).sum(axis=0)


def _leaf_counts(
    rounds: Rounds, rows: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    n_rows = counts.sum(axis=0)
    for trees in rounds:
        for tree in trees:
            yield np.bincount(find_leaf_indices(tree, rows), n_rows, len(tree))[
                :, np.newaxis
            ]


def _leaf_gradients(
    rounds: Rounds, rows: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    margins = np.zeros(counts.shape)
    n_rows = counts.sum(axis=0)
    for trees in rounds:
        for tree, margin, probability, n_class in zip(
            trees, margins, softmax(margins), counts
        ):
            leaves = find_leaf_indices(tree, rows)
            metrics = [
                n_rows,
                *row_statistics(probability, n_class, n_rows, second_order=True),
            ]
            yield np.column_stack(
                [np.bincount(leaves, metric, len(tree)) for metric in metrics]
            )
            margin += take_unchecked(tree["value"], leaves)
