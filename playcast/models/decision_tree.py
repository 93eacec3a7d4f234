"""Classification trees with exact split finding (Breiman, Friedman, Olshen and Stone, 1984).

MLlib's tree picks thresholds from a sample, and has neither a stopping rule relative to the root
nor cost-complexity pruning. This implementation grows one level per Spark query: count classes by
node, feature and value, compute running totals over the values, and select each node's best split.
Only the selected splits are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playcast.functions.combine import sum_columns
from playcast.functions.binning import split_threshold
from playcast.functions.codes import decode_category
from playcast.models.design import Design
from playcast.operators.bounds import collect_at_most
from playcast.operators.ordering import running_totals
from playcast.operators.prepare import is_complete
from playcast.sources.tables import create_small_dataframe
from playcast.workspace import checkpoint

# The tree is held in memory and applied as one expression, which limits its size.
MAX_NODES = 8191

# Per-row gains that match to this many decimal places are treated as tied.
GAIN_DECIMALS = 13

Impurity = Callable[[Sequence[Column]], Column]


def deviance(counts: Sequence[Column]) -> Column:
    """Return the class entropy multiplied by twice the row count."""
    n = sum_columns(counts)
    terms = (
        F.when(count > 0, count * F.ln(count / n)).otherwise(0.0) for count in counts
    )
    return -2 * sum_columns(terms)


def gini(counts: Sequence[Column]) -> Column:
    """Return the Gini impurity multiplied by the row count."""
    n = sum_columns(counts)
    return n - F.try_divide(
        sum_columns(count.cast("double") * count for count in counts), n
    )


@dataclass(frozen=True)
class TreeSettings:
    """Stopping criteria and pruning parameters for a decision tree.

    A split must remove at least ``min_gain_share`` of the root's impurity. Pruning keeps a leaf if
    it corrects more than ``leaf_cost`` times the number of rows that the root misclassifies.
    """

    impurity: Impurity = deviance
    max_depth: int | None = None
    min_leaf_rows: int = 1
    min_gain_share: float = 0.0
    leaf_cost: float | None = None


@dataclass(frozen=True)
class Node:
    """A node's training row counts per class and its split, if any. Lower values go left."""

    counts: tuple[int, ...]
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None

    @property
    def n_misclassified(self) -> int:
        return sum(self.counts) - max(self.counts)


class DecisionTreeModel(Model):
    """A fitted tree, with ``nodes`` keyed by their ``L``/``R`` path from the root."""

    def __init__(self, design: Design, nodes: dict[str, Node]) -> None:
        super().__init__()
        self.design = design
        self.nodes = nodes

    @classmethod
    def from_segments(cls, segments_df: DataFrame, design: Design) -> DecisionTreeModel:
        """Load a tree from the output of :meth:`segments`."""
        nodes = {}
        for row in collect_at_most(segments_df, MAX_NODES, "nodes"):
            counts = (
                round(row.n_rows * (row[f"share_{name}"] or 0))
                for name in design.classes
            )
            nodes[row.node_path] = Node(
                tuple(counts), row.feature, row.threshold, row.gain
            )
        return cls(design, nodes)

    @property
    def n_leaves(self) -> int:
        return sum(node.feature is None for node in self.nodes.values())

    def prediction(self) -> Column:
        """Return the majority class of each row's leaf, or null if any feature is missing.

        Ties go to the first class.
        """
        leaf_class = _route_to_leaf(
            self.nodes, lambda path: F.lit(self._commonest(self.nodes[path]))
        )
        return F.when(is_complete(self.design.features), leaf_class)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        proportions = _route_to_leaf(
            self.nodes, lambda path: F.lit(_class_proportions(self.nodes[path]))
        )
        probability = F.when(
            is_complete(self.design.features), proportions.cast("array<double>")
        )
        return dataset.withColumns(
            {"probability": probability, "predicted": self.prediction()}
        )

    def pruned(self, leaf_cost: float) -> DecisionTreeModel:
        """Return the smallest subtree that minimises misclassified rows plus a per-leaf penalty."""
        leaf_penalty = Fraction(str(leaf_cost)) * self.nodes[""].n_misclassified

        def prune(path: str) -> tuple[Fraction, dict[str, Node]]:
            node = self.nodes[path]
            cost_as_leaf = node.n_misclassified + leaf_penalty
            if node.feature is not None:
                (left_cost, left), (right_cost, right) = prune(path + "L"), prune(
                    path + "R"
                )
                if left_cost + right_cost < cost_as_leaf:
                    return left_cost + right_cost, {path: node, **left, **right}
            return cost_as_leaf, {path: Node(node.counts)}

        return DecisionTreeModel(self.design, prune("")[1])

    def segments(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its split, class proportions and SQL filter ``rule``."""
        share_fields = ", ".join(
            f"`share_{name}` double" for name in self.design.classes
        )
        return create_small_dataframe(
            spark,
            [
                (path, self._rule(path), node.feature, node.threshold, node.gain)
                + (sum(node.counts), self._commonest(node), *_class_proportions(node))
                for path, node in self.nodes.items()
            ],
            "node_path string, rule string, feature string, threshold double, gain double, "
            f"n_rows bigint, predicted string, {share_fields}",
        )

    def _commonest(self, node: Node) -> str:
        return self.design.classes[node.counts.index(max(node.counts))]

    def _rule(self, path: str) -> str:
        conditions = []
        for depth, branch in enumerate(path):
            split = self.nodes[path[:depth]]
            conditions.append(
                f"{split.feature} {'<' if branch == 'L' else '>='} {split.threshold}"
            )
        return " AND ".join(conditions) or "true"


class DecisionTree(Estimator):
    """A classification tree estimator that places thresholds midway between adjacent values.

    Ties go to the earlier feature, then to the lower threshold.
    """

    def __init__(self, design: Design, settings: TreeSettings) -> None:
        super().__init__()
        self.design = design
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> DecisionTreeModel:
        situations = checkpoint(self.design.situations(dataset))
        model = DecisionTreeModel(self.design, self._grow(situations))
        leaf_cost = self.settings.leaf_cost
        return model if leaf_cost is None else model.pruned(leaf_cost)

    def rank_root_splits(self, df: DataFrame) -> DataFrame:
        """Return each feature's best root split with its 1-based ``split_rank``."""
        class_indicators = (
            (F.col(self.design.label) == name).cast("long").alias(column)
            for name, column in zip(self.design.classes, self.design.count_columns)
        )
        root_df = self.design.usable(df).select(
            F.lit("").alias("node"), *self.design.features, *class_indicators
        )
        best_df = self._best_splits(
            self._value_counts(root_df), ["node", "feature"], None
        )
        rank_window = Window.partitionBy("node").orderBy(F.desc("merit"), "feature")
        ranked_df = best_df.withColumn("split_rank", F.row_number().over(rank_window))
        name = decode_category(F.col("feature"), self.design.features).alias("feature")
        return ranked_df.select(
            name, "threshold", "n_left", "n_right", "gain", "split_rank"
        )

    def _grow(self, situations: DataFrame) -> dict[str, Node]:
        totals = [
            F.coalesce(F.sum(name), F.lit(0)) for name in self.design.count_columns
        ]
        cardinalities = (F.approx_count_distinct(name) for name in self.design.features)
        root_counts, root_impurity, max_cardinality = situations.agg(
            F.array(*totals),
            self.settings.impurity(totals),
            F.array_max(F.array(*cardinalities)),
        ).first()
        min_gain = self.settings.min_gain_share * (root_impurity or 0.0)

        nodes = {"": Node(tuple(root_counts))}
        new_paths = [""]
        while frontier := [
            path for path in new_paths if self._may_split(path, nodes[path])
        ]:
            if len(nodes) + 2 * len(frontier) > MAX_NODES:
                raise ValueError(
                    f"The tree would outgrow {MAX_NODES} nodes; tighten its settings"
                )
            routed_df = situations.withColumn("node", _route_to_leaf(nodes, F.lit))
            counts = self._value_counts(routed_df.filter(F.col("node").isin(frontier)))
            best_df = self._best_splits(counts, ["node"], max_cardinality)
            new_paths = []
            for split in best_df.filter(
                (F.col("merit") > 0) & (F.col("gain") >= min_gain)
            ).collect():
                path, feature = split.node, self.design.features[split.feature]
                nodes[path] = Node(
                    nodes[path].counts, feature, split.threshold, split.gain
                )
                nodes[path + "L"] = Node(tuple(split.left))
                nodes[path + "R"] = Node(tuple(split.right))
                new_paths += [path + "L", path + "R"]
        return nodes

    def _may_split(self, path: str, node: Node) -> bool:
        below_max_depth = (
            self.settings.max_depth is None or len(path) < self.settings.max_depth
        )
        has_enough_rows = sum(node.counts) >= 2 * self.settings.min_leaf_rows
        return below_max_depth and has_enough_rows and node.n_misclassified > 0

    def _value_counts(self, routed_df: DataFrame) -> DataFrame:
        """Aggregate class counts by ``node``, ``feature`` index and ``value``."""
        values = F.array(*(F.col(name).cast("double") for name in self.design.features))
        columns = self.design.count_columns
        return (
            routed_df.select(
                "node", F.posexplode(values).alias("feature", "value"), *columns
            )
            .groupBy("node", "feature", "value")
            .agg(*(F.sum(name).alias(name) for name in columns))
        )

    def _best_splits(
        self, counts: DataFrame, keys: list[str], max_cardinality: int | None
    ) -> DataFrame:
        """Return the best split per group of ``keys``, with ``left`` and ``right`` class counts."""
        splits_df = running_totals(
            counts,
            ["value"],
            self.design.count_columns,
            by=["node", "feature"],
            with_next="value",
            largest_group=max_cardinality,
        ).select(*self._cut_columns)
        has_enough_rows = F.least("n_left", "n_right") >= max(
            self.settings.min_leaf_rows, 1
        )
        score = F.expr(f"rint(gain / (n_left + n_right) * 1e{GAIN_DECIMALS})")
        best_split = F.min_by(
            F.struct("*"), F.struct(-F.col("merit"), "feature", "threshold")
        )
        candidates_df = splits_df.filter(has_enough_rows).withColumn("merit", score)
        return candidates_df.groupBy(*keys).agg(best_split.alias("cut")).select("cut.*")

    @cached_property
    def _cut_columns(self) -> list[Column]:
        """Columns describing the split after each value, computed from cumulative class counts."""
        totals = [F.col(f"{name}_total") for name in self.design.count_columns]
        left = [F.col(f"{name}_so_far") for name in self.design.count_columns]
        right = [total - left_count for total, left_count in zip(totals, left)]
        impurity = self.settings.impurity
        return [
            F.col("node"),
            F.col("feature"),
            split_threshold(F.col("value"), F.col("value_next")).alias("threshold"),
            F.array(*left).alias("left"),
            F.array(*right).alias("right"),
            sum_columns(left).alias("n_left"),
            sum_columns(right).alias("n_right"),
            (impurity(totals) - (impurity(left) + impurity(right))).alias("gain"),
        ]


def _route_to_leaf(
    nodes: dict[str, Node], leaf_fn: Callable[[str], Column], path: str = ""
) -> Column:
    node = nodes[path]
    if node.feature is None:
        return leaf_fn(path)
    left, right = (_route_to_leaf(nodes, leaf_fn, path + branch) for branch in "LR")
    return F.when(F.col(node.feature) < node.threshold, left).otherwise(right)


def _class_proportions(node: Node) -> list[float | None]:
    n_rows = sum(node.counts)
    return [count / n_rows if n_rows else None for count in node.counts]
