"""Score with a fitted boosted ensemble, and convert it to and from a node table.

Hundreds of trees are too large for one generated Java method, and Spark would fall back to
interpreted execution. Instead, the trees are broadcast and applied to Arrow batches. Scoring is
stateless, so it also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from playcast.models.boosting.trees import (
    Rounds,
    update_margins,
    predict_class,
    create_leaves,
    get_node_paths,
    softmax,
)
from playcast.models.boosting.workers import prepare_worker
from playcast.models.design import Design
from playcast.shipping import distribute_package

# At 40 bytes per node, this bounds the broadcast model to 200 MB.
MAX_NODES = 5_000_000

NODE_COLUMNS = (
    "round_no",
    "class_index",
    "node_path",
    "is_leaf",
    "feature",
    "threshold",
    "gain",
    "cover",
    "leaf_value",
)
SCORE_TYPE = (
    StructType().add("probability", ArrayType(DoubleType())).add("predicted", "string")
)


class TreeEnsemble(Model):
    """A boosted tree model. ``rounds`` holds one tree per class for each boosting round.

    ``transform`` adds ``probability``, the softmax of the class margins (summed leaf values), and
    ``predicted``, the class with the largest margin, with ties going to the last class. Both are
    null for rows with a missing feature value.
    """

    def __init__(self, design: Design, rounds: Rounds) -> None:
        super().__init__()
        self.design = design
        self.rounds = rounds

    @classmethod
    def from_node_table(cls, nodes_df: DataFrame, design: Design) -> TreeEnsemble:
        """Load a single model from a DataFrame with the ``NODE_COLUMNS``."""
        models = load_ensembles(
            nodes_df.withColumn("model_name", F.lit("only")), design
        )
        if not models:
            raise ValueError("The node table is empty")
        return models["only"]

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with the ``NODE_COLUMNS``. Inapplicable columns are null."""
        trees = [tree for class_trees in self.rounds for tree in class_trees]
        nodes = np.concatenate(trees)
        tree_index = np.repeat(
            np.arange(len(trees), dtype=np.int32), [len(tree) for tree in trees]
        )
        round_index, class_index = np.divmod(tree_index, len(self.design.classes))
        is_leaf = nodes["offset"] == 0
        columns = [
            round_index + 1,
            class_index,
            [path for tree in trees for path in get_node_paths(tree)],
            is_leaf,
            pa.array(self.design.features).take(
                pa.array(nodes["feature"], mask=is_leaf)
            ),
            pa.array(nodes["threshold"], mask=is_leaf),
            pa.array(nodes["gain"], mask=is_leaf),
            pa.array(nodes["cover"]),
            pa.array(nodes["value"], mask=~is_leaf),
        ]
        return spark.createDataFrame(pa.table(columns, names=NODE_COLUMNS))

    def first_rounds(self, n_rounds: int) -> TreeEnsemble:
        """Return the model truncated to its first ``n_rounds`` boosting rounds."""
        return TreeEnsemble(self.design, self.rounds[:n_rounds])

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast ``rounds`` and distribute the scoring code, once per executor."""
        _check_size(sum(len(tree) for trees in self.rounds for tree in trees))
        distribute_package(spark)
        return spark.sparkContext.broadcast(self.rounds)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = F.col("_scores.stage_0")
        return (
            dataset.withColumn(
                "_scores", self._scores(dataset.sparkSession, [len(self.rounds)])
            )
            .withColumns({name: scores[name] for name in SCORE_TYPE.names})
            .drop("_scores")
        )

    def transform_staged(self, df: DataFrame, stages: Sequence[int]) -> DataFrame:
        """Score each row at every round count in ``stages``, traversing the trees only once."""
        stage_structs = (
            F.struct(F.lit(n_rounds).alias("n_rounds"), f"_scores.stage_{index}.*")
            for index, n_rounds in enumerate(stages)
        )
        scored_df = df.withColumn("_scores", self._scores(df.sparkSession, stages))
        return scored_df.select(*df.columns, F.inline(F.array(*stage_structs)))

    def _scores(self, spark: SparkSession, stages: Sequence[int]) -> Column:
        """Build a struct column with one ``SCORE_TYPE`` field per stage."""
        broadcast_rounds, classes, stages = (
            self.broadcast(spark),
            self.design.classes,
            list(stages),
        )
        names = [f"stage_{index}" for index in range(len(stages))]

        def score_batch(*columns: pa.Array) -> pa.Array:
            prepare_worker()
            features = to_feature_matrix(columns)
            margins = np.zeros((len(classes), features.shape[1]))
            has_missing = np.isnan(features).any(0)
            stage_scores, prev_stage = {}, 0
            for stage in sorted(stages):
                for trees in broadcast_rounds.value[prev_stage:stage]:
                    update_margins(margins, trees, features)
                stage_scores[stage], prev_stage = (
                    _to_scores(margins, classes, has_missing),
                    stage,
                )
            return pa.StructArray.from_arrays(
                [stage_scores[stage] for stage in stages], names
            )

        udf = F.arrow_udf(
            score_batch, StructType([StructField(name, SCORE_TYPE) for name in names])
        )
        return udf(*(F.col(name).cast("double") for name in self.design.features))


def load_ensembles(nodes_df: DataFrame, design: Design) -> dict[str, TreeEnsemble]:
    """Load all models from a DataFrame with ``model_name`` and the ``NODE_COLUMNS``."""
    table = nodes_df.select("model_name", *NODE_COLUMNS).limit(MAX_NODES + 1).toArrow()
    _check_size(len(table))
    models: dict[str, TreeEnsemble] = {}
    tree_key = ["model_name", "round_no", "class_index"]
    indexed = table.combine_chunks().append_column(
        "row", pa.array(np.arange(len(table)))
    )
    # Convert only one tree at a time to Python objects.
    for *key, row_ids in zip(
        *indexed.group_by(tree_key).aggregate([("row", "list")]).columns
    ):
        name, round_no, class_index = (part.as_py() for part in key)
        nodes_by_path = {
            node["node_path"]: node for node in indexed.take(row_ids.values).to_pylist()
        }
        if name not in models:
            models[name] = TreeEnsemble(design, [])
        rounds = models[name].rounds
        while len(rounds) < round_no:
            rounds.append([create_leaves(1) for _ in design.classes])
        rounds[round_no - 1][class_index] = _assemble_tree(
            nodes_by_path, design.features
        )
    return models


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack numeric Arrow columns into an ``(n_features, n_rows)`` matrix, with NaN for null."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
    )


def _to_scores(
    margins: np.ndarray, classes: Sequence[str], is_null: np.ndarray
) -> pa.StructArray:
    offsets = np.arange(margins.shape[1] + 1, dtype=np.int32) * len(classes)
    probability = pa.ListArray.from_arrays(offsets, softmax(margins).T.ravel())
    predicted = pa.array(classes).take(predict_class(margins))
    fields = [probability, predicted]
    return pa.StructArray.from_arrays(fields, SCORE_TYPE.names, mask=pa.array(is_null))


def _check_size(n_nodes: int) -> None:
    if n_nodes > MAX_NODES:
        raise ValueError(f"The ensemble has more than {MAX_NODES:,} nodes")


def _assemble_tree(
    nodes_by_path: dict[str, dict], features: Sequence[str]
) -> np.ndarray:
    """Build a tree's node array in breadth-first order, so that siblings are adjacent."""
    indices = {
        path: index for index, path in enumerate(sorted(sorted(nodes_by_path), key=len))
    }
    split_paths = [path for path in indices if not nodes_by_path[path]["is_leaf"]]
    expected = {"", *(path + branch for path in split_paths for branch in "LR")}
    if indices.keys() != expected:
        raise ValueError(
            f"A tree has missing or stray nodes: {sorted(indices.keys() ^ expected)}"
        )
    tree = create_leaves(len(indices))
    for path, index in indices.items():
        node, record = nodes_by_path[path], tree[index]
        record["depth"], record["cover"] = len(path), node["cover"]
        if node["is_leaf"]:
            record["value"] = node["leaf_value"]
        elif node["feature"] not in features:
            raise ValueError(f"A tree splits on the unknown feature {node['feature']}")
        else:
            record["offset"] = indices[path + "L"] - index
            record["feature"] = features.index(node["feature"])
            record["threshold"], record["gain"] = node["threshold"], node["gain"]
    return tree
