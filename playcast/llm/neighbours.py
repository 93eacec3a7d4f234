"""Approximate maximum inner product search using hash-prefix forests.

Vectors are hash-partitioned by id into shards of bounded size, so that duplicates and dense regions
are spread evenly. Each shard builds a forest over its rows and processes queries in blocks, and the
per-shard top matches are merged. Exact scores are computed for candidates only. Queries that end at
the same subtree are scored against it as a batch, and duplicate vectors are scored once.

The number of candidates a query needs depends on the data: few when neighbours are close, many when
vectors are evenly distributed. Each shard therefore measures recall against brute-force search on a
bounded sample of queries, and increases its candidate quota until it reaches the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playcast.llm.batches import expand_ranges, lengths_to_offsets, rank_within_groups
from playcast.llm.best_matches import TopKMatches
from playcast.llm.hash_forest import HashForest
from playcast.shipping import distribute_package
from playcast.workspace import checkpoint

# Memory per row per tree while the forest is being built.
LEAF_BYTES = 28
QUOTA_GROWTH = 1.25

# Query batch size within a block. Bounds the number of intermediate matches in memory.
QUERIES_PER_PASS = 8_192

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class _DistinctVectors(NamedTuple):
    """Deduplicated vectors stored as matrix rows, ordered by their smallest id.

    ``offsets`` maps each row to the slice of ``ids`` that share that vector, in ascending order.
    """

    matrix: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _DistinctVectors:
        table = table.sort_by("id")
        values = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        as_bytes = values.view(f"V{values[0].nbytes}").ravel()
        _, first_indices, inverse = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        unique_indices, n_copies = np.unique(first_indices[inverse], return_counts=True)
        ids = table["id"].to_numpy()[first_indices[inverse].argsort(kind="stable")]
        return cls(
            values[unique_indices].astype(np.float64), lengths_to_offsets(n_copies), ids
        )

    def copies(
        self, rows: np.ndarray, max_copies: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each row to at most ``max_copies`` ids. Return indices into ``rows`` and the ids."""
        n_copies = np.diff(self.offsets)[rows].clip(0, max_copies)
        input_indices, id_indices = expand_ranges(self.offsets[rows], n_copies)
        return input_indices, self.ids[id_indices]


@dataclass(frozen=True)
class NeighbourSearch:
    """Approximate search for each query's ``k`` nearest neighbours.

    Attributes:
        recall: Target fraction of true neighbours to find, used to tune the candidate quota.
        n_probes: Maximum number of queries sampled per block to tune the quota.
        block_bytes: Target size of a shard (including its forest) and of a query block.
        min_shards: Minimum number of shards. Sharding is independent of the cluster, so the
            results are too.
    """

    k: int = 20
    recall: float = 0.97
    n_trees: int = 48
    n_probes: int = 256
    block_bytes: int = 128 << 20
    min_shards: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.k, self.n_trees, self.n_probes) < 1 or not 0 < self.recall <= 1:
            raise ValueError(
                "Counts must be positive, and the recall above 0 and at most 1"
            )

    def find(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return the top matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``score`` is the inner product in double precision. Each query returns ``k`` rows, or all
        candidates if there are fewer. Candidates are vectors with the same dimension as the query,
        excluding the one with the query's own id. Ties are broken by ascending id.

        Rows are dropped if their integer ``key`` is null, or their vector is null, empty, all zeros
        or has a null or non-finite component. For duplicate keys, the smallest vector is kept.
        """
        distribute_package(vectors.sparkSession)
        query_df, index_df = (
            checkpoint(_get_valid_vectors(df, key, vector)) for df in (queries, vectors)
        )
        n_shards = max(
            self.min_shards, self._count_parts(index_df, LEAF_BYTES * self.n_trees)
        )
        n_blocks = self._count_parts(query_df, LEAF_BYTES * self.n_trees + 24 * self.k)

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(block) or not len(shard):
                return MATCH_SCHEMA.empty_table()
            return self._answer(
                _DistinctVectors.of(block), _DistinctVectors.of(shard), n_shards
            )

        group_keys = ["n_dimensions", "block", "shard"]
        blocks = _partition_and_replicate(
            query_df, "block", n_blocks, "shard", n_shards
        ).groupBy(*group_keys)
        shards = _partition_and_replicate(
            index_df, "shard", n_shards, "block", n_blocks
        ).groupBy(*group_keys)
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            blocks.cogroup(shards)
            .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= self.k)
        )

    def _count_parts(self, df: DataFrame, row_overhead: int) -> int:
        n_bytes = df.agg(
            F.sum(F.size("vector").cast("long") * 8 + row_overhead)
        ).first()[0]
        return math.ceil((n_bytes or 1) / self.block_bytes)

    def _answer(
        self, queries: _DistinctVectors, shard: _DistinctVectors, n_shards: int
    ) -> pa.Table:
        """Find each query's neighbours in the shard, fetching ``k + 1`` to allow for a self-match."""
        forest = HashForest(shard.matrix, self.n_trees, self.seed)
        quota = self._tune_quota(forest, queries, shard, math.ceil(self.k / n_shards))
        results = []
        for start in range(0, len(queries.matrix), QUERIES_PER_PASS):
            query_batch = queries.matrix[start : start + QUERIES_PER_PASS]
            matches = TopKMatches(query_batch, shard.matrix, self.k + 1)
            for query_indices, rows in forest.subtrees(query_batch, quota):
                matches.offer(query_indices, rows)
            query_indices, ids, scores = _expand_duplicates(matches, shard, self.k + 1)
            match_indices, query_ids = queries.copies(start + query_indices)
            match_table = pa.table(
                [query_ids, ids[match_indices], scores[match_indices]],
                schema=MATCH_SCHEMA,
            )
            results.append(match_table.filter(query_ids != ids[match_indices]))
        return pa.concat_tables(results)

    def _tune_quota(
        self,
        forest: HashForest,
        queries: _DistinctVectors,
        shard: _DistinctVectors,
        n_expected: int,
    ) -> int:
        """Find a quota that meets the target recall for the probes' top ``n_expected`` in the shard.

        The initial quota has enough leaves for ``k`` rows plus a self-match, even if all trees
        return the same rows. A probe's own vector is a trivial match and is excluded from recall.
        """
        probes = queries.matrix[:: math.ceil(len(queries.matrix) / self.n_probes)]
        ground_truth = TopKMatches(probes, shard.matrix, n_expected + 1)
        ground_truth.offer(np.arange(len(probes)), np.arange(len(shard.matrix)))
        probe_indices, rows, _ = ground_truth.result()
        non_self_matches = np.flatnonzero(
            (probes[probe_indices] != shard.matrix[rows]).any(axis=1)
        )
        nearest = non_self_matches[
            rank_within_groups(probe_indices[non_self_matches]) <= n_expected
        ]
        required_quotas = forest.quotas_to_reach(
            probes[probe_indices[nearest]], rows[nearest]
        )
        quota = (self.k + 1) * self.n_trees
        while np.count_nonzero(required_quotas <= quota) < self.recall * len(
            required_quotas
        ):
            quota = math.ceil(quota * QUOTA_GROWTH)
        return quota


def _expand_duplicates(
    matches: TopKMatches, shard: _DistinctVectors, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand deduplicated matches and return query indices, ids and scores of each query's top ``k``."""
    query_indices, rows, scores = matches.result()
    match_indices, ids = shard.copies(rows, k)
    query_indices = query_indices[match_indices]
    scores = scores[match_indices]
    top_k = np.lexsort((ids, -scores, query_indices))[
        rank_within_groups(query_indices) <= k
    ]
    return query_indices[top_k], ids[top_k], scores[top_k]


def _get_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    valid_df = vectors_df.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a partition by id hash and replicate it for each partition of the other side."""
    return df.select(
        "*",
        F.size("vector").alias("n_dimensions"),
        F.pmod(F.hash("id"), n_partitions).alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_col),
    )
