import math

import numpy as np
import pytest

from playcast.llm import jobs
from playcast.llm.best_matches import TopKMatches
from playcast.llm.hash_forest import HashForest
from playcast.llm.neighbours import QUERIES_PER_PASS, NeighbourSearch
from playcast.sources.tables import read_table, create_small_dataframe

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def _make_vectors_df(spark, matrix):
    return create_small_dataframe(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    )


def _recall(result_df, matrix, query_ids, k):
    """Validate every score and rank, then return recall@k against the exact neighbours."""
    neighbours_by_query = {query_id: [] for query_id in query_ids}
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append(row)
    n_hits = 0
    for query_id, rows in neighbours_by_query.items():
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        ids = [row.vec_id for row in rows]
        assert [row.score for row in rows] == pytest.approx(scores[ids], rel=1e-12)
        n_hits += len(set(ids) & set(np.argsort(-scores)[:k]))
    return n_hits / (k * len(neighbours_by_query))


def _candidates(forest, queries, quota):
    candidates = [set() for _ in queries]
    for query_indices, rows in forest.subtrees(queries, quota):
        for query_index in query_indices:
            candidates[query_index].update(rows.tolist())
    return [sorted(rows) for rows in candidates]


def test_job_meets_recall_target(spark, small_data):
    rows = sorted(read_table(spark, small_data, "embeddings").collect())
    matrix = np.array([row.embedding for row in rows])
    result_df = jobs.nearest_neighbours(spark, small_data)
    assert dict(result_df.dtypes)["rank"] == "int"
    assert _recall(result_df, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_meets_recall_target_with_varying_norms_across_blocks(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6_000, 12)) * rng.lognormal(0, 0.5, (6_000, 1))
    vectors_df = _make_vectors_df(spark, matrix)
    search = NeighbourSearch(k=5, n_trees=8, n_probes=60, block_bytes=200_000)
    result_df = search.find(vectors_df.filter("vec_id % 10 = 0"), vectors_df)
    assert _recall(result_df, matrix, range(0, 6_000, 10), 5) >= 0.9


def test_forest_finds_clustered_neighbours_with_few_candidates():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(500, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.2, (10_000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    candidates = _candidates(
        HashForest(matrix, n_trees=16, seed=0), matrix[::200], quota=300
    )
    for start, rows in zip(range(0, 10_000, 200), candidates):
        assert (
            len(rows) < 500 and np.isin(np.arange(start, start + 20), rows).sum() >= 18
        )


def test_quotas_to_reach_returns_minimum_quota_for_candidate():
    rng = np.random.default_rng(3)
    forest = HashForest(rng.normal(size=(2_000, 10)), n_trees=5, seed=0)
    queries = rng.normal(size=(40, 10))
    rows = rng.integers(0, 2_000, 40)
    for query, row, quota in zip(
        queries[:, None], rows, forest.quotas_to_reach(queries, rows)
    ):
        assert row in _candidates(forest, query, quota)[0]
        assert quota == 1 or row not in _candidates(forest, query, quota - 1)[0]


@pytest.mark.parametrize(
    "spread", [0, 1e-16, 1], ids=["ties", "rounding_noise", "apart"]
)
def test_blockwise_pruning_preserves_exact_top_k(spread):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=33) + spread * rng.normal(size=(1_300, 33))
    queries = rng.normal(size=(600, 33))
    matches = TopKMatches(queries, vectors, k=7)
    for rows in (
        np.arange(3),
        *np.array_split(rng.permutation(1_300), 2),
        np.arange(100),
    ):
        matches.offer(rng.permutation(600), rows)
    scores = np.array([np.einsum("ij,j->i", vectors, query) for query in queries])
    exact_top_k = np.argsort(-scores, kind="stable")[:, :7]
    query_indices, rows, actual_scores = matches.result()
    assert np.array_equal(rows, exact_top_k.ravel()) and np.array_equal(
        actual_scores, scores[query_indices, rows]
    )


def test_processes_all_queries_when_block_needs_multiple_passes(spark):
    rng = np.random.default_rng(5)
    matrix = rng.integers(1, 200, (QUERIES_PER_PASS + 500, 3)).astype(float)
    matrix[5::50] = matrix[0]
    queries_df = _make_vectors_df(spark, matrix)
    result_df = NeighbourSearch(k=2, min_shards=1).find(
        queries_df, queries_df.filter("vec_id < 3")
    )
    expected = []
    for query_id, scores in enumerate((matrix @ matrix[:3].T).tolist()):
        nearest = sorted({0, 1, 2} - {query_id}, key=lambda row: (-scores[row], row))[
            :2
        ]
        expected += [
            (query_id, rank, row, scores[row]) for rank, row in enumerate(nearest, 1)
        ]
    assert sorted(result_df.collect()) == expected


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    matrix = np.random.default_rng(2).normal(size=(900, 7))
    matrix[::3] = 10 * matrix[0]
    vectors_df = _make_vectors_df(spark, matrix)
    result_df = NeighbourSearch(k=4, n_trees=4).find(
        vectors_df.filter("vec_id = 3"), vectors_df
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 6, 9, 12]


def test_ignores_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 5.0]),
        (3, [1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows += [*enumerate(invalid_vectors, 4), (None, [9.0, 9.0])]
    vectors_df = create_small_dataframe(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS id"
    )
    assert sorted(NeighbourSearch().find(vectors_df, vectors_df).collect()) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -2.0),
        (1, 1, 2, -1.0),
        (1, 2, 0, -2.0),
        (2, 1, 0, 3.0),
        (2, 2, 1, -1.0),
    ]
    assert NeighbourSearch().find(vectors_df, vectors_df.limit(0)).collect() == []
    assert NeighbourSearch().find(vectors_df.limit(0), vectors_df).collect() == []
