import random

import numpy as np
import pytest

from playcast.llm import jobs, jobs_sql, wu_manber
from playcast.llm.decontamination import drop_contaminated, find_benchmark_passages
from playcast.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_matches_sql

ITEM_SCHEMA = "item_id bigint, text string"


def _overlap_by_brute_force(text, items, window):
    words = corpus.alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = corpus.alphanumeric_words(item_text)
        n = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(words) - n + 1 if n else 0):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300])
def test_finds_all_matches_regardless_of_shard_count(spark, shard_bytes):
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(
            rng.choice("abCé") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(3, 12))) for item_id in range(25)]
    items += [items[0], (100, items[1][1]), (None, "WITH an-end")]
    items += [(26, None), (27, "..."), (9, "two")]
    texts = (
        corpus.EDGE_CASE_TEXTS
        + [generate_text(rng.randrange(60)) for _ in range(150)]
        + [generate_text(3_000)]
    )
    docs_df = corpus.make_texts_df(spark, texts)
    benchmark_df = create_small_dataframe(spark, items, ITEM_SCHEMA)
    result_df = find_benchmark_passages(
        docs_df, benchmark_df, window=5, shard_bytes=shard_bytes
    )
    assert corpus.collect_by_doc_id(result_df, "overlap") == [
        _overlap_by_brute_force(t, items, 5) for t in texts
    ]


def test_window_does_not_cross_document_boundaries(spark):
    words = corpus.prose(1, 10).split()
    texts = [
        " ".join(words[:5]),
        " ".join(words[5:]),
        " ".join(words[:9]),
        " ".join(words),
    ]
    benchmark_df = create_small_dataframe(spark, [(1, " ".join(words))], ITEM_SCHEMA)
    docs_df = corpus.with_clashing_columns(corpus.make_texts_df(spark, texts)).coalesce(
        1
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and corpus.collect_by_doc_id(clean_df, "text") == texts[:3]
    )
    corpus.assert_conflicting_columns_preserved(clean_df.collect())


def test_empty_inputs_produce_no_matches(spark):
    docs_df = corpus.make_texts_df(spark, [None, "some words"])
    benchmark_df = create_small_dataframe(spark, [(1, "words")], ITEM_SCHEMA)
    result_df = find_benchmark_passages(docs_df, benchmark_df.limit(0))
    assert corpus.collect_by_doc_id(result_df, "overlap") == [(0, [], []), (2, [], [])]
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(wu_manber, "_MULTIPLIER", np.uint64(0))
    matcher = wu_manber.WuManber(np.array([[1, 2, 1], [2, 2, 2]]))
    starts, pattern_indices = matcher.search(np.array([1, 2, 1, 2, 1, 2, 2, 2, 3]))
    assert sorted(zip(starts, pattern_indices)) == [(0, 0), (2, 0), (5, 1)]


def test_job_matches_reference_sql(spark, tiny_data):
    result_df = jobs.benchmark_overlap(spark, tiny_data)
    assert_matches_sql(result_df, tiny_data, jobs_sql.BENCHMARK_OVERLAP_SQL)
    assert 0 < result_df.filter("contaminated").count() < result_df.count() / 2
