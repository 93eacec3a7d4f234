import random

import numpy as np
import pytest
import xxhash

from playcast.llm import frames, gray_index, jobs
from playcast.llm.components import LINK_SCHEMA, connected_components
from playcast.llm.frames import MaterializedTable
from playcast.llm.gray_index import GrayIndex, HammingRadius, gray_rank
from playcast.llm.hamming_links import SPLIT_BITS, find_spanning_links
from playcast.llm.simhash import SimHash
from playcast.sources.tables import read_table, create_small_dataframe, write_table
from tests.llm import corpus


def _reference_simhash(text):
    words = corpus.whitespace_separated_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _connected_components(nodes, links):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in links:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def _all_near_pairs(fingerprints, max_distance):
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def _make_clustered_fingerprints(n_fingerprints):
    """Generate unique fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        fingerprint = (
            rng.getrandbits(64) if rng.random() < 0.1 else rng.choice(fingerprints)
        )
        for _ in range(rng.randint(1, 5)):
            fingerprint ^= 1 << rng.randrange(64)
        fingerprints.append(fingerprint)
    return np.unique(np.array(fingerprints, np.uint64))


def _assert_job_matches_brute_force(spark, data_dir):
    texts = corpus.collect_by_doc_id(read_table(spark, data_dir, "documents"), "text")
    fingerprints = np.array(list(map(_reference_simhash, texts)), np.uint64)
    roots = _connected_components(
        range(len(fingerprints)), _all_near_pairs(fingerprints, 3).tolist()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert sorted(jobs.simhash_groups(spark, data_dir).collect()) == expected


def test_job_matches_brute_force(spark, small_data):
    _assert_job_matches_brute_force(spark, small_data)


def test_job_matches_brute_force_on_edge_case_texts(spark, tmp_path):
    texts = corpus.EDGE_CASE_TEXTS + ["a b c d", "ONE\ttwo", corpus.prose(1)] * 3
    write_table(corpus.make_texts_df(spark, texts), str(tmp_path), "documents")
    _assert_job_matches_brute_force(spark, str(tmp_path))


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << 54
    sorted_codes = codes[gray_rank(codes).argsort()]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


def test_index_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(gray_index, "FRONTIER", 500)
    fingerprints = _make_clustered_fingerprints(1_500)
    matches = np.hstack(
        list(GrayIndex(fingerprints).search(fingerprints, HammingRadius(3, 3)))
    )
    assert sorted(matches.T.tolist()) == _all_near_pairs(fingerprints, 3).tolist()


@pytest.mark.parametrize(
    "distance, cell_size", [(3, 100_000), (3, 60), (4, 300), (0, 300)]
)
def test_spanning_links_preserve_connectivity_across_cells(spark, distance, cell_size):
    fingerprints = _make_clustered_fingerprints(2_000)
    signed = fingerprints.view(np.int64)
    table = MaterializedTable.of(
        create_small_dataframe(spark, signed[:, None].tolist(), "fingerprint bigint")
    )
    links = find_spanning_links(table, distance, cell_size).collect()
    expected = signed[_all_near_pairs(fingerprints, distance)].tolist()
    nodes = signed.tolist()
    assert _connected_components(nodes, links) == _connected_components(nodes, expected)


def test_link_count_is_bounded_for_dense_cluster(spark):
    cluster = {(1 << i) ^ (1 << j) for i in range(63) for j in range(63)}
    table = MaterializedTable.of(
        create_small_dataframe(
            spark, [[fingerprint] for fingerprint in cluster], "fingerprint bigint"
        )
    )
    links = find_spanning_links(table, 3)
    cells_per_fingerprint = 2 * (1 + SPLIT_BITS)
    assert links.count() <= cells_per_fingerprint * len(cluster)
    assert dict(connected_components(links).collect()) == dict.fromkeys(
        cluster - {0}, 0
    )


def test_finds_components_spanning_multiple_tasks(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-500, 500), 120)
    links = list(zip(nodes[:60], nodes[1:61])) + [
        rng.sample(nodes[61:], 2) for _ in range(50)
    ]
    rng.shuffle(links)
    components_df = connected_components(
        create_small_dataframe(spark, links, LINK_SCHEMA), links_per_merge=7
    )
    expected = {
        n: root for n, root in _connected_components(nodes, links).items() if n != root
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_deduplication_keeps_one_document_per_group(spark):
    long_text = corpus.prose(1, 3_000)
    texts = [
        long_text + " changed",
        corpus.prose(2),
        long_text,
        None,
        long_text.upper(),
        "",
    ]
    docs = corpus.with_clashing_columns(corpus.make_texts_df(spark, texts))
    deduped_df = SimHash().keep_one_per_group(docs)
    assert deduped_df.columns == docs.columns and corpus.collect_by_doc_id(
        deduped_df, "doc_id"
    ) == [0, 1, 3]
    corpus.assert_conflicting_columns_preserved(deduped_df.collect())
    assert SimHash().keep_one_per_group(docs.limit(0)).collect() == []


def test_deduplication_handles_null_and_duplicate_keys(spark):
    text_a, text_b, text_c, text_d = map(corpus.prose, range(4))
    rows = [(1, text_a), (1, text_a), (None, text_a), (None, text_b), (None, text_b)]
    rows += [(2, text_a), (2, text_c), (None, text_d)]
    deduped_df = SimHash().keep_one_per_group(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    )
    expected = [(1, text_a), (None, text_b), (2, text_c), (None, text_d)]
    assert sorted(map(tuple, deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [frames.BROADCAST_BYTES, 0], ids=["small", "large"]
)
def test_deduplication_is_independent_of_row_order(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(1, corpus.prose(1), None, f"source {n}") for n in range(40)]
    rows += [(2, corpus.prose(2), None, None), (3, corpus.prose(2), None, None)]
    rows += [(None, corpus.prose(3), None, None)]

    def deduplicate(input_rows):
        docs = corpus.with_clashing_columns(
            create_small_dataframe(spark, input_rows, corpus.DOCUMENT_SCHEMA)
        )
        deduped_df = SimHash().keep_one_per_group(docs)
        assert deduped_df.dtypes == docs.dtypes
        return sorted(deduped_df.collect(), key=str)

    deduped_rows = deduplicate(rows)
    assert [row.doc_id for row in deduped_rows] == [1, 2, None] and deduplicate(
        rows[::-1]
    ) == deduped_rows
    corpus.assert_conflicting_columns_preserved(deduped_rows)
