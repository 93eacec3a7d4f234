import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playcast.llm import jobs
from playcast.llm.tokens import merges, scan
from playcast.llm.tokens.counting import ByteLevelBpe, count_tokens
from playcast.sources.tables import read_table
from tests.llm import corpus

FRAGMENTS = [
    *"'stmdrvelS1!é日😀 \n\t\u00a0\x85\x1c\x00",
    "  ",
    "the",
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def compiled(vocabulary):
    return ByteLevelBpe.from_file(vocabulary)


@pytest.fixture(scope="module")
def library_counts(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def _count_tokens(bpe, texts):
    return bpe.count(
        pa.array([text.encode() for text in texts], pa.large_binary())
    ).tolist()


def test_counts_match_library_for_contractions_whitespace_and_special_tokens(
    compiled, library_counts
):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    assert _count_tokens(compiled, texts) == library_counts(texts)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(), max_size=20))
def test_counts_match_library_for_arbitrary_text(compiled, library_counts, texts):
    assert _count_tokens(compiled, texts) == library_counts(texts)


@pytest.mark.parametrize("unit", ["a", "=", " ", "abc", "\n", "0", "ÃÂ"])
def test_state_propagates_across_chunks_in_long_runs(compiled, library_counts, unit):
    texts = ["xy" + unit * 20_001, unit * 777 + "z"]
    assert _count_tokens(compiled, texts) == library_counts(texts)


def test_counts_match_library_after_state_table_reset(
    vocabulary, library_counts, monkeypatch
):
    monkeypatch.setattr(merges, "MAX_STATES", 10)
    monkeypatch.setattr(scan, "CHUNKS_PER_SCAN", 3)
    texts = [corpus.prose(1, 2_000), corpus.prose(2, 1_000).replace(" ", "")]
    assert _count_tokens(ByteLevelBpe.from_file(vocabulary), texts) == library_counts(
        texts
    )


def test_scan_handles_state_that_depends_on_entire_prefix():
    class RunningSum:
        def step(self, states, symbols):
            return (states + symbols) % 7, (states + symbols) % 7

        def compact(self, state):
            return state

    symbols = np.random.default_rng(0).integers(0, 7, 20_000)
    assert np.array_equal(scan.transduce(RunningSum(), symbols), symbols.cumsum() % 7)


def test_job_matches_library_counts(spark, tiny_data, library_counts):
    texts = corpus.collect_by_doc_id(read_table(spark, tiny_data, "documents"), "text")
    expected = [
        (len(text.encode()), n, n > 512)
        for text, n in zip(texts, library_counts(texts))
    ]
    assert [
        row[1:] for row in sorted(jobs.token_counts(spark, tiny_data).collect())
    ] == expected


def test_count_tokens_handles_edge_cases(spark, compiled, library_counts):
    texts = corpus.EDGE_CASE_TEXTS * 2
    docs = corpus.with_clashing_columns(corpus.make_texts_df(spark, texts))
    rows = sorted(count_tokens(docs, compiled).collect())
    assert [row.tokens.n_tokens for row in rows] == library_counts(texts)
    corpus.assert_conflicting_columns_preserved(rows)
    assert count_tokens(docs.limit(0), compiled).collect() == []

    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert count_tokens(invalid_utf8_df, compiled).first().tokens == (
        5,
        *library_counts(["a\ufffdb"]),
    )


def test_rejects_unsupported_tokenizer(vocabulary):
    with pytest.raises(ValueError, match="Cannot compile"):
        ByteLevelBpe.from_file(vocabulary.with_name("word_bpe_49k.json"))
