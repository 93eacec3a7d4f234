"""Detect benchmark contamination in a corpus, to keep evaluation data out of the training set.

Benchmark n-grams are compiled into Wu-Manber tables and broadcast, so the corpus is not shuffled.
A benchmark too large for one broadcast is sharded, with one pass over the corpus per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playcast.functions.combine import named_struct
from playcast.llm.batches import (
    BLANK,
    WORD_BYTE_TABLE,
    expand_ranges,
    flatten,
    group_into_lists,
    map_texts,
)
from playcast.llm.frames import unique_column_name
from playcast.llm.wu_manber import WuManber
from playcast.workspace import checkpoint

WINDOW_WORDS = 10

# Bytes of benchmark text per shard. The Wu-Manber tables are about twelve times this size.
SHARD_BYTES = 8 << 20

RESULT_TYPE = "n_words bigint, hit_words array<bigint>, items array<string>"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    output: str = "overlap",
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add each document's benchmark matches as struct column ``output`` of type ``RESULT_TYPE``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Each item is split into n-grams of
    ``window`` words; a shorter item is treated as a single n-gram.

    - ``hit_words``: zero-based positions of the words covered by any matching n-gram.
    - ``items``: distinct ids of the items with a matching n-gram, sorted as strings.

    Null and empty texts have no words in either input. Items with a null id contribute to
    ``hit_words`` but are omitted from ``items``. An empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    spark = docs.sparkSession
    merged_col = unique_column_name(docs, f"{output}_so_far")
    shard_col = unique_column_name(docs, f"{output}_latest")
    search_exprs = (
        _search_shard(spark, F.col(text), _BenchmarkShard(items, window))
        for items in _split_into_shards(benchmark, shard_bytes)
    )
    result = docs.withColumn(merged_col, next(search_exprs))
    for search_expr in search_exprs:
        # Checkpoint between passes so that a task holds only one shard at a time.
        result = checkpoint(result).withColumn(shard_col, search_expr)
        result = result.withColumn(
            merged_col, _merge_results(F.col(merged_col), F.col(shard_col))
        ).drop(shard_col)
    return result.withColumn(output, F.col(merged_col)).drop(merged_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop rows whose text contains any benchmark n-gram. Rows with null text are kept."""
    overlap_col = unique_column_name(docs, "overlap")
    with_overlap = find_benchmark_passages(docs, benchmark, text, overlap_col, window)
    return with_overlap.filter(F.size(F.col(overlap_col)["hit_words"]) == 0).drop(
        overlap_col
    )


def _split_into_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Return one or more shards, each within ``shard_bytes`` excluding its largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary")
    )
    items = items.filter(F.length("text") > 0).distinct()
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    n_shards = 1
    while True:
        shard_key = F.pmod(F.xxhash64("item_id", "text"), n_shards)
        shard_sizes = dict(
            items.groupBy(shard_key)
            .agg(F.sum(item_bytes) - F.max(item_bytes))
            .collect()
        ) or {0: 0}
        split_factor = math.ceil(max(shard_sizes.values()) / shard_bytes)
        if split_factor <= 1:
            return (
                items.filter(shard_key == shard_id).toArrow()
                for shard_id in sorted(shard_sizes)
            )
        n_shards *= split_factor


def _search_shard(spark: SparkSession, text: Column, shard: _BenchmarkShard) -> Column:
    broadcast_shard = spark.sparkContext.broadcast(shard)
    return map_texts(
        spark, text, lambda texts: broadcast_shard.value.search(texts), RESULT_TYPE
    )


def _merge_results(left: Column, right: Column) -> Column:
    merged_arrays = {
        name: F.sort_array(F.array_union(left[name], right[name]))
        for name in ("hit_words", "items")
    }
    return named_struct(n_words=left["n_words"], **merged_arrays)


class _WindowIndex(NamedTuple):
    """Index of distinct n-grams of one length. ``offsets`` maps each to a slice of ``item_nos``."""

    matcher: WuManber
    offsets: np.ndarray
    item_nos: np.ndarray


class _BenchmarkShard:
    """Searchable shard of benchmark items. Items shorter than ``window`` are indexed by length."""

    def __init__(self, items: pa.Table, window: int) -> None:
        ids = pc.unique(items["item_id"]).drop_null().cast(pa.string())
        self.ids = ids.take(pc.sort_indices(ids))
        item_idx = pc.index_in(items["item_id"], self.ids).fill_null(-1).to_numpy()
        words, offsets = _split_words(
            items["text"].cast(pa.large_binary()).combine_chunks()
        )
        self.vocabulary = pc.unique(words)
        symbols = self._symbols(words)
        n_words = np.diff(offsets)

        self.tables = []
        lengths = np.minimum(n_words, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            n_windows = np.where(lengths == length, n_words - length + 1, 0)
            row_idx, starts = expand_ranges(offsets[:-1], n_windows)
            windows = sliding_window_view(symbols, length)[starts]
            patterns, pattern_idx = np.unique(windows, axis=0, return_inverse=True)
            has_id = item_idx[row_idx] >= 0
            pattern_idx, postings = _distinct_pairs(
                pattern_idx[has_id], item_idx[row_idx][has_id]
            )
            bounds = pattern_idx.searchsorted(np.arange(len(patterns) + 1))
            self.tables.append(_WindowIndex(WuManber(patterns), bounds, postings))

    def search(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        words, offsets = _split_words(texts)
        symbols = self._symbols(words)
        is_hit = np.zeros(len(symbols), bool)
        text_idx = item_idx = np.empty(0, np.int64)
        for matcher, bounds, postings in self.tables:
            starts, pattern_idx = matcher.search(symbols)
            row_idx = offsets.searchsorted(starts, "right") - 1
            within_text = starts + matcher.length <= offsets[row_idx + 1]
            for step in range(matcher.length):
                is_hit[starts[within_text] + step] = True
            row_idx, matched = _distinct_pairs(
                row_idx[within_text], pattern_idx[within_text]
            )
            pair_idx, positions = expand_ranges(
                bounds[matched], bounds[matched + 1] - bounds[matched]
            )
            text_idx, item_idx = _distinct_pairs(
                np.append(text_idx, row_idx[pair_idx]),
                np.append(item_idx, postings[positions]),
            )

        hits = np.flatnonzero(is_hit)
        row_idx = offsets.searchsorted(hits, "right") - 1
        fields = {
            "n_words": pa.array(np.diff(offsets)),
            "hit_words": group_into_lists(
                row_idx, pa.array(hits - offsets[row_idx]), len(texts)
            ),
            "items": group_into_lists(text_idx, self.ids.take(item_idx), len(texts)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _symbols(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """Encode words as vocabulary ids. All out-of-vocabulary words share one id."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )


def _split_words(texts: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Tokenize texts, returning a flat array of words and each text's offsets into it."""
    data, offsets = flatten(texts)
    data = np.frombuffer(data.tobytes().translate(WORD_BYTE_TABLE), np.uint8)
    in_word = data != BLANK
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = data[in_word]
    bounds = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return words, np.flatnonzero(is_word_start).searchsorted(offsets)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs from two arrays of non-negative integers that fit in int32."""
    return np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32)
