"""Process texts with NumPy on executors, as UTF-8 bytes in slices of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playcast.shipping import distribute_package

# Target slice size. Texts are never split, so peak memory depends on the longest text.
SLICE_BYTES = 2 << 20

BLANK = ord(" ")

# ``bytes.translate`` table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else BLANK for byte in range(256)
)
WORD_BYTE_TABLE = WORD_BYTE_TABLE.lower()


def map_texts(
    spark: SparkSession,
    text: Column,
    func: Callable[[pa.LargeBinaryArray], pa.Array],
    result_type: str,
) -> Column:
    """Apply ``func`` to slices of whole texts in an Arrow UDF. Nulls are passed as empty bytes."""
    distribute_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
        return pa.concat_arrays(
            [func(text_slice) for text_slice in _iter_slices(binary_texts)]
        )

    return F.arrow_udf(process_batch, result_type)(text.cast("string").cast("binary"))


def flatten(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and absolute position of every element in the given ranges."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return one-based row numbers within each group. ``group_ids`` must be sorted ascending."""
    return np.arange(len(group_ids)) - group_ids.searchsorted(group_ids) + 1


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum along the first axis between consecutive ``offsets``, which must cover all values."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group. The input must be sorted by group id."""
    offsets = np.searchsorted(group_ids, np.arange(n_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _iter_slices(texts: pa.LargeBinaryArray) -> Iterator[pa.LargeBinaryArray]:
    starts = flatten(texts)[1][:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]
