"""Filter, recode, reshape and split tables. All operators are row-wise and also run on streams."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playcast.functions.combine import all_of
from playcast.functions.codes import dummy_encode, replace_values

TRAIN, TEST = "train", "test"


class TrainTestSplit(NamedTuple):
    train: DataFrame
    test: DataFrame


def is_complete(columns: Iterable[str]) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return all_of(F.col(name).isNotNull() for name in columns)


def apply_filters(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return the rows that meet all of the named conditions."""
    return df.filter(all_of(conditions.values()))


def normalize_codes(
    df: DataFrame, columns: Iterable[str], replacements: Mapping[str, str]
) -> DataFrame:
    """Replace outdated codes in the given columns."""
    return df.withColumns(
        {name: replace_values(F.col(name), replacements) for name in columns}
    )


def one_hot_encode(df: DataFrame, levels: Mapping[str, Sequence]) -> DataFrame:
    """One-hot encode each listed column, dropping its first level and preserving column order."""
    columns = []
    for name in df.columns:
        columns += dummy_encode(name, levels[name]) if name in levels else [F.col(name)]
    return df.select(*columns)


def split_by_cutoff(
    df: DataFrame, key: str, cutoff: int, *, test_cutoff: bool = False
) -> TrainTestSplit:
    """Split into a training set with keys below ``cutoff`` and a test set with keys above it.

    Rows whose key equals ``cutoff`` are dropped, or go to the test set if ``test_cutoff`` is true.
    """
    is_test = F.col(key) >= cutoff if test_cutoff else F.col(key) > cutoff
    return TrainTestSplit(df.filter(F.col(key) < cutoff), df.filter(is_test))


def with_split_label(df: DataFrame, key: str, cutoff: int) -> DataFrame:
    """Return both splits of :func:`split_by_cutoff` in one scan, labelled in the column ``side``."""
    split_label = F.when(F.col(key) < cutoff, TRAIN).otherwise(TEST)
    return df.filter(F.col(key) != cutoff).withColumn("side", split_label)


def to_long(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``measures`` to long format, with columns ``stat`` (measure name) and ``value``."""
    return df.unpivot(list(keep), list(measures), "stat", "value")
