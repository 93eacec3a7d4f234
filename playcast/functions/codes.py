"""Replace, encode and decode the values of categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_values(code: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches only, so a mapping for ``SD`` does not affect ``SDX`` or ``sd``."""
    return F.coalesce(
        *(F.when(code == old, new) for old, new in replacements.items()), code
    )


def replace_patterns(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply regex replacements in order, including to substring matches."""
    for pattern, replacement in replacements.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def encode_category(value: Column, levels: Sequence) -> Column:
    """Return the zero-based index of ``value`` in a short list of ``levels``, or null if absent."""
    return F.coalesce(
        *(F.when(value == level, code) for code, level in enumerate(levels))
    )


def decode_category(code: Column, levels: Sequence) -> Column:
    """Return the level at index ``code``, or null if there is none."""
    return F.get(F.array(*map(F.lit, levels)), code.cast("int"))


def indicator_names(column: str, levels: Sequence) -> list[str]:
    """Return ``<column>_<level>`` for every level except the first (the reference level)."""
    return [f"{column}_{level}" for level in levels[1:]]


def dummy_encode(column: str, levels: Sequence) -> list[Column]:
    """Return 0/1 columns named by :func:`indicator_names`. Unknown values encode as all zeros."""
    return [
        (F.col(column) == level).cast("int").alias(name)
        for name, level in zip(indicator_names(column, levels), levels[1:])
    ]
