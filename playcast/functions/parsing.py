"""Strict parsing of string columns into numbers and dates.

Spark's built-in casts are lenient: they read ``"12 "`` as 12, ``"1d"`` as 1.0 and ``"2015"`` as a
date. That would hide malformed fields, so values are validated against a pattern before casting.

These functions are applied to every column of wide files. They use SQL expressions, which need one
JVM call per column, whereas chained Column methods need dozens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from narrowest to widest. Type inference tries them in this order.
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_TYPE_BITS = {dtype: 1 << index for index, dtype in enumerate(TYPE_PATTERNS)}


def quoted(name: str) -> str:
    """Quote a column name for SQL. File headers may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def parse_as(column: str, data_type: str) -> Column:
    """Parse a column as bigint, double, date or string. Invalid values become null."""
    return F.expr(_build_parse_sql(column, data_type))


def infer_column_type(column: str) -> Column:
    """Build an aggregate that infers the first type matching all values, or else ``string``."""
    # Skip regex matching for values that start with a letter.
    type_mask = f"""CASE
        WHEN {quoted(column)} >= 'A' THEN 0
        WHEN {_build_parse_sql(column, "bigint")} IS NOT NULL THEN {_TYPE_BITS["bigint"] | _TYPE_BITS["double"]}
        WHEN {_build_parse_sql(column, "double")} IS NOT NULL THEN {_TYPE_BITS["double"]}
        WHEN {_build_parse_sql(column, "date")} IS NOT NULL THEN {_TYPE_BITS["date"]}
        WHEN {quoted(column)} IS NOT NULL THEN 0 END"""
    common_mask = f"bit_and({type_mask})"
    cases = (
        f"WHEN {common_mask} & {bit} > 0 THEN '{dtype}'"
        for dtype, bit in _TYPE_BITS.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 'string' END")


def _build_parse_sql(column: str, data_type: str) -> str:
    identifier = quoted(column)
    if data_type == "string":
        return identifier
    if data_type not in TYPE_PATTERNS:
        raise ValueError(
            f"Cannot parse {data_type}; use string or one of {list(TYPE_PATTERNS)}"
        )
    return rf"IF({identifier} RLIKE r'\A{TYPE_PATTERNS[data_type]}\z', try_cast({identifier} AS {data_type}), NULL)"
