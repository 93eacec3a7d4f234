"""Combine any number of columns row-wise."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the sum of one or more columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def named_struct(**fields: Column) -> Column:
    """Build a struct from named fields. Use ``inline`` on an array of these to unpivot a row."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))
