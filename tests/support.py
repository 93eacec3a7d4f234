"""Compare Spark's results with DuckDB's and with plain Python values."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "array<double>": "DOUBLE[]"}


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query(data_dir: str, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches the DuckDB query's columns, types and rows, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        actual_types = [
            DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes
        ]
        assert actual_types == [str(dtype) for dtype in expected.types]
        assert_rows(df, expected.fetchall())


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` matches the expected rows, including duplicates, in any order."""
    actual = sorted(df.collect(), key=_nulls_first_key)
    expected = sorted(expected, key=_nulls_first_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _nulls_first_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_nulls_first_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (0, 0) if value is None else (1, value)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, (int, float)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
