"""Helpers for comparing a DataFrame with DuckDB results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from turnledger.crosscheck import load_duckdb_sql

_DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP WITH TIME ZONE": "timestamp"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(table / "*.parquet" if table.is_dir() else table)
        ).create_view(table.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and returning timestamps as timezone-aware datetimes."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence, float_indices: Iterable[int]) -> tuple:
    exact_key = [
        (value is not None, value)
        for i, value in enumerate(row)
        if i not in float_indices
    ]
    return exact_key, [
        round(value, 6) if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(actual, expected) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-15)
    return actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual, expected = list(actual), list(expected)
    float_indices = {
        i
        for row in actual + expected
        for i, value in enumerate(row)
        if isinstance(value, float)
    }
    actual, expected = (
        sorted(rows, key=lambda row: _sort_key(row, float_indices))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the result of the named DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_duckdb_sql(query_name))
        spark_types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, spark_types))
        assert_same_rows(collect_rows(df), expected.fetchall())
