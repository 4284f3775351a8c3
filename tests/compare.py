"""Test helpers for comparing Spark results against DuckDB."""

import math
import os
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame

from tenderloom.schemas import INPUT_TABLES


def require_shared_tables(name: str) -> str:
    """Return the directory of a shared test dataset, or skip the test if `TEST_DATA_DIR` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _normalize_and_sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized,
        key=lambda row: [
            "" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def _values_equal(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return repr(actual) == repr(expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order. Types and decimal scale must match; floats use a tolerance."""
    actual = _normalize_and_sort_rows(actual)
    expected = _normalize_and_sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert that `result` matches a DuckDB query over the tables in `data_dir`, and return its row count."""
    expected = connect_duckdb(data_dir).execute(query)
    assert result.columns == [column[0] for column in expected.description]
    rows = result.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)
