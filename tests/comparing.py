"""Assertions that compare a Spark result with expected rows or with a DuckDB query over the same files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.sources.inputs import INPUT_TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    # Sort on exact values first so that floating-point error does not order the two results differently.
    exact_values = tuple(
        repr(value) for value in row if not isinstance(value, int | float | tuple)
    )
    return exact_values, tuple(
        round(value, 6) for value in row if isinstance(value, int | float)
    )


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order, with a floating-point tolerance of 1e-9."""
    expected = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}, starting with {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(actual, expected.to_pylist())
