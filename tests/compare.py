"""Assertion helpers for comparing Spark results with expected rows and DuckDB queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"""CREATE VIEW "{table.stem}" AS SELECT * FROM '{files}'""")
    return connection


def _normalize_value(value):
    """Normalize a value so that Spark, DuckDB and hand-written rows are comparable."""
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple((key, _normalize_value(value[key])) for key in sorted(value))
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(element) for element in value)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return str([_sort_key(element) for element in value])
    is_number = isinstance(value, int | float) and not isinstance(value, bool)
    return f"{value + 0.0:.14g}" if is_number else repr(value)


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((_normalize_value(tuple(row)) for row in rows), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match, including duplicates, in any order and within float tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, folder: str | Path) -> int:
    """Assert that the columns and rows match a DuckDB query, and return the row count."""
    with connect_duckdb(folder) as connection:
        expected = connection.execute(sql).fetchall()
        assert result.columns == [column[0] for column in connection.description]
    assert_rows_equal(result, expected)
    return len(expected)
