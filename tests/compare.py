"""Assertions that compare query results as multisets of rows, ignoring order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from mastlake.sources.dataset import SCHEMAS


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that `actual` contains exactly the `expected` rows, in any order, with a tolerance for floats."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows):] + expected_rows[len(actual_rows):])[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns and rows as `sql` run on the raw tables in DuckDB."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows, "the data gives this query nothing to do"
    assert_rows(actual, expected_rows)
