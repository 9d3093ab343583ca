"""Helpers for querying the input tables with DuckDB and comparing results regardless of row order."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from ratewright.sources.tables import SCHEMAS


@cache
def _get_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS.keys() - {"rating_archives"}:
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM '{Path(data_dir) / name}.parquet'"
        )
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against the input tables and return its rows."""
    return _get_duckdb_connection(data_dir).execute(sql).fetchall()


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a query against the input tables and return a pandas DataFrame for brute-force reference checks."""
    return pd.DataFrame(
        query_rows(data_dir, sql), columns=query_column_names(data_dir, sql)
    )


def query_column_names(data_dir: str, sql: str) -> list[str]:
    """Return a query's output column names."""
    return [name for name, *_ in query_rows(data_dir, f"DESCRIBE {sql}")]


def _sort_key(row) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6f}" for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-10) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats use ``tolerance``."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result."""
    assert actual.columns == query_column_names(data_dir, sql)
    assert_same_rows(actual, query_rows(data_dir, sql))
