"""Order-insensitive DataFrame assertions against expected rows or SQL, with float tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillvine.sources.datasets import SCHEMAS

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table present in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that columns, types and rows match those of ``sql`` run in DuckDB on ``data_dir``."""
    with connect(data_dir) as connection:
        columns = connection.execute(f"DESCRIBE {sql}").fetchall()
        expected = connection.execute(sql).fetchall()
    dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in columns
    ]
    assert actual_df.dtypes == dtypes
    assert expected or may_be_empty
    assert_rows(actual_df, expected)


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so rounding cannot reorder rows that differ in them."""
    exact_key = ["float" if isinstance(value, float) else repr(value) for value in row]
    float_key = [
        math.inf if math.isnan(v) else round(v, 6) for v in row if isinstance(v, float)
    ]
    return exact_key, float_key
