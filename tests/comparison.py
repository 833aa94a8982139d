"""Assertions for comparing DataFrames with DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BOOLEAN": "boolean",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows(df, expected.fetchall())


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats use a tolerance, and NaN equals NaN."""
    found = result.collect() if isinstance(result, DataFrame) else result
    found, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (found, expected)
    )
    mismatches = [(a, b) for a, b in zip(found, expected) if not _values_match(a, b)]
    assert len(found) == len(
        expected
    ), f"{len(found)} rows, not {len(expected)}: {mismatches[:3]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ (found, expected): {mismatches[:3]}"


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-11)
    return found == expected
