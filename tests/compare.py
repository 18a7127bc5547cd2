"""Compare Spark results with expected rows, ignoring row order and floating-point noise."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_sorted_rows(data: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, in a sort order that is robust to small floating-point differences."""
    rows = data.collect() if isinstance(data, DataFrame) else data

    def sort_key(row: tuple) -> tuple[list[str], list[float]]:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-11, abs_tol=1e-11)
    return ours == theirs


def run_sql(archive_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with the archive's tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(archive_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection.sql(sql)


def assert_matches_sql(actual: DataFrame, archive_dir: str, sql: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(archive_dir, sql)
    spark_types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual, expected.fetchall())
