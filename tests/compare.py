"""Helpers for comparing Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from footfall.statements import get_statement, with_shared_ctes

TABLES = ("user_visit_action", "user_info", "user_info_update", "task", "action_feed")
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row: tuple) -> tuple:
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(value for value in row if isinstance(value, float))


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles may differ by a relative `tolerance`."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_statement(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the output of `sql`."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"got {result.dtypes}, expected {expected_dtypes}"
        assert_same_rows(result.collect(), expected.fetchall())


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a SQL query and return its rows. The query may reference the shared CTEs, such as `sessions`."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def run_statement(data_dir: str, name: str) -> list[tuple]:
    """Run one of the library's named SQL statements and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(get_statement(name)).fetchall()


def get_session_paths(
    data_dir: str, column: str, before_order: bool = False
) -> list[tuple[list[int], bool]]:
    """Return each session's `column` sequence, optionally cut off at its first order, and whether it has an order."""
    return run_sql(
        data_dir,
        f"""SELECT list({column} ORDER BY s, {column}), ordered_at IS NOT NULL
            FROM (SELECT *, min(s) FILTER (is_order) OVER (PARTITION BY session_id) AS ordered_at FROM session_actions)
            WHERE {column} IS NOT NULL AND (NOT {before_order} OR ordered_at IS NULL OR s < ordered_at)
            GROUP BY session_id, ordered_at""",
    )
