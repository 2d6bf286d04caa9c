"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual_types = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
        assert actual_types == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 5) if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b
