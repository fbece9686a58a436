"""Helpers for comparing a job's result with its reference SQL, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, comparing exact values before floating-point ones."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (True, None) if isinstance(v, float) else (v is None, v) for v in row
        ]
        return exact_values, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for index, (got, wanted) in enumerate(zip(actual, expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"row {index}: {got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(name := str(dtype).lower(), name) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, expected_types))
        assert_same_rows(collect_sorted(df), sort_rows(result.fetchall()))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
