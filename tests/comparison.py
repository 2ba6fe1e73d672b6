"""Order-insensitive assertions that compare a DataFrame with a DuckDB query or expected rows."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("invoice_lines", "upload_lines", "invoice_feed", "invoice_revisions")

# Maps DuckDB type names to Spark type names where they differ by more than case.
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the query result. Return the row count."""
    with duckdb_connection(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        rows = expected.fetchall()
    assert_rows_equal(actual, rows)
    return len(rows)


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates. Doubles are compared with a tolerance."""
    actual_rows = sorted((tuple(row) for row in actual.collect()), key=_sort_key)
    expected_rows = sorted((tuple(row) for row in expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            _is_close(*values) for values in zip(left, right, strict=True)
        ), f"{left} instead of {right}"


def plan_of(rows: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain(mode)
    return plan.getvalue()


def _sort_key(row: tuple) -> list:
    rounded = [round(value, 6) if isinstance(value, float) else value for value in row]
    return [(value is not None, value) for value in rounded]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
