"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.catalog import with_shared_ctes
from tillbook.sources import tables

INPUT_TABLES = (
    tables.SALES,
    tables.CALENDAR,
    tables.PRODUCTS,
    tables.STORES,
    tables.SALES_FILES,
    tables.AMENDMENTS,
    tables.REVISIONS,
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(query)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(sorted(actual, key=_order), sorted(expected, key=_order)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{df.dtypes} against {expected_types}"
        assert_same_rows(collect_rows(df), expected.fetchall())


def _order(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
