"""Assertions that compare a DataFrame with expected rows or with a DuckDB query over the same data."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from chandlery.schemas import SCHEMAS_BY_NAME

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS_BY_NAME:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, including duplicate counts. Floats are compared with a tolerance."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the result of the DuckDB ``query``."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert [_to_duckdb_type(spark_type) for _, spark_type in df.dtypes] == list(
            map(str, expected.types)
        )
        assert_rows_equal(df, expected.fetchall(), ordered)


def _to_duckdb_type(spark_type: str) -> str:
    if spark_type.startswith("array<"):
        return _to_duckdb_type(spark_type[len("array<") : -1]) + "[]"
    return _DUCKDB_TYPES.get(spark_type, spark_type.upper())


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    )


def _values_equal(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-10, abs_tol=1e-12)
    return got == want
