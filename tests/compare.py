"""Helpers for comparing tables as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Callable, Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from fundsieve.sources.catalog import SCHEMAS, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def parametrize_jobs(*jobs: Callable) -> pytest.MarkDecorator:
    """Parametrize a test to run on the ``result`` of each of the given predefined jobs."""
    return pytest.mark.parametrize("job", jobs)


def parametrize_data_dirs(*fixtures: str) -> pytest.MarkDecorator:
    """Parametrize a test to use each of the named fixtures as its ``data_dir``."""
    return pytest.mark.parametrize("folder", fixtures, scope="module")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` matches the query's column names, types, column order and rows."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types)), (
        actual.dtypes,
        expected.types,
    )
    assert_rows_equal(actual, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring row order."""
    actual_rows, expected_rows = (_sort_rows(rows) for rows in (actual, expected))
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so rounding errors cannot misalign the comparison."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        float_values = [
            (math.isnan(value), value) for value in row if isinstance(value, float)
        ]
        return exact_values, float_values

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-8)
    return got == want
