"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout

import duckdb
from pyspark.sql import DataFrame

from bankmart.sources.tables import TABLE_COLUMNS

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_input_files(df: DataFrame) -> set[str]:
    """Return the source files of the rows produced by a plain file scan."""
    return {name for (name,) in df.selectExpr("input_file_name()").distinct().collect()}


def get_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match, including duplicates, with a tolerance for summation order in doubles."""
    actual_rows = collect_rows(df)
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        double_indices = {
            index for index, (_, dtype) in enumerate(df.dtypes) if dtype == "double"
        }
        actual_rows = _sort_rows(actual_rows, double_indices)
        expected_rows = _sort_rows(expected_rows, double_indices)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB query result on ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_rows(df, expected.fetchall(), ordered)


def _sort_rows(rows: list[tuple], double_indices: set[int]) -> list[tuple]:
    """Sort by non-double columns first so floating-point error cannot misalign two results."""

    def sort_key(row: tuple) -> list[tuple]:
        exact = [
            value for index, value in enumerate(row) if index not in double_indices
        ]
        inexact = [row[index] for index in sorted(double_indices)]
        return [(value is not None, value) for value in exact + inexact]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
