"""Helpers for comparing Spark results with expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance=1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within the tolerance."""
    actual = to_tuples(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        matches = (
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, folder)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(to_tuples(actual), to_tuples(expected))


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
