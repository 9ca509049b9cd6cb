"""Helpers for comparing Spark results with expected rows and with DuckDB queries over the same tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from deskline.session import overridden


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            path_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path_pattern}')"
            )
        return pa.table(conn.sql(sql))


def table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using floats only as tie-breakers because they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(
        table_to_tuples((df.select(*columns) if columns else df).toArrow())
    )


def get_executed_plan(df: DataFrame) -> str:
    with overridden(df.sparkSession, "spark.sql.maxMetadataStringLength", 2000):
        return df._jdf.queryExecution().executedPlan().toString()


def read_written_rows(report_dir: Path, *columns: str) -> list[tuple]:
    """Read the given columns from a report's part files, preserving file and row order."""
    part_files = sorted(report_dir.glob("part-*.parquet"))
    return [
        row
        for path in part_files
        for row in table_to_tuples(pq.read_table(path).select(columns))
    ]


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a relative tolerance of 1e-9."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same columns, types and rows as the SQL result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_rows_equal(table_to_tuples(actual), table_to_tuples(expected))
    return actual.num_rows
