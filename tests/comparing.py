"""Helpers for running SQL against a data folder and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = (
    "trip_records",
    "trip_files",
    "trip_revisions",
    "trip_archive",
    "zone_lookup",
    "zone_file_lines",
)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB and return its column names and rows."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return run_sql(statement, data_dir)[1]


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with nulls last."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected_rows),
        key=lambda row: [(value is None, _to_sort_key(value)) for value in row],
    )


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column or SQL expression."""
    return [value for (value,) in sort_rows(df.selectExpr(column))]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected)


def _to_sort_key(value: object) -> object:
    return (
        round(value, 7) if isinstance(value, float) else 0 if value is None else value
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
