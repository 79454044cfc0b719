"""Helpers for querying Parquet tables with DuckDB and comparing rows regardless of order."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tellermart.sources.parquet import get_parquet_name
from tellermart.sources.schemas import FEED_TABLES, MART_TABLES

Rows = DataFrame | Iterable[dict]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in MART_TABLES + FEED_TABLES:
            connection.read_parquet(
                f"{data_dir}/{get_parquet_name(table)}"
            ).create_view(table.name)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def records(rows: Rows) -> list[dict]:
    """Collect rows into a list of dictionaries."""
    return (
        [row.asDict() for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else list(rows)
    )


def values(rows: Rows, key: str, column: str) -> dict:
    """Map each row's ``key`` value to its ``column`` value, asserting that keys are unique."""
    pairs = [(row[key], row[column]) for row in records(rows)]
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles get a tolerance."""
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> list:
    """Build a sort key with non-float values first, so floating-point error can't misalign rows."""
    row_values = list(row.values())
    exact_key = [
        () if value is None or isinstance(value, float) else (value,)
        for value in row_values
    ]
    return exact_key + [
        (value,) if isinstance(value, float) else () for value in row_values
    ]
