"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from arcwalk.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    left = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    right = sorted(expected, key=_sort_key)
    for got, wanted in zip(left, right):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_equal, got, wanted))
        ), f"{got} != {wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL query result."""
    actual = _normalize_timestamps(df.toArrow())
    expected = _normalize_timestamps(connection.sql(sql).to_arrow_table())
    assert _column_names_and_types(actual) == _column_names_and_types(
        expected
    ), f"{_column_names_and_types(actual)} != {_column_names_and_types(expected)}"
    connection.register("actual", actual).register("expected", expected)
    # Only rows without an exact match go through the slower comparison with floating-point tolerance.
    unexpected = connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
    missing = connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
    assert_rows_equal(unexpected, missing)


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch integers so that the comparison ignores time zones."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _column_names_and_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    return tuple((0,) if value is None else (1, value) for value in row)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
