"""Helpers for unpivoting rows and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def unpivot_sql(**columns: Sequence[object]) -> str:
    """Build a SQL generator expression that emits one row per position in the given sequences of SQL expressions.

    For example, ``unpivot_sql(id=("src", "dst"), leaves=(True, False))`` emits one row per edge endpoint. SQL's
    ``stack`` is equivalent but several times slower in benchmarks.
    """
    rows = (
        ", ".join(
            f"'{name}', {value}" for name, value in zip(columns, values, strict=True)
        )
        for values in zip(*columns.values(), strict=True)
    )
    return f"inline(array({', '.join(f'named_struct({row})' for row in rows)}))"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
