"""Registry of queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from arcwalk.queries import (
    accounts,
    cycles,
    degrees,
    edges,
    estimates,
    files,
    paths,
    structure,
    updates,
)


class Query(NamedTuple):
    """A query function and its DuckDB reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in (
        files,
        edges,
        degrees,
        paths,
        cycles,
        accounts,
        structure,
        estimates,
        updates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
