"""Shared fixtures: the Spark session, test data directories and a DataFrame factory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arcwalk.plans.adjacency import Adjacency
from arcwalk.plans.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from arcwalk.session import build_session
from arcwalk.sources.tables import EDGES_SCHEMA, table_path

pytest.register_assert_rewrite("tests.compare")

# Thresholds low enough that small test tables use the query plans meant for large, skewed tables.
LARGE_TABLE_SETTINGS = {BROADCAST_BYTES: "0", HOT_KEY_ROWS: "6"}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "arcwalk tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def large_table_plans(configure) -> None:
    """Force large-table plans by lowering the broadcast and hot-key thresholds."""
    configure(LARGE_TABLE_SETTINGS)


@pytest.fixture(params=["small_table_plans", "large_table_plans"])
def both_plan_forms(request, configure) -> None:
    """Run a test once with broadcasts and once with salted shuffles."""
    if request.param == "large_table_plans":
        configure(LARGE_TABLE_SETTINGS)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from tuples, using the edge schema by default."""

    def create_df(rows: Iterable[tuple], schema: str = EDGES_SCHEMA) -> DataFrame:
        spark_schema = StructType.fromDDL(schema)
        records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_df


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def follow_rows(small_data: str) -> list[tuple]:
    """Return the small dataset's ``follow_edges`` table as tuples."""
    return list(
        zip(*pq.read_table(table_path(small_data, "follow_edges")).to_pydict().values())
    )


@pytest.fixture
def no_row_per_edge(monkeypatch) -> None:
    """Fail if an iterative algorithm uses row-per-edge message passing instead of packed blocks."""
    monkeypatch.setattr(
        Adjacency, "of", lambda *_, **__: pytest.fail("rows were moved along the edges")
    )
