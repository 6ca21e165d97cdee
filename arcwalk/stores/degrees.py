"""A persistent degree table that is updated incrementally as edges are added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from arcwalk.operators.degrees import SIDES, degree_table
from arcwalk.plans.scratch import materialize
from arcwalk.stores.batch_tables import UpsertTable

_SCHEMA = (
    "id BIGINT, in_degree BIGINT, out_degree BIGINT, inserted_in INT, updated_in INT"
)


class DegreeStore:
    """Degrees keyed by ``id``. Each row also records the numbers of the batches that inserted and last updated it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, _SCHEMA, ["id"])

    def add_edges(self, edges: DataFrame, batch_name: str) -> bool:
        """Update degrees, counting duplicate edges and self-loops. Return False if the batch is already committed."""
        committed_batches = self._table.batch_names()
        if batch_name in committed_batches:
            return False
        batch_id = len(committed_batches)
        if not committed_batches:
            initial = degree_table(edges).withColumns(
                {"inserted_in": lit(batch_id), "updated_in": lit(batch_id)}
            )
            return self._table.upsert(initial, batch_name)
        deltas = materialize(degree_table(edges))
        existing = self._table.rows_for(deltas).toDF(
            "id", "old_in", "old_out", "inserted_in", "updated_in"
        )
        totals = deltas.frame.join(existing, "id", "left").selectExpr(
            "id",
            "in_degree + coalesce(old_in, 0) AS in_degree",
            "out_degree + coalesce(old_out, 0) AS out_degree",
            f"coalesce(inserted_in, {batch_id}) AS inserted_in",
            f"{batch_id} AS updated_in",
        )
        return self._table.upsert(totals, batch_name)

    def read(self) -> DataFrame:
        """Return the degree table."""
        return self._table.read().select("id", *SIDES)

    def read_with_outcome(self) -> DataFrame:
        """Return degrees with each row's outcome in the latest batch: ``inserted``, ``updated`` or ``unchanged``."""
        latest_batch_id = len(self._table.batch_names()) - 1
        outcome = (
            when(col("inserted_in") == latest_batch_id, "inserted")
            .when(col("updated_in") == latest_batch_id, "updated")
            .otherwise("unchanged")
        )
        return self._table.read().select("id", *SIDES, outcome.alias("outcome"))
