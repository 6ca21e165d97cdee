"""The current adjacency list of each account, from a crawl that fetches accounts repeatedly and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_distinct, col, sort_array, struct

from arcwalk.plans.scratch import materialize
from arcwalk.stores.batch_tables import UpsertTable

_SCHEMA = "src BIGINT, fetch_id BIGINT, fetched_at TIMESTAMP, neighbors ARRAY<BIGINT>"


class FriendListStore:
    """The latest successful fetch for each ``src``, with sorted, distinct, non-null ``neighbors``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, _SCHEMA, ["src"])

    def add_fetches(self, fetches: DataFrame, batch_name: str) -> bool:
        """Upsert the fetches that are newer than the stored ones, ordered by ``fetched_at`` and then ``fetch_id``.

        Failed fetches (null ``neighbors``) are ignored. Returns False if the batch is already committed.
        """
        committed_batches = self._table.batch_names()
        if batch_name in committed_batches:
            return False
        latest = (
            fetches.where("src IS NOT NULL AND neighbors IS NOT NULL")
            .groupBy("src")
            .agg(F.max(struct("fetched_at", "fetch_id", "neighbors")).alias("latest"))
            .select("src", "latest.*")
            .withColumn(
                "neighbors", sort_array(array_distinct(array_compact("neighbors")))
            )
        )
        if not committed_batches:
            return self._table.upsert(latest, batch_name)
        incoming = materialize(latest)
        existing = self._table.rows_for(incoming).select(
            "src", struct("fetched_at", "fetch_id").alias("stored")
        )
        is_newer = col("stored").isNull() | (
            struct("fetched_at", "fetch_id") > col("stored")
        )
        return self._table.upsert(
            incoming.frame.join(existing, "src", "left").where(is_newer), batch_name
        )

    def read(self) -> DataFrame:
        """Return the current adjacency lists."""
        return self._table.read()
