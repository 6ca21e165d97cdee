"""Equi-joins that handle skewed join keys.

A side that is known to be small is broadcast. Otherwise hot keys are detected by sampling and salted: their rows are
split across salt buckets, and the other side's matching rows are replicated to every bucket. Sampling only affects
partitioning, never the join result. Adaptive query execution cannot replace this, as it detects neither skew in a
side that is already partitioned nor a key whose small inputs multiply into a large output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from arcwalk.plans.scratch import SizedFrame
from arcwalk.plans.settings import hot_key_rows, shuffle_partitions, task_count

# Caps the size of the broadcast hot key list. Any key left out accounts for under 0.01% of the work.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_HOT_KEY = 5_000
# Producing an output row is roughly this many times cheaper than fetching and sorting an input row.
_OUTPUT_DISCOUNT = 16
_TYPICAL_FAN_OUT = 8


@dataclass(frozen=True)
class HotKeys:
    """The keys on one side of a join that would overload a single task, with the number of salt buckets for each."""

    on: Sequence[str]
    pieces: DataFrame | None
    salt: str

    @classmethod
    def find(
        cls,
        df: DataFrame,
        on: Sequence[str],
        *,
        salt: str = "_salt",
        partners: DataFrame | None = None,
    ) -> HotKeys:
        """Detect hot keys by sampling ``df``. Pass the other join side as ``partners`` to account for output size."""
        spark = df.sparkSession
        threshold = hot_key_rows(spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        keys = df.select(*on, lit(True).alias("_own"))
        if partners is not None:
            keys = keys.union(partners.select(*on, lit(False).alias("_own")))
        estimated_rows = count_if("_own") / fraction
        estimated_matches = least(count_if(~col("_own")) / fraction, lit(threshold))
        work = estimated_rows * greatest(estimated_matches / _OUTPUT_DISCOUNT, lit(1))
        return cls.by_work(
            keys.sample(fraction, seed=0).groupBy(*on).agg(work.alias("work")),
            on,
            salt=salt,
        )

    @classmethod
    def by_work(
        cls, key_costs: DataFrame, on: Sequence[str], *, salt: str = "_salt"
    ) -> HotKeys:
        """Select the hot keys from distinct keys with a precomputed ``work`` column, measured in rows."""
        spark = key_costs.sparkSession
        hot_keys = (
            key_costs.select(
                *on, ceil(col("work") / hot_key_rows(spark)).alias("_pieces")
            )
            .where("_pieces > 1")
            .orderBy(desc("_pieces"))
            .limit(_MAX_HOT_KEYS)
            .withColumn("_pieces", least("_pieces", lit(4 * shuffle_partitions(spark))))
            .toArrow()
        )
        return cls(
            on, spark.createDataFrame(hot_keys) if hot_keys.num_rows else None, salt
        )

    @property
    def salts(self) -> list[str]:
        """Salt columns to add to the join key. Empty if there are no hot keys."""
        return [] if self.pieces is None else [self.salt]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets, deterministically so that task retries are safe.

        The salt is a hash of the row's values. Doubles are excluded because their low-order bits may vary on retry.
        """
        if self.pieces is None:
            return df
        hash_columns = [name for name, dtype in df.dtypes if "double" not in dtype]
        salt_bucket = pmod(xxhash64(*hash_columns), col("_pieces"))
        return self._with_pieces(df).select(*df.columns, salt_bucket.alias(self.salt))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the other join side to all of its key's salt buckets."""
        if self.pieces is None:
            return df
        salt_buckets = explode(sequence(lit(0), col("_pieces") - 1))
        return self._with_pieces(df).select(*df.columns, salt_buckets.alias(self.salt))

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the skewed side, ``rows``, to a table with few rows per key, salting the hot keys."""
        return (
            self.split(rows)
            .join(self.replicate(table), [*self.on, *self.salts], how)
            .drop(*self.salts)
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        hot_keys = self.pieces.select(
            *(col(key).alias(f"_hot_{key}") for key in self.on), "_pieces"
        )
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.on]
        return df.join(broadcast(hot_keys), join_condition, "left").fillna(
            {"_pieces": 1}
        )


def lookup(
    rows: DataFrame,
    table: SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key. Supports inner, left, semi and anti joins.

    ``keys_from`` is an optional DataFrame with the same keys as ``rows`` that is cheaper to sample.
    """
    if table.fits_broadcast:
        return rows.join(table.hinted, list(on), how)
    return HotKeys.find(rows if keys_from is None else keys_from, on).join(
        rows, table.frame, how
    )


def skew_join(rows: DataFrame, table: SizedFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two sides that may both be skewed, salting each to spread a hot key over a grid of tasks."""
    if table.fits_broadcast:
        return rows.join(table.hinted, list(on))
    left_hot_keys = HotKeys.find(rows, on, salt="_across", partners=table.frame)
    right_hot_keys = HotKeys.find(table.frame, on, salt="_down")
    salt_columns = [*left_hot_keys.salts, *right_hot_keys.salts]
    left = right_hot_keys.replicate(left_hot_keys.split(rows))
    right = left_hot_keys.replicate(right_hot_keys.split(table.frame))
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


def with_ends(edges: DataFrame, vertices: SizedFrame, how: str = "inner") -> DataFrame:
    """Join ``vertices``, keyed by ``id``, to both edge endpoints, adding each column ``x`` as ``src_x`` and ``dst_x``."""
    attribute_columns = [name for name in vertices.frame.columns if name != "id"]
    joined = edges
    for endpoint in ("src", "dst"):
        endpoint_attributes = vertices.select(
            f"id AS {endpoint}",
            *(f"{name} AS {endpoint}_{name}" for name in attribute_columns),
        )
        joined = lookup(joined, endpoint_attributes, [endpoint], how, keys_from=edges)
    return joined


def colocate(
    rows: SizedFrame, by: Sequence[str], table: SizedFrame, work: int | None = None
) -> DataFrame:
    """Repartition ``rows`` once, so that joining to ``table`` and grouping within ``by`` needs no further shuffle.

    Applies only if ``table`` is small enough to broadcast, which also bounds how large a group can grow. Hot keys
    are still salted, at the cost of that extra shuffle. ``work`` is the estimated number of rows the joins produce.
    """
    if not table.fits_broadcast:
        return rows.frame
    spark = rows.frame.sparkSession
    num_partitions = task_count(
        spark, _TYPICAL_FAN_OUT * rows.rows if work is None else work
    )
    if rows.rows <= hot_key_rows(spark):
        return rows.frame.repartition(num_partitions, *by)
    hot_keys = HotKeys.find(rows.frame, by)
    return (
        hot_keys.split(rows.frame)
        .repartition(num_partitions, *by, *hot_keys.salts)
        .drop(*hot_keys.salts)
    )
