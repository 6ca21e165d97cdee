"""Ranks and running totals that avoid shuffling a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from arcwalk.plans.scratch import materialize


def with_offset(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add an ``offset`` column: the count, or total ``weight``, of the preceding rows in each ``by`` group.

    The rows are range-partitioned. Each partition computes its own prefix sum, which is then shifted by the totals
    of the preceding partitions. ``order_by`` must be unique within each group.
    """
    row_weight = lit(1) if weight is None else col(weight)
    range_partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges = materialize(range_partitioned, last=F.max("_range"))

    range_totals = ranges.frame.groupBy(*by, "_range").agg(
        F.sum(row_weight).alias("_total")
    )
    preceding_total = F.sum("_total").over(
        Window.partitionBy(*by).orderBy("_range")
    ) - col("_total")
    range_offsets = materialize(
        range_totals.select(*by, "_range", preceding_total.alias("_start"))
    )

    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        # Hash partitioning on the range ID would put several ranges in some partitions and leave others empty.
        ranges.frame.repartitionById((ranges.metrics["last"] or 0) + 1, "_range")
        .withColumn("_in_range", F.sum(row_weight).over(running_window) - row_weight)
        .join(range_offsets.hinted, [*by, "_range"])
        .select(*df.columns, expr("_start + _in_range AS offset"))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark limits each group to ``k`` rows before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)
