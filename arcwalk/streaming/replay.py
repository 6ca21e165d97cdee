"""Backfill by replaying a stored table through a job in batches.

Rows are passed through unchanged. A streaming job runs once per batch and resumes from its checkpoint, as it would
when run periodically by a scheduler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, least, lit, try_divide

from arcwalk import filesystem
from arcwalk.functions.hashing import hash_to_uniform
from arcwalk.plans.scratch import scratch_path
from arcwalk.streaming.base import StreamJob


def assign_micro_batch(
    df: DataFrame, num_batches: int, arrival: str | None = None
) -> Column:
    """Assign each row a batch ID, by equal intervals of the ``arrival`` timestamp column if given, else by hash."""
    if arrival is None:
        fraction = hash_to_uniform(*df.columns)
    else:
        arrival_ts = col(arrival).cast("double")
        min_ts, max_ts = df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
        fraction = coalesce(
            try_divide(arrival_ts - min_ts, lit(max_ts).cast("double") - min_ts),
            lit(0.0),
        )
    return least(floor(fraction * num_batches), lit(num_batches - 1))


def replay(
    job: StreamJob, df: DataFrame, *, num_batches: int = 3, arrival: str | None = None
) -> DataFrame:
    """Stream all of ``df`` through a job that has not run yet, and return the job's result.

    For a text-input job, ``df`` must have ``file_name`` and ``line_text`` columns. Files are split across batches.
    """
    spark = job.spark
    staging = scratch_path(spark, "staged")
    landing = scratch_path(spark, "landing")
    batched = df.withColumn("delivery", assign_micro_batch(df, num_batches, arrival))
    if job.input_format == "text":
        batched.select("delivery", "file_name", "line_text").write.partitionBy(
            "delivery", "file_name"
        ).text(staging)
    else:
        batched.write.partitionBy("delivery").parquet(staging)
    for partition_dir in (f"delivery={batch_id}" for batch_id in range(num_batches)):
        if filesystem.exists(spark, f"{staging}/{partition_dir}"):
            filesystem.rename(
                spark, f"{staging}/{partition_dir}", f"{landing}/{partition_dir}"
            )
            job.catch_up(job.watch(landing))
    return job.result()
