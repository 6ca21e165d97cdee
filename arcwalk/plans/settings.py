"""Spark session settings that control broadcasts, skew handling and parallelism."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.arcwalk.broadcastBytes"
HOT_KEY_ROWS = "spark.arcwalk.hotKeyRows"

_DEFAULTS = {BROADCAST_BYTES: 64 * 1024 * 1024, HOT_KEY_ROWS: 500_000}
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 4_000_000
_SPARK_BROADCAST_DEFAULT = 10 * 1024 * 1024


def _get_int_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Check ``size_bytes`` against the library's broadcast threshold, and Spark's if it is set below its default."""
    spark_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return size_bytes < _get_int_setting(spark, BROADCAST_BYTES) and (
        spark_threshold >= _SPARK_BROADCAST_DEFAULT or size_bytes <= spark_threshold
    )


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed join key is split across multiple tasks."""
    return _get_int_setting(spark, HOT_KEY_ROWS)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Choose a task count for ``num_rows``: one per core if each gets enough rows, and more for large inputs."""
    tasks_for_memory = min(
        shuffle_partitions(spark), math.ceil(num_rows / _MAX_ROWS_PER_TASK)
    )
    tasks_for_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    )
    return max(1, tasks_for_memory, tasks_for_parallelism)
