"""Column expressions for the follow/unfollow event log. All are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)

FOLLOW = "follow"
UNFOLLOW = "unfollow"


def is_valid_event() -> Column:
    """Return whether an event has both endpoints, a timestamp and a known event kind. Never null."""
    has_required_fields = (
        col("src").isNotNull() & col("dst").isNotNull() & col("event_time").isNotNull()
    )
    return has_required_fields & coalesce(
        col("event_kind").isin(FOLLOW, UNFOLLOW), lit(False)
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed from ``start_col`` to ``end_col``."""
    return unix_micros(end_col) - unix_micros(start_col)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)
