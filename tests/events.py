"""Helpers for building event log rows in tests."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def timestamp_at(hours: float | None) -> datetime | None:
    return None if hours is None else START_TIME + timedelta(hours=hours)


def make_event(
    event_id: int,
    src: int | None,
    dst: int,
    hour: float | None,
    kind: str | None = "follow",
    delay: float = 0,
) -> tuple:
    """Build an event that occurred ``hour`` hours after ``START_TIME`` and was received ``delay`` hours later."""
    return (
        event_id,
        src,
        dst,
        kind,
        timestamp_at(hour),
        timestamp_at((hour or 0) + delay),
    )
