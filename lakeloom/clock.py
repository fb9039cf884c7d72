"""Helpers for job run timestamps. As with stored timestamps, naive values are treated as UTC."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc_or_now(timestamp: datetime | None) -> datetime:
    """Return ``timestamp`` in UTC, or the current UTC time if it is None."""
    if timestamp is None:
        return datetime.now(UTC)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def from_epoch_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds from Spark to a UTC datetime, regardless of local time zone."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)
