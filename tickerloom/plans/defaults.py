"""Default date and time settings for jobs."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

# Start dates for published histories and fallback charts, and the lookback window for recent data.
HISTORY_START = date(2020, 1, 1)
CHART_START = date(2000, 1, 1)
RECENT_PERIOD = timedelta(days=30)


def resolve_as_of(as_of: datetime | None) -> datetime:
    """Return the job's as-of timestamp, defaulting to the current UTC time."""
    return as_of or datetime.now(UTC)
