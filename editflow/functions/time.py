"""Time helpers: event time, window bounds, hour keys and the reporting instant."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour partition key format of stored rollups (UTC).
HOUR_KEY_FORMAT = "yyyy-MM-dd-HH"
_HOUR_KEY_PY = "%Y-%m-%d-%H"


def epoch_seconds_to_time(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; NULL stays NULL.

    ``cast`` saturates out-of-range values instead of failing the task, as the rollup
    processor's own conversion does.
    """
    return seconds.cast("timestamp")


def hour_key(ts: Column) -> Column:
    """Hour of a timestamp as ``yyyy-MM-dd-HH`` in UTC (session time zone must be UTC)."""
    return F.date_format(ts, HOUR_KEY_FORMAT)


def hour_key_of(instant: datetime) -> str:
    """Hour key of a Python instant, matching :func:`hour_key`."""
    return to_utc(instant).strftime(_HOUR_KEY_PY)


def hour_start_of_key(key: str) -> datetime:
    """Start instant of the hour named by an hour key."""
    return datetime.strptime(key, _HOUR_KEY_PY).replace(tzinfo=timezone.utc)


def to_utc(instant: datetime) -> datetime:
    """An aware UTC datetime; naive inputs are taken as UTC."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def parse_instant(value: str | datetime | None) -> datetime:
    """Parse ``YYYY-MM-DD HH:MM:SS`` (UTC) or pass a datetime through; None means now."""
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, datetime):
        return to_utc(value)
    return to_utc(datetime.fromisoformat(value.strip().replace("Z", "+00:00")))


def parse_span(value: str | timedelta) -> timedelta:
    """Parse spans such as ``"60 minutes"``, ``"24 hours"``, ``"3 days"``."""
    if isinstance(value, timedelta):
        return value
    amount, unit = value.split()
    unit = unit.lower().rstrip("s")
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return timedelta(seconds=int(amount) * seconds)


def instant_literal(instant: datetime) -> Column:
    """A timestamp literal for an aware instant (independent of the session time zone)."""
    return F.lit(to_utc(instant))
