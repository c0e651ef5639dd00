"""Instants as parameters and millisecond arithmetic on timestamp columns.

Jobs never read the wall clock: every "now" is an argument or a column, so a
result can be reproduced.  Comparisons and differences that a user sees are
done in whole milliseconds, the resolution of the phone's clock.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

GRACE_MS = 500  # a completion signal fires this long after the target instant


def to_datetime(value: str | datetime) -> datetime:
    """Parse an instant parameter; naive values are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace(" UTC", "").replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant(value: str | datetime) -> Column:
    """A timestamp literal for an instant parameter, independent of the session zone."""
    dt = to_datetime(value)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond part truncated."""
    return F.unix_millis(ts)


def plus_ms(ts: Column, ms: int) -> Column:
    """``ts`` moved by a whole number of milliseconds, keeping its microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(ms * 1000))


def fire_at(target_ts: Column, grace_ms: int = GRACE_MS) -> Column:
    """When a deadline's completion signal fires: the target plus the grace."""
    return plus_ms(target_ts, grace_ms)
