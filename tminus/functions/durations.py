"""Countdown texts for a number of milliseconds left."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_HOUR_MS = 3_600_000


def hms_text(remaining_ms: Column) -> Column:
    """``H:MM:SS`` of the whole seconds left; hours unpadded and unbounded (``970:21:12``)."""
    secs = F.floor(remaining_ms / 1000).cast("long")
    return F.format_string(
        "%d:%02d:%02d", F.floor(secs / 3600).cast("long"), F.floor(secs / 60) % 60, secs % 60
    )


def compact_text(remaining_ms: Column) -> Column:
    """The phone's short form: ``MM:SS`` under one hour, ``H:MM:SS`` from one hour up."""
    secs = F.floor(remaining_ms / 1000).cast("long")
    short = F.format_string("%02d:%02d", F.floor(secs / 60) % 60, secs % 60)
    return F.when(remaining_ms < ONE_HOUR_MS, short).otherwise(hms_text(remaining_ms))
