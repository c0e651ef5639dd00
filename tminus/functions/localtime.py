"""Resolve a typed local wall time to an instant.

The edit form gives year, month, day, hour and minute in the phone's zone.
Rules, all by the time-zone database the JVM ships with:

* seconds and milliseconds are zero; the calendar is proleptic Gregorian;
* the zone must be a database id, matched exactly (case, no padding);
* a wall time skipped by a daylight-saving change uses the offset from
  before the change, so it lands later by the length of the gap;
* a wall time that occurs twice takes the later instant;
* an impossible field (month 13, April 31, hour 24, ...) or NULL gives NULL.

Spark's ``make_timestamp`` already follows the first four rules but picks
the earlier instant of a repeated wall time.  ``resolve_wall_time`` corrects
that with built-in expressions only: it takes the zone offset one day after
Spark's instant and checks whether the wall time read with that offset is a
later instant with the same wall time.  Daylight-saving changes are months
apart, so one day after a repeat the later offset is in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


#: Database ids that the JVM does not list, and one it cannot resolve, with its equivalent.
UNLISTED = ("EST", "MST", "HST", "ROC", "GMT+0", "GMT-0")
EQUIVALENT = {"ROC": "Asia/Taipei"}


def known_zone_ids(spark: SparkSession) -> list[str]:
    """Ids of the time-zone database (about 600).

    The list is a fixed catalogue, independent of the data, so it is safe to
    inline into a plan as an ``IN`` set.  It comes from the JVM, less the retired
    ``SystemV`` ids, which the database no longer has.
    """
    listed = {str(z) for z in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()}
    return sorted({z for z in listed if not z.startswith("SystemV/")} | set(UNLISTED))


def valid_zone(zone: Column, zone_ids: list[str]) -> Column:
    """TRUE when ``zone`` is exactly one of ``zone_ids``; NULL zones are not valid."""
    return F.coalesce(zone.isin(zone_ids), F.lit(False))


def _local_wall_us(instant_us: Column, zone: Column) -> Column:
    """Wall-clock reading, as epoch micros, of an instant in ``zone``."""
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(instant_us), zone))


def resolve_wall_time(
    df: DataFrame,
    zone_ids: list[str],
    fields: tuple[str, str, str, str, str, str] = ("year", "month", "day", "hour", "minute", "zone"),
    when: Column | None = None,
) -> DataFrame:
    """Add columns describing how each row's typed wall time resolves in its zone.

    Adds:

    * ``wall_time``: the wall time as ``timestamp_ntz`` (NULL if impossible);
    * ``target_ts``: the chosen instant (NULL if impossible or zone unknown);
    * ``wall_kind``: ``'gap'``, ``'repeat'`` or ``'unique'`` (NULL when unresolved);
    * ``earlier_ts``: the earlier instant of a repeated wall time, else NULL.

    Only rows where ``when`` holds are resolved (others get NULLs).  Each
    intermediate value is its own projection step, computed once per row:
    a zone-dependent conversion costs far more than the rest of a row, and
    nesting the steps in one expression would repeat them.
    """
    y, mo, d, h, mi, zone = (F.col(c) for c in fields)
    zero = F.lit(0)
    cond = F.lit(True) if when is None else when
    zone_ok = cond & valid_zone(zone, zone_ids)
    same_zone = zone
    for name, other in EQUIVALENT.items():
        same_zone = F.when(zone == name, F.lit(other)).otherwise(same_zone)
    # W: the wall time read as if it were UTC; E: Spark's instant (earlier one
    # of a repeat, shifted forward in a gap).
    step1 = df.select(
        "*",
        F.when(cond, F.try_make_timestamp_ntz(y, mo, d, h, mi, zero)).alias("wall_time"),
        F.unix_micros(F.try_make_timestamp(y, mo, d, h, mi, zero, F.lit("UTC"))).alias("_w_us"),
        F.when(zone_ok, same_zone).alias("_zone"),
    )
    step2 = step1.select(
        "*",
        F.unix_micros(
            F.try_make_timestamp(y, mo, d, h, mi, zero, F.col("_zone"))
        ).alias("_e_us"),
    )
    # The offset in force a day after E.  Unless the wall time lies in a gap,
    # W - E is the offset at E; when both agree no change is near, and the
    # wall time occurs exactly once.  Only rows near a change (or in a gap)
    # pay for the two further conversions below.
    step3 = step2.select(
        "*",
        (_local_wall_us(F.col("_e_us") + F.lit(DAY_US), F.col("_zone"))
         - (F.col("_e_us") + F.lit(DAY_US))).alias("_off_after"),
    )
    near = (F.col("_w_us") - F.col("_e_us")) != F.col("_off_after")
    later_us = F.col("_w_us") - F.col("_off_after")
    step4 = step3.select(
        "*",
        F.when(
            near,
            (later_us > F.col("_e_us")) & (_local_wall_us(later_us, F.col("_zone")) == F.col("_w_us")),
        ).otherwise(F.lit(False)).alias("_repeat"),
        F.when(near, _local_wall_us(F.col("_e_us"), F.col("_zone")) != F.col("_w_us"))
        .otherwise(F.lit(False))
        .alias("_gap"),
    )
    resolved = F.col("_e_us").isNotNull() & F.col("wall_time").isNotNull()
    repeat = resolved & F.col("_repeat")
    kind = (
        F.when(~resolved, F.lit(None).cast("string"))
        .when(F.col("_repeat"), F.lit("repeat"))
        .when(F.col("_gap"), F.lit("gap"))
        .otherwise(F.lit("unique"))
    )
    out = step4.select(
        "*",
        F.timestamp_micros(F.when(repeat, later_us).when(resolved, F.col("_e_us"))).alias("target_ts"),
        kind.alias("wall_kind"),
        F.when(repeat, F.timestamp_micros(F.col("_e_us"))).alias("earlier_ts"),
    )
    return out.drop("_w_us", "_zone", "_e_us", "_off_after", "_repeat", "_gap")


def local_fields(ts: Column, zone: str) -> dict[str, Column]:
    """Year, month (1-12), day, hour and minute of instant ``ts`` read in ``zone``."""
    # ``from_utc_timestamp`` shifts the instant so that its UTC reading is the
    # local wall time; the fields are then read in UTC, so the session zone
    # has no say.
    return utc_fields(F.from_utc_timestamp(ts, F.lit(zone)))


def utc_fields(ts: Column) -> dict[str, Column]:
    """Calendar fields of ``ts`` as read in UTC, whatever the session zone."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / DAY_US)
    date = F.date_from_unix_date(days.cast("int"))
    micros_of_day = micros - days * F.lit(DAY_US)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": F.floor(micros_of_day / 3_600_000_000).cast("int"),
        "minute": (F.floor(micros_of_day / 60_000_000) % 60).cast("int"),
    }
