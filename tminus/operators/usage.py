"""How countdowns are used: how many run at once, how long they stand, and how users edit them.

Each question needs rows in order, for the whole fleet or for a phone that may hold a large share of the log.  Order is
therefore kept within slices of the time axis, and what goes from slice to slice is carried by a small table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tminus.functions.instants import GRACE_MS, fire_at, instant
from tminus.operators.ingest import NOT_FUTURE, SAVE
from tminus.operators.ordered import BUCKET_SECONDS

HOUR_US = 3_600_000_000

_B = "_slice"


def running_total(df: DataFrame, key: str, at: str, value: str, out: str, width: int) -> DataFrame:
    """Add the sum of ``value`` over a key's rows up to each row, in order of ``at``.

    ``at`` is a number, unique within its key; windows hold a key's rows over ``width`` of it.
    """
    sliced = df.withColumn(_B, F.floor(F.col(at) / width))
    inside = Window.partitionBy(key, _B).orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(key, _B).agg(F.sum(value).alias("_sum")).select(key, _B, F.sum("_sum").over(before).alias("_carried"))
    summed = sliced.withColumn("_inside", F.sum(value).over(inside)).join(carried, [key, _B])
    return summed.select(*df.columns, (F.col("_inside") + F.coalesce("_carried", F.lit(0))).alias(out))


def count_steps(intervals: DataFrame) -> DataFrame:
    """By how much the number of running countdowns changes at each instant, per phone and for the fleet.

    ``intervals`` has ``device_id``, ``start_at`` and ``end_at`` (exclusive).  Returned are ``device_id`` (null for the fleet), a
    ``phone`` key without nulls, ``at`` (epoch microseconds) and ``step``.
    """
    ends = F.array(
        F.struct(F.unix_micros("start_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.unix_micros("end_at").alias("at"), F.lit(-1).alias("step")),
    )
    steps = intervals.select("device_id", F.explode(ends).alias("e")).groupBy("device_id", "e.at").agg(F.sum("e.step").alias("step"))
    # The fleet's steps are summed from the phones', which are already combined.
    each = F.explode(F.array(F.col("device_id"), F.lit(None).cast("long"))).alias("device_id")
    both = steps.select(each, "at", "step").groupBy("device_id", "at").agg(F.sum("step").alias("step")).where("step <> 0")
    return both.select("device_id", F.coalesce(F.col("device_id").cast("string"), F.lit("fleet")).alias("phone"), "at", "step")


def peaks(steps: DataFrame, slice_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The largest number of countdowns at once, when it was first reached and when that time ended.

    ``steps`` come from :func:`count_steps`.  Every countdown ends, so the highest number is also the highest one that a
    step leaves behind; the first such step ends the first peak.
    """
    levels = running_total(steps, "phone", "at", "step", "level", slice_seconds * 1_000_000)
    reached = F.max(F.struct("level", (-F.col("at")).alias("at")))
    left = F.max(F.struct((F.col("level") - F.col("step")).alias("level"), (-F.col("at")).alias("at")))
    found = levels.groupBy("phone", "device_id").agg(reached.alias("reached"), left.alias("left"))
    return found.select(
        "device_id", F.col("reached.level").alias("peak"),
        F.timestamp_micros(-F.col("reached.at")).alias("peak_start"), F.timestamp_micros(-F.col("left.at")).alias("peak_end"),
    )


def save_lives(successors: DataFrame, until: datetime | str, grace_ms: int = GRACE_MS) -> DataFrame:
    """How many saves lived for each length of time (``life``, microseconds), and how many of them were then changed.

    ``successors`` are commands made up to ``until``, each with its key's ``next`` one.  A save lives until it is replaced or
    deleted (``changed``), or until its signal fires or ``until`` comes.
    """
    saves = successors.where((F.col("op") == SAVE) & (F.col("changed_at") < instant(until)))
    after, fires = F.col("next.changed_at"), fire_at(F.col("target_ts"), grace_ms)
    changed = F.coalesce(after <= fires, F.lit(False))
    end = F.when(changed, after).otherwise(F.least(fires, instant(until)))
    life = F.unix_micros(end) - F.unix_micros("changed_at")
    return saves.select(life.alias("life"), changed.alias("changed")).groupBy("life").agg(
        F.count("*").alias("saves"), F.count_if("changed").alias("changed")
    )


def survival_by_hour(lives: DataFrame, hours: int) -> DataFrame:
    """Share of saves that still stand after 0 to ``hours`` hours (Kaplan-Meier), with the numbers behind it.

    ``lives`` come from :func:`save_lives`.  Saves whose life ended unchanged count as long as they lived.  The
    share is a product over all lengths of life; it is summed up by hour as logarithms.
    """
    # From the longest life down, the running total is the number of saves that live at least so long.
    ordered = lives.select(F.lit(0).alias("all"), (-F.col("life")).alias("down"), "life", "saves", "changed")
    at_risk = running_total(ordered, "all", "down", "saves", "at_risk", HOUR_US).where("changed > 0")
    all_gone = F.col("changed") == F.col("at_risk")
    losses = at_risk.groupBy(F.ceil(F.col("life") / HOUR_US).alias("hour")).agg(
        F.sum("changed").alias("changed"), F.max(all_gone).alias("gone"),
        F.sum(F.when(~all_gone, F.log1p(-F.col("changed") / F.col("at_risk")))).alias("loss"),
    )
    living = lives.groupBy(F.least(F.floor(F.col("life") / HOUR_US), F.lit(hours)).alias("hour")).agg(F.sum("saves").alias("saves"))
    # One row an hour from here on.
    upto = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = lives.sparkSession.range(hours + 1).select(F.col("id").alias("hour")).join(losses, "hour", "left").join(living, "hour", "left")
    share = F.when(F.max("gone").over(upto), 0.0).otherwise(F.exp(F.coalesce(F.sum("loss").over(upto), F.lit(0.0))))
    return grid.select(
        F.col("hour").cast("int").alias("hour"), F.coalesce(F.sum("saves").over(since), F.lit(0)).alias("at_risk"),
        F.coalesce(F.sum("changed").over(upto), F.lit(0)).alias("changed"), share.alias("surviving"),
    )


def edit_sessions(commands: DataFrame, gap_seconds: int = 1800, slice_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Commands of a phone that follow each other within ``gap_seconds``, summed up.

    ``commands`` are validated ones, one row each, rejected ones included.  ``refused`` counts forms turned down because their
    date had passed, and ``given_up`` the widgets for which that was the session's last word.  A session may be of any
    length: each command learns the start of its own within its slice or from the slices before, and the rest is aggregation.
    """
    rows = commands.where("changed_at is not null").select("device_id", "changed_at", "seq", "deadline_id", "reject_reason")
    rows = rows.withColumn(_B, F.floor(F.unix_micros("changed_at") / (slice_seconds * 1_000_000)))
    inside = Window.partitionBy("device_id", _B).orderBy("changed_at", "seq")

    def begins(before: Column) -> Column:
        """The command's time, if it comes too long after the one ``before``."""
        return F.when(F.unix_micros("changed_at") - F.unix_micros(before) > gap_seconds * 1_000_000, F.col("changed_at"))

    rows = rows.withColumn("_begin", begins(F.lag("changed_at").over(inside)))
    # A slice's first commands may go on with a session from slices before.
    slices = rows.groupBy("device_id", _B).agg(
        F.min("changed_at").alias("changed_at"), F.max("changed_at").alias("_end"), F.max("_begin").alias("_begin")
    )
    upto = Window.partitionBy("device_id").orderBy(_B)
    slices = slices.withColumn("_before", F.lag("_end").over(upto))
    slices = slices.withColumn("_first", F.when(F.col("_before").isNull(), F.col("changed_at")).otherwise(begins(F.col("_before"))))
    carried = F.coalesce("_first", F.max(F.coalesce("_begin", "_first")).over(upto.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("_begin", F.max("_begin").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rows = rows.join(slices.select("device_id", _B, carried.alias("_carried")), ["device_id", _B])
    rows = rows.withColumn("started_at", F.coalesce("_begin", "_carried"))
    widgets = rows.groupBy("device_id", "started_at", "deadline_id").agg(
        F.max("changed_at").alias("ended_at"), F.count("*").alias("commands"),
        F.count_if(F.col("reject_reason") == NOT_FUTURE).alias("refused"),
        F.max_by("reject_reason", F.struct("changed_at", "seq")).alias("last_word"),
    )
    return widgets.groupBy("device_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("commands").alias("commands"), F.count_if(F.col("deadline_id") != 0).alias("widgets"),
        F.sum("refused").alias("refused"), F.count_if(F.col("last_word") == NOT_FUTURE).alias("given_up"),
    )
