"""Ordered scans per key that stay balanced when one key is hot.

Many questions here are "what was the last X at or before this row of the same
key" (the record in force at a request) or "what is the first X after this
row" (the command that replaced a save).  ``Window.partitionBy(key)`` answers
them, but sends every row of a key to one task: a key holding a third of a
100 TB log would be one task's sort.

``scan`` partitions the window by ``(key, bucket)`` instead, where
``bucket`` is a fixed-width slice of the time axis, and then carries values
across bucket borders with a per-key window over a summary table that has
one row per non-empty ``(key, bucket)``.  The summary grows with the number
of buckets a key touches, not with its rows, so a hot key splits into as
many tasks as it has buckets.  The carry is joined back on
``(key, bucket)``, which is already the partitioning of the large side.

Every window frame starts at ``UNBOUNDED PRECEDING`` (looking forward uses a
descending order), so Spark evaluates frames incrementally in one pass.

Rows per task is roughly a hot key's row rate times ``bucket_seconds``;
shrink the width for denser keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET_SECONDS = 3600  # default width of a time bucket

_B = "_scan_bucket"


def _struct(df: DataFrame, ts: str, order: Sequence[str], value: str) -> Column:
    """``value`` as ``_v``, comparable by the row's place; a struct that begins with the place needs no copy of it."""
    kind, place = df.schema[value].dataType, [ts, *order]
    if isinstance(kind, StructType) and kind.names[: len(place)] == place:
        return F.struct(F.col(value).alias("_v"))
    fields = [F.col(ts).alias("_t")]
    fields += [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    return F.struct(*fields, F.col(value).alias("_v"))


def scan(
    df: DataFrame,
    key: str,
    ts: str,
    order: Sequence[str] = (),
    *,
    last_upto: Sequence[tuple[str, str]] = (),
    last_before: Sequence[tuple[str, str]] = (),
    first_after: Sequence[tuple[str, str]] = (),
    dedupe: bool = False,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add neighbour values to every row, looking along its key in ``(ts, *order)`` order.

    * ``last_upto``   ``(value, out)``: last non-NULL ``value`` at or before the row;
    * ``last_before`` ``(value, out)``: last non-NULL ``value`` strictly before it;
    * ``first_after`` ``(value, out)``: first non-NULL ``value`` strictly after it.

    With ``dedupe``, repeated rows (which must be exact copies) are dropped
    inside the same partitioning, without a shuffle of their own.
    ``(ts, *order)`` should identify a row within a key.
    """
    width_us = int(bucket_seconds) * 1_000_000
    d = bucketed = df.withColumn(_B, F.floor(F.unix_micros(F.col(ts)) / F.lit(width_us)))
    if dedupe:
        # Repeated rows are exact copies: a whole-row distinct on the scan's
        # own (key, bucket) partitioning drops them without a second shuffle
        # and with a hash aggregate (no sort-based first() over the payload).
        d = d.repartition(key, _B).distinct()

    asc = [F.col(ts).asc()] + [F.col(c).asc() for c in order]
    desc = [F.col(ts).desc()] + [F.col(c).desc() for c in order]
    part = Window.partitionBy(key, _B)
    upto = part.orderBy(*asc).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = part.orderBy(*asc).rowsBetween(Window.unboundedPreceding, -1)
    after = part.orderBy(*desc).rowsBetween(Window.unboundedPreceding, -1)

    inner = {}
    for value, out in last_upto:
        inner[out] = F.last(F.col(value), ignorenulls=True).over(upto)
    for value, out in last_before:
        inner[out] = F.last(F.col(value), ignorenulls=True).over(before)
    for value, out in first_after:
        inner[out] = F.last(F.col(value), ignorenulls=True).over(after)
    d = d.select("*", *[c.alias(f"_in_{o}") for o, c in inner.items()])

    # One summary row per (key, bucket): the bucket's last / first value.  It is combined
    # before its shuffle, so only the windows above move the whole input.  Repeated rows
    # cannot change a maximum and need no removal here.
    backward = list(last_upto) + list(last_before)
    extremes = []
    for value, out in backward:
        v = F.when(F.col(value).isNotNull(), _struct(df, ts, order, value))
        extremes.append(F.max(v).getField("_v").alias(f"_bl_{out}"))
    for value, out in first_after:
        v = F.when(F.col(value).isNotNull(), _struct(df, ts, order, value))
        extremes.append(F.min(v).getField("_v").alias(f"_bf_{out}"))
    summary = bucketed.groupBy(key, _B).agg(*extremes)

    per_key = Window.partitionBy(key)
    prev_buckets = per_key.orderBy(F.col(_B).asc()).rowsBetween(Window.unboundedPreceding, -1)
    next_buckets = per_key.orderBy(F.col(_B).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = [F.last(f"_bl_{o}", ignorenulls=True).over(prev_buckets).alias(f"_c_{o}") for _, o in backward]
    carries += [
        F.last(f"_bf_{o}", ignorenulls=True).over(next_buckets).alias(f"_c_{o}") for _, o in first_after
    ]
    carry = summary.select(key, _B, *carries)

    joined = d.join(carry, [key, _B], "left")
    outs = [o for _, o in backward] + [o for _, o in first_after]
    result = joined.select(
        *[c for c in df.columns],
        *[F.coalesce(F.col(f"_in_{o}"), F.col(f"_c_{o}")).alias(o) for o in outs],
    )
    return result
