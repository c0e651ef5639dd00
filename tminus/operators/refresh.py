"""Evaluate widgets as they stood at given instants: requests, grids, boots.

A request names one widget, or (with no id, or for a phone restart) every
live widget of its phone.  Each covered widget is evaluated against the
record in force at the request time: the key's last accepted command with
``changed_at <=`` that time, counting only if it is a save.  This is an
as-of join; it runs as one bucketed ``scan`` over commands and probes
together, with commands sorted before probes at equal times so that a
command at exactly the request time counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tminus.functions.instants import fire_at, instant, to_datetime
from tminus.operators.board import COUNTING, board_columns
from tminus.operators.ingest import SAVE
from tminus.operators.ordered import BUCKET_SECONDS, scan

# Request actions that update a widget; anything else is ignored.
UPDATE_ACTIONS = ("update", "target_reached", "refresh", "boot")
BOOT = "boot"
TARGET_REACHED = "target_reached"


def distinct_requests(refreshes: DataFrame) -> DataFrame:
    """Requests with a known action, one row per ``request_id``.

    Rows with equal ``request_id`` are exact copies, so ``distinct`` on the
    columns used drops them with a hash aggregate that combines map-side.
    """
    cols = ["request_id", "device_id", "deadline_id", "action", "requested_at"]
    return refreshes.where(F.col("action").isin(*UPDATE_ACTIONS)).select(*cols).distinct()


def _phone_wide() -> Column:
    """Whether a request covers every live widget of its phone."""
    return (F.col("action") == BOOT) | F.col("deadline_id").isNull() | (F.col("deadline_id") == 0)


def covered_widgets(requests: DataFrame, widgets: DataFrame) -> DataFrame:
    """One row per (request, widget it covers).

    A restart, or a request without a widget id (NULL or 0), covers every
    live widget of its phone; any other request covers the one id it names,
    live or not.  The phone-wide fan-out is an equi-join on ``device_id``;
    adaptive execution splits a hot phone's requests across tasks.
    """
    targeted = requests.where(~_phone_wide())
    phone_wide = (
        requests.where(_phone_wide())
        .drop("deadline_id")
        .join(widgets.select("device_id", "deadline_id"), "device_id", "inner")
    )
    return targeted.unionByName(phone_wide)


def evaluate_at(
    probes: DataFrame,
    at: str,
    accepted: DataFrame,
    probe_id: str | None = None,
    compact: bool = False,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Board columns for every probe row (``deadline_id`` plus instant column ``at``).

    All probe columns are kept.  ``probe_id`` (optional) orders probes of one
    key at the same instant; otherwise they tie harmlessly.
    """
    probe_cols = probes.columns
    packed = F.struct(*[F.col(c) for c in probe_cols])
    rec_type = "struct<op:string,target_ts:timestamp,label:string>"
    cmd_rows = accepted.select(
        "deadline_id",
        F.col("changed_at").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("seq").alias("_id"),
        F.struct("op", "target_ts", "label").alias("_rec"),
        F.lit(None).cast(_packed_type(probes)).alias("_probe"),
    )
    probe_rows = probes.select(
        "deadline_id",
        F.col(at).alias("_t"),
        F.lit(1).alias("_kind"),
        (F.col(probe_id) if probe_id else F.lit(0)).cast("long").alias("_id"),
        F.lit(None).cast(rec_type).alias("_rec"),
        packed.alias("_probe"),
    )
    scanned = scan(
        cmd_rows.unionByName(probe_rows),
        "deadline_id",
        "_t",
        ["_kind", "_id"],
        last_upto=[("_rec", "_in_force")],
        bucket_seconds=bucket_seconds,
    ).where(F.col("_kind") == 1)
    live = F.col("_in_force.op") == SAVE
    target = F.when(live, F.col("_in_force.target_ts"))
    label = F.when(live, F.col("_in_force.label"))
    return scanned.select(
        *[F.col(f"_probe.{c}").alias(c) for c in probe_cols],
        *board_columns(target, label, F.col(f"_probe.{at}"), compact),
    )


def _packed_type(df: DataFrame) -> str:
    return "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}" for f in df.schema.fields) + ">"


def refresh_snapshots(
    refreshes: DataFrame,
    widgets: DataFrame,
    accepted: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """One board row per (request, covered widget), evaluated at the request time."""
    covered = covered_widgets(distinct_requests(refreshes), widgets).select(
        "request_id", "action", "deadline_id", "requested_at", "device_id"
    )
    return evaluate_at(covered, "requested_at", accepted, "request_id", bucket_seconds=bucket_seconds)


def boot_rearm(snapshots: DataFrame) -> DataFrame:
    """Alarms a phone restart re-arms: its widgets still counting at the boot."""
    return snapshots.where((F.col("action") == BOOT) & (F.col("status") == COUNTING)).select(
        "request_id",
        "device_id",
        "deadline_id",
        "requested_at",
        "target_ts",
        fire_at(F.col("target_ts")).alias("fire_at"),
    )


def tick_count(start: datetime | str, end: datetime | str, every_ms: int) -> int:
    """Number of ticks ``start + n * every`` inside ``[start, end)``."""
    span_us = int((to_datetime(end) - to_datetime(start)).total_seconds() * 1_000_000)
    every_us = every_ms * 1000
    return max(0, -(-span_us // every_us))


def periodic_snapshots(
    widgets: DataFrame,
    accepted: DataFrame,
    start: datetime | str,
    end: datetime | str,
    every_ms: int = 1_800_000,
) -> DataFrame:
    """Board rows for every live widget at every tick of a fixed grid.

    Of the commands between two ticks only the last can be seen, so a key shrinks to at most
    one record per tick, combined before the shuffle however many commands it has.  Each record
    then fills the ticks up to the next one.  ``accepted`` may hold repeated commands.
    """
    n, every_us = tick_count(start, end, every_ms), every_ms * 1000
    origin = F.unix_micros(instant(start))
    # The first tick at or after each command; a widget without an earlier command is unset from tick 0.
    since = F.greatest(F.unix_micros("changed_at") - origin + F.lit(every_us - 1), F.lit(0))
    tick = F.floor(since / F.lit(every_us))
    commands = accepted.select(
        "deadline_id",
        tick.alias("_tick"),
        F.struct("changed_at", "seq").alias("_order"),
        F.struct("op", "target_ts", "label").alias("_rec"),
        F.lit(False).alias("_live"),
    )
    listed = widgets.select("deadline_id", F.lit(0).cast("long").alias("_tick"), F.lit(True).alias("_live"))
    seen = (
        commands.unionByName(listed, allowMissingColumns=True)
        .where(F.col("_tick") < n)
        .groupBy("deadline_id", "_tick")
        .agg(F.max_by("_rec", "_order").alias("_rec"), F.max("_live").alias("_live"))
    )
    key = Window.partitionBy("deadline_id")
    spans = seen.select(
        "deadline_id",
        "_rec",
        "_tick",
        F.max("_live").over(key).alias("_live"),
        (F.coalesce(F.lead("_tick").over(key.orderBy("_tick")), F.lit(n)) - 1).alias("_last_tick"),
    ).where("_live")
    ticks = spans.select("deadline_id", "_rec", F.explode(F.sequence("_tick", "_last_tick")).alias("_tick"))
    at = F.timestamp_micros(origin + F.col("_tick") * F.lit(every_us))
    live = F.col("_rec.op") == SAVE
    return ticks.select(at.alias("tick_at"), "deadline_id", "_rec", live.alias("_set")).select(
        "tick_at",
        "deadline_id",
        *board_columns(
            F.when(F.col("_set"), F.col("_rec.target_ts")), F.when(F.col("_set"), F.col("_rec.label")), F.col("tick_at")
        ),
    )


def screen_audit(
    widgets: DataFrame, successors: DataFrame, requests: DataFrame, as_of: datetime | str
) -> DataFrame:
    """Live widgets with the status last drawn and the status due at ``as_of``.

    A widget is drawn by its saves and by update requests, not by a delete.  ``successors``
    (see ``timeline.with_successor``) and ``requests`` reach up to ``as_of``.  After a key's last save
    only deletes can follow, so that save and its next command tell the record in force
    both when the widget was last drawn and at ``as_of``.
    """
    last_save = (
        successors.where(F.col("op") == SAVE)
        .groupBy("deadline_id")
        .agg(
            F.max_by(
                F.struct("changed_at", "target_ts", F.col("next.changed_at").alias("removed_at")),
                F.struct("changed_at", "seq"),
            ).alias("_save")
        )
    )
    known = requests.where(F.col("action").isin(*UPDATE_ACTIONS))
    asked = known.where(~_phone_wide()).groupBy("deadline_id").agg(F.max("requested_at").alias("_asked_at"))
    phone = known.where(_phone_wide()).groupBy("device_id").agg(F.max("requested_at").alias("_phone_asked_at"))
    drawn = (
        widgets.join(last_save, "deadline_id", "left")
        .join(asked, "deadline_id", "left")
        .join(phone, "device_id", "left")
        .select(
            "deadline_id",
            "device_id",
            F.greatest("_save.changed_at", "_asked_at", "_phone_asked_at").alias("drawn_at"),
            F.col("_save.target_ts").alias("_target"),
            F.col("_save.removed_at").alias("_removed"),
        )
    )
    removed, target, drawn_at = F.col("_removed"), F.col("_target"), F.col("drawn_at")

    def status(record_target: Column, at: Column) -> Column:
        return board_columns(record_target, F.lit(""), at)[0]

    shown_target = F.when(removed.isNull() | (removed > drawn_at), target)
    rated = drawn.select(
        "*",
        F.when(drawn_at.isNotNull(), status(shown_target, drawn_at)).alias("shown_status"),
        status(F.when(removed.isNull(), target), instant(as_of)).alias("due_status"),
    ).withColumn("stale", F.coalesce(F.col("shown_status") != F.col("due_status"), F.lit(False)))
    reached = F.when(F.col("shown_status") == COUNTING, target)
    return rated.select(
        "deadline_id",
        "device_id",
        "drawn_at",
        "shown_status",
        "due_status",
        "stale",
        F.when(F.col("stale"), F.least(removed, reached)).alias("stale_since"),
    )
