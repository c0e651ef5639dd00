"""What happened to each save over time.

A save arms one completion signal at ``target + grace``.  The key's next
accepted command (by ``changed_at``, then ``seq``) cancels it if it comes at
or before the fire time; a save that follows a completion arms anew.  Every
question below is answered from each command's successor, found with the
bucketed ``scan`` so hot keys stay split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tminus.functions.instants import GRACE_MS, epoch_ms, fire_at, instant
from tminus.functions.labels import shown_label
from tminus.operators.board import COUNTING, REACHED, UNSET
from tminus.operators.ingest import DELETE, SAVE
from tminus.operators.ordered import BUCKET_SECONDS, scan

COMPLETED = "completed"
REPLACED = "replaced"
DELETED = "deleted"
PENDING = "pending"


def _when(value: datetime | str | Column) -> Column:
    return value if isinstance(value, Column) else instant(value)


def with_successor(
    accepted: DataFrame,
    dedupe: bool = True,
    with_predecessor: bool = False,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Accepted commands with ``next`` = struct(changed_at, seq, op, target_ts) of the key's next command.

    With ``with_predecessor`` also ``prev``, the same for the previous command.
    """
    cmds = accepted.withColumn("_me", F.struct("changed_at", "seq", "op", "target_ts"))
    return scan(
        cmds,
        "deadline_id",
        "changed_at",
        ["seq"],
        first_after=[("_me", "next")],
        last_before=[("_me", "prev")] if with_predecessor else (),
        dedupe=dedupe,
        bucket_seconds=bucket_seconds,
    ).drop("_me")


def save_outcomes(
    successors: DataFrame,
    until: datetime | str | Column,
    grace_ms: int = GRACE_MS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """For every accepted save: completed, replaced, deleted or still pending, and when and by what.

    ``keep`` names further columns of ``successors`` to carry along; their label is carried if they have one.
    """
    end = _when(until)
    label = [c for c in successors.columns if c == "label"]
    fires = fire_at(F.col("target_ts"), grace_ms)
    nxt = F.col("next")
    cut = nxt.isNotNull() & (nxt.getField("changed_at") <= fires)
    outcome = (
        F.when(cut & (nxt.getField("op") == SAVE), F.lit(REPLACED))
        .when(cut & (nxt.getField("op") == DELETE), F.lit(DELETED))
        .when(fires <= end, F.lit(COMPLETED))
        .otherwise(F.lit(PENDING))
    )
    saves = successors.where(F.col("op") == SAVE)
    out = saves.select(
        "seq",
        "deadline_id",
        "target_ts",
        fires.alias("fire_at"),
        outcome.alias("outcome"),
        nxt.alias("_next"),
        *label,
        *keep,
    )
    ended = F.col("outcome").isin(REPLACED, DELETED)
    return out.select(
        "seq",
        "deadline_id",
        "target_ts",
        "fire_at",
        "outcome",
        F.when(ended, F.col("_next.changed_at"))
        .when(F.col("outcome") == COMPLETED, F.col("fire_at"))
        .alias("ended_at"),
        F.when(ended, F.col("_next.seq")).alias("ended_by_seq"),
        *label,
        F.col("_next.changed_at").alias("next_changed_at"),
        *keep,
    )


def completion_events(outcomes: DataFrame) -> DataFrame:
    """Saves whose completion signal fired, with the label the signal shows."""
    return outcomes.where(F.col("outcome") == COMPLETED).select(
        "seq",
        "deadline_id",
        "target_ts",
        "fire_at",
        shown_label(F.col("label")).alias("display_label"),
    )


def alarm_delivery_delays(
    completions: DataFrame,
    reached_requests: DataFrame,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Match each completion to the first ``target_reached`` request that reached its widget.

    ``completions`` carries ``seq, deadline_id, fire_at, next_changed_at``;
    ``reached_requests`` carries ``request_id, deadline_id, requested_at``
    (distinct requests).  A request matches when it comes at or after the
    fire time and before the key's next command; the earliest wins, ties by
    smaller ``request_id``.  Completions and requests meet in one ordered
    scan per key: a forward look from each completion finds the first request.
    """
    probes = completions.select(
        "deadline_id",
        F.col("fire_at").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("seq").alias("_id"),
        F.lit(None).cast("struct<requested_at:timestamp,request_id:bigint>").alias("_req"),
        "seq",
        "fire_at",
        "next_changed_at",
    )
    reqs = reached_requests.select(
        "deadline_id",
        F.col("requested_at").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("request_id").alias("_id"),
        F.struct("requested_at", "request_id").alias("_req"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("fire_at"),
        F.lit(None).cast("timestamp").alias("next_changed_at"),
    )
    scanned = scan(
        probes.unionByName(reqs),
        "deadline_id",
        "_t",
        ["_kind", "_id"],
        first_after=[("_req", "_match")],
        bucket_seconds=bucket_seconds,
    ).where(F.col("_kind") == 0)
    m = F.col("_match")
    ok = m.isNotNull() & (
        F.col("next_changed_at").isNull() | (m.getField("requested_at") < F.col("next_changed_at"))
    )
    delay = epoch_ms(m.getField("requested_at")) - epoch_ms(F.col("fire_at"))
    return scanned.select(
        "seq",
        "deadline_id",
        "fire_at",
        F.when(ok, m.getField("request_id")).alias("request_id"),
        F.when(ok, m.getField("requested_at")).alias("requested_at"),
        F.when(ok, delay).alias("delay_ms"),
    )


def deadline_slippage(
    outcomes: DataFrame, grace_ms: int = GRACE_MS, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """How often and how far each deadline moved before it was reached, deleted or left pending.

    ``outcomes`` are ``save_outcomes`` that keep ``changed_at`` and ``prev`` (see
    ``with_successor``).  A save that replaced another continues its run; any other save starts one.
    Each save learns its run's start from an ordered scan, and runs are then one aggregation.
    """
    prev = F.col("prev")
    continues = F.coalesce(
        (prev.getField("op") == SAVE)
        & (F.col("changed_at") <= fire_at(prev.getField("target_ts"), grace_ms)),
        F.lit(False),
    )
    saves = outcomes.select(
        "deadline_id",
        "changed_at",
        "seq",
        "target_ts",
        "outcome",
        "ended_at",
        F.when(~continues, F.struct("changed_at", "seq", "target_ts")).alias("_start"),
        (continues & (F.col("target_ts") > prev.getField("target_ts"))).alias("_later"),
    )
    runs = scan(
        saves, "deadline_id", "changed_at", ["seq"], last_upto=[("_start", "_first")], bucket_seconds=bucket_seconds
    )
    ended = runs.groupBy("deadline_id", "_first").agg(
        F.count(F.lit(1)).alias("saves"),
        F.count_if("_later").alias("postponements"),
        F.max(F.struct("changed_at", "seq", "target_ts", "outcome", "ended_at")).alias("_last"),
    )
    return ended.select(
        "deadline_id",
        F.col("_first.seq").alias("first_seq"),
        F.col("_last.seq").alias("last_seq"),
        F.col("_first.changed_at").alias("started_at"),
        "saves",
        "postponements",
        F.col("_first.target_ts").alias("first_target_ts"),
        F.col("_last.target_ts").alias("last_target_ts"),
        (epoch_ms(F.col("_last.target_ts")) - epoch_ms(F.col("_first.target_ts"))).alias("slip_ms"),
        F.col("_last.outcome").alias("outcome"),
        F.col("_last.ended_at").alias("ended_at"),
    )


def status_timeline(
    accepted: DataFrame,
    start: datetime | str,
    end: datetime | str,
    bucket_seconds: int = BUCKET_SECONDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Intervals ``[start_at, end_at)`` of constant status and record per key, tiling the window.

    Of a key's commands at one instant only the last can be seen.  A save is ``COUNTING``
    until its target or the next command, and ``REACHED`` from the target until the next command.
    ``UNSET`` lasts until the next save, so it starts only with a key's first command (then it
    also covers the time before) or with a delete right after a save.  One ordered scan finds
    the previous command, the next one and the next save; intervals are clipped to the window.
    ``keep`` names columns of the commands to carry to the intervals they start.
    """
    w0, w1 = instant(start), instant(end)
    seen = accepted.groupBy("deadline_id", "changed_at").agg(
        F.max_by(F.struct("op", "target_ts", "seq", *keep), "seq").alias("_cmd")
    )
    is_save = F.col("op") == SAVE
    commands = seen.select("deadline_id", "changed_at", "_cmd.*").withColumn(
        "_save_at", F.when(is_save, F.col("changed_at"))
    )
    around = scan(
        commands,
        "deadline_id",
        "changed_at",
        last_before=[("op", "_prev_op")],
        first_after=[("changed_at", "_next_at"), ("_save_at", "_next_save_at")],
        bucket_seconds=bucket_seconds,
    )

    def piece(s: Column, e: Column, status: str, seq: Column) -> Column:
        clipped = [F.greatest(s, w0).alias("start_at"), F.least(e, w1).alias("end_at")]
        return F.struct(*clipped, F.lit(status).alias("status"), seq.alias("seq"))

    at, target, no_seq = F.col("changed_at"), F.col("target_ts"), F.lit(None).cast("long")
    until = F.coalesce(F.col("_next_at"), w1)
    until_save = F.coalesce(F.col("_next_save_at"), w1)
    unset = F.when(
        F.col("_prev_op").isNull(), piece(w0, F.when(is_save, at).otherwise(until_save), UNSET, no_seq)
    ).when(~is_save & (F.col("_prev_op") == SAVE), piece(at, until_save, UNSET, no_seq))
    counting = F.when(is_save, piece(at, F.least(target, until), COUNTING, F.col("seq")))
    reached = F.when(is_save, piece(target, until, REACHED, F.col("seq")))
    pieces = around.select("deadline_id", *keep, F.explode(F.array(unset, counting, reached)).alias("_piece"))
    return pieces.select("deadline_id", "_piece.*", *keep).where(F.col("start_at") < F.col("end_at"))
