"""Batch jobs.  Each takes a session and the folder holding the tables.

Parameters default to the reporting instants used across the jobs and can be
overridden by keyword.  Jobs whose result is a table of record (commands,
quarantine, deadlines, board, snapshots, store entries) write it to a fresh
folder under the session's shared folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.functions.instants import instant
from tminus.functions.localtime import known_zone_ids
from tminus.operators import board as B
from tminus.operators import ingest as I
from tminus.operators import refresh as R
from tminus.operators import state as S
from tminus.operators import store as ST
from tminus.operators import timeline as TL
from tminus.sources import tables as T

AS_OF = "2026-04-15 00:00:00"  # instant the boards and current state are reported at
UNTIL = "2026-05-01 00:00:00"  # end of the log span: completions up to here count
PROPOSE_ZONE = "America/New_York"
LOG_START = "2026-03-01 00:00:00"  # start of the log span, for timelines
GRID_START = "2026-04-01 00:00:00"  # periodic update grid: first tick
GRID_END = "2026-04-02 00:00:00"  # periodic update grid: end (exclusive)
GRID_EVERY_MS = 1_800_000  # the widget's periodic update interval (30 minutes)


def validated_commands(
    spark: SparkSession, root: str, dedupe: bool = True, keep_audit: bool = False
) -> DataFrame:
    """The command log resolved and validated (one row per distinct ``seq`` if ``dedupe``)."""
    subs = T.read_submissions(spark, root)
    if not dedupe:
        # With de-duplication the shuffle already spreads the resolution.
        subs = T.spread(subs)
    return I.ingest_submissions(subs, known_zone_ids(spark), dedupe=dedupe, keep_audit=keep_audit)


def accepted_commands(
    spark: SparkSession, root: str, dedupe: bool = True, until: str | None = None
) -> DataFrame:
    """Accepted commands, made up to ``until`` if given; the scan skips what cannot be among them."""
    subs = I.acceptable(T.read_submissions(spark, root), instant(until) if until is not None else None)
    subs = subs if dedupe else T.spread(subs)
    return I.accepted(I.ingest_submissions(subs, known_zone_ids(spark), dedupe=dedupe))


def staged_accepted(
    spark: SparkSession, root: str, job: str, dedupe: bool = False, until: str | None = None
) -> DataFrame:
    """Accepted commands written once to the shared folder and read back.

    Jobs whose plans read the commands more than once (ordered scans read
    them for the per-bucket windows and again for the bucket summaries)
    start from this table: wall-time resolution runs once, later stages
    read narrow Parquet columns, and the written table cuts the lineage, so
    a lost executor costs a re-read rather than a re-resolution of the log.
    """
    acc = accepted_commands(spark, root, dedupe=dedupe, until=until)
    return T.write_table(acc, f"{T.new_output_dir(spark, job)}/accepted")


def deadlines_at(spark: SparkSession, root: str, as_of: str | None) -> DataFrame:
    """Records in force at ``as_of`` (all commands when ``as_of`` is None)."""
    acc = accepted_commands(spark, root, dedupe=False, until=as_of)
    return S.current_deadlines(acc, instant(as_of) if as_of is not None else None)


# ---------------------------------------------------------------- ingestion


def ingest_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Resolve, clean and validate the command log; write commands and quarantine.

    Accepted commands go to ``table=commands/``, rejected ones with their reason to
    ``table=quarantine/``, in one pass.  Returns both, one row per distinct ``seq``.
    """
    table = F.when(F.col("reject_reason").isNull(), "commands").otherwise("quarantine")
    cmds = validated_commands(spark, root).withColumn("table", table)
    out = T.new_output_dir(spark, "ingest_submissions")
    return T.write_table(cmds, out, partition_by=["table"]).select(*I.COMMAND_COLUMNS)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count commands per validation outcome (six rows; repeated deliveries count once)."""
    return I.outcome_counts(validated_commands(spark, root, dedupe=False))


def quarantine_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Rejected commands per phone, UTC day and reason, to find phones sending bad commands."""
    return I.rejects_by_device(validated_commands(spark, root))


def label_truncations(spark: SparkSession, root: str) -> DataFrame:
    """Saves whose label was cut at 24 UTF-16 units or stripped, with the text lost."""
    subs = T.read_submissions(spark, root).select("seq", "deadline_id", "op", "label")
    return I.label_changes(subs.where(F.col("op") == I.SAVE).distinct())


# ---------------------------------------------------------------- state


def current_deadlines(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The record in force per key at ``as_of``; written as the deadlines table."""
    recs = deadlines_at(spark, root, as_of)
    return T.write_table(recs, f"{T.new_output_dir(spark, 'current_deadlines')}/deadlines")


def orphan_records(spark: SparkSession, root: str, as_of: str = UNTIL) -> DataFrame:
    """Stored records whose widget is placed on no home screen."""
    return S.orphan_records(deadlines_at(spark, root, as_of), T.read_instances(spark, root))


def pending_alarms(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The single completion alarm pending per key at ``as_of``."""
    return B.pending_alarms(deadlines_at(spark, root, as_of), as_of)


# ---------------------------------------------------------------- board


def _attached(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    widgets = S.live_instances(T.read_instances(spark, root))
    return S.attach_deadlines(widgets, deadlines_at(spark, root, as_of))


def countdown_board(
    spark: SparkSession, root: str, as_of: str = AS_OF, compact: bool = False
) -> DataFrame:
    """Every live widget's countdown at ``as_of``; written as the board table."""
    board = B.countdown_board(_attached(spark, root, as_of), as_of, compact=compact)
    return T.write_table(board, f"{T.new_output_dir(spark, 'countdown_board')}/board")


def countdown_board_compact(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The board with the phone's short text (``MM:SS`` under one hour)."""
    return B.countdown_board(_attached(spark, root, as_of), as_of, compact=True)


def board_status_counts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Live widgets per status at ``as_of``: always three rows."""
    return B.status_counts(B.countdown_board(_attached(spark, root, as_of), as_of))


def save_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """The view right after each accepted save and the alarm it arms."""
    saves = I.acceptable(T.read_submissions(spark, root)).where(F.col("op") == I.SAVE)
    return B.save_confirmations(I.accepted(I.ingest_submissions(saves, known_zone_ids(spark))))


def propose_targets(
    spark: SparkSession,
    root: str,
    as_of: str = AS_OF,
    zone: str = PROPOSE_ZONE,
    days: int = 7,
) -> DataFrame:
    """Edit-form prefill for every live widget in ``zone``."""
    return B.propose_targets(_attached(spark, root, as_of), as_of, zone, days)


# ---------------------------------------------------------------- audits


def ambiguous_local_times(spark: SparkSession, root: str) -> DataFrame:
    """Accepted saves whose typed wall time was skipped or repeated by a daylight-saving change."""
    saves = I.acceptable(T.read_submissions(spark, root)).where(F.col("op") == I.SAVE)
    cmds = I.ingest_submissions(saves, known_zone_ids(spark), keep_audit=True)
    hits = I.accepted(cmds).where(F.col("wall_kind").isin("gap", "repeat"))
    return hits.select(
        "seq",
        "deadline_id",
        "zone",
        "wall_time",
        F.col("wall_kind").alias("kind"),
        "target_ts",
        "earlier_ts",
    )


# ---------------------------------------------------------------- timeline


def _outcomes(spark: SparkSession, root: str, until: str, job: str, upto: str | None = None) -> DataFrame:
    # Copies of a command would pose as its own successor, so the log is
    # de-duplicated inside the scan's partitioning.
    acc = staged_accepted(spark, root, job, until=upto)
    return TL.save_outcomes(TL.with_successor(acc, dedupe=True), until)


def save_outcomes(spark: SparkSession, root: str, until: str = UNTIL) -> DataFrame:
    """Every accepted save: completed, replaced, deleted or pending, when and by what."""
    return _outcomes(spark, root, until, "save_outcomes").select(
        "seq", "deadline_id", "target_ts", "fire_at", "outcome", "ended_at", "ended_by_seq"
    )


def completion_events(spark: SparkSession, root: str, until: str = UNTIL) -> DataFrame:
    """Every deadline that came due before it was replaced or deleted, with its fire time."""
    # A later command cannot cancel a signal that fired by then.
    return TL.completion_events(_outcomes(spark, root, until, "completion_events", upto=until))


def status_timeline(
    spark: SparkSession, root: str, start: str = LOG_START, end: str = UNTIL
) -> DataFrame:
    """Intervals of constant countdown status per key over ``[start, end)``."""
    return TL.status_timeline(staged_accepted(spark, root, "status_timeline"), start, end)


def deadline_slippage(spark: SparkSession, root: str, until: str = UNTIL) -> DataFrame:
    """How often and how far each deadline was moved before it was reached, deleted or left pending."""
    # Only what tells runs apart is written and shuffled: labels, phones and arrival times are left out.
    out = T.new_output_dir(spark, "deadline_slippage")
    acc = accepted_commands(spark, root, dedupe=False).select("deadline_id", "changed_at", "seq", "op", "target_ts")
    cmds = TL.with_successor(T.write_table(acc, f"{out}/accepted"), with_predecessor=True)
    outcomes = TL.save_outcomes(cmds, until, keep=["changed_at", "prev"]).select(
        "deadline_id", "changed_at", "seq", "target_ts", "outcome", "ended_at", F.struct("prev.op", "prev.target_ts").alias("prev")
    )
    return TL.deadline_slippage(T.write_table(outcomes, f"{out}/outcomes"))


def alarm_delivery_delays(spark: SparkSession, root: str, until: str = UNTIL) -> DataFrame:
    """How late completion alarms reached phones, per completion."""
    out = T.new_output_dir(spark, "alarm_delivery_delays")
    done = T.write_table(
        _outcomes(spark, root, until, "alarm_delivery_delays").where(F.col("outcome") == TL.COMPLETED),
        f"{out}/completions",
    )
    reqs = (
        T.read_refreshes(spark, root)
        .where(F.col("action") == R.TARGET_REACHED)
        .select("request_id", "deadline_id", "requested_at")
        .distinct()
    )
    return TL.alarm_delivery_delays(done, reqs)


# ---------------------------------------------------------------- snapshots


def _snapshots(spark: SparkSession, root: str, job: str, requests: DataFrame) -> DataFrame:
    widgets = S.live_instances(T.read_instances(spark, root))
    acc = staged_accepted(spark, root, job)
    return R.refresh_snapshots(requests, widgets, acc)


def refresh_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Answer every update request as the widgets stood at its time; written as a table."""
    snaps = _snapshots(spark, root, "refresh_snapshots", T.read_refreshes(spark, root)).select(
        "request_id", "action", "deadline_id", "requested_at", *B.BOARD_COLUMNS
    )
    return T.write_table(snaps, f"{T.new_output_dir(spark, 'refresh_snapshots')}/snapshots")


def boot_rearm(spark: SparkSession, root: str) -> DataFrame:
    """Completion alarms re-armed by each phone restart."""
    boots = T.read_refreshes(spark, root).where(F.col("action") == R.BOOT)
    return R.boot_rearm(_snapshots(spark, root, "boot_rearm", boots))


def periodic_snapshots(
    spark: SparkSession,
    root: str,
    start: str = GRID_START,
    end: str = GRID_END,
    every_ms: int = GRID_EVERY_MS,
) -> DataFrame:
    """Every live widget on a fixed time grid (the periodic safety-net update)."""
    widgets = S.live_instances(T.read_instances(spark, root))
    acc = accepted_commands(spark, root, dedupe=False, until=end)
    snaps = R.periodic_snapshots(widgets, acc, start, end, every_ms)
    return snaps.select("tick_at", "deadline_id", *B.BOARD_COLUMNS)


def screen_audit(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Live widgets whose screen, as last drawn, no longer shows the status due at ``as_of``."""
    widgets = S.live_instances(T.read_instances(spark, root))
    acc = staged_accepted(spark, root, "screen_audit", until=as_of)
    requests = T.read_refreshes(spark, root).where(F.col("requested_at") <= instant(as_of))
    return R.screen_audit(widgets, TL.with_successor(acc), requests, as_of)


# ---------------------------------------------------------------- store


def decode_store_dump(spark: SparkSession, root: str) -> DataFrame:
    """One deadline record per widget from each phone's latest store backup."""
    return ST.decode_store_dump(T.read_pref_dump(spark, root))


def restore_and_apply(spark: SparkSession, root: str) -> DataFrame:
    """Backups overlaid with the whole command log; written as the merged deadlines table."""
    dump = ST.decode_store_dump(T.read_pref_dump(spark, root))
    merged = ST.restore_and_apply(dump, accepted_commands(spark, root, dedupe=False))
    return T.write_table(merged, f"{T.new_output_dir(spark, 'restore_and_apply')}/deadlines")


def export_store_entries(spark: SparkSession, root: str, as_of: str = UNTIL) -> DataFrame:
    """Current records in the store's entry format, written partitioned by device.

    Entries are hash-partitioned on ``device_id`` and sorted within each
    file, so every phone's entries sit together in exactly one file, ready to
    be restored in one read.  A folder per phone would mean millions of tiny
    files for a large fleet.
    """
    entries = ST.export_store_entries(deadlines_at(spark, root, as_of))
    clustered = entries.repartition("device_id").sortWithinPartitions("device_id", "pref_key")
    out = f"{T.new_output_dir(spark, 'export_store_entries')}/entries"
    return T.write_table(clustered, out)
