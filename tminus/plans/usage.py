"""Batch jobs on how the fleet uses its countdowns, and on the phones' clocks and backups.

Like those in ``jobs``: each takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.functions.instants import instant, to_datetime
from tminus.functions.localtime import known_zone_ids
from tminus.operators import clocks as C
from tminus.operators import state as S
from tminus.operators import store as ST
from tminus.operators import timeline as TL
from tminus.operators import usage as U
from tminus.operators.board import COUNTING
from tminus.operators.ingest import ingest_submissions
from tminus.plans.jobs import LOG_START, UNTIL, accepted_commands, staged_accepted
from tminus.sources import tables as T


def phone_clock_offsets(spark: SparkSession, root: str) -> DataFrame:
    """How far each phone's clock runs ahead of the collector's, and how fast it drifts."""
    return C.clock_offsets(T.read_submissions(spark, root))


def peak_countdowns(spark: SparkSession, root: str, start: str = LOG_START, end: str = UNTIL) -> DataFrame:
    """The most deadlines counting down at once in ``[start, end)``, and when: per phone, and in a row without one for all."""
    acc = staged_accepted(spark, root, "peak_countdowns", until=end)
    intervals = TL.status_timeline(acc, start, end, keep=["device_id"]).where(F.col("status") == COUNTING)
    steps = T.write_table(U.count_steps(intervals), f"{T.new_output_dir(spark, 'peak_countdowns')}/steps")
    return U.peaks(steps)


def countdown_survival(spark: SparkSession, root: str, start: str = LOG_START, until: str = UNTIL) -> DataFrame:
    """Share of countdowns that their users have neither changed nor deleted, by hours since they were saved."""
    acc = staged_accepted(spark, root, "countdown_survival", until=until)
    lives = U.save_lives(TL.with_successor(acc), until)
    lives = T.write_table(lives, f"{T.new_output_dir(spark, 'countdown_survival')}/lives")
    return U.survival_by_hour(lives, int((to_datetime(until) - to_datetime(start)).total_seconds() // 3600))


def edit_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Each phone's commands grouped into editing sessions, with dates refused and widgets given up."""
    # Labels and arrival times play no part, so they are not shuffled to drop copies either.
    subs = T.read_submissions(spark, root).withColumns({"label": F.lit(None).cast("string"), "received_at": F.lit(None).cast("timestamp")})
    commands = ingest_submissions(subs, known_zone_ids(spark)).select("device_id", "changed_at", "seq", "deadline_id", "reject_reason")
    commands = T.write_table(commands, f"{T.new_output_dir(spark, 'edit_sessions')}/commands")
    return U.edit_sessions(commands, gap_seconds)


def backup_patch(spark: SparkSession, root: str, as_of: str = UNTIL) -> DataFrame:
    """The store entries to add, change or remove so that each phone's latest backup shows the state at ``as_of``."""
    last = S.last_commands(accepted_commands(spark, root, dedupe=False, until=as_of), instant(as_of))
    return ST.backup_patch(T.read_pref_dump(spark, root), last)
