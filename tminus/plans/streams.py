"""Streaming jobs, run over the tables in a folder until everything is read.

Each job streams the log tables of ``root`` (``availableNow``: every file
present at the start, in one or more micro-batches), keeps its checkpoint and
outputs under a fresh folder in the session's shared folder, and returns the
committed output read back as a batch DataFrame.  Started again with the
same ``out_dir``, a job resumes from its checkpoint and adds only new input.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.functions.instants import to_datetime
from tminus.functions.localtime import known_zone_ids
from tminus.operators import ingest as I
from tminus.operators import refresh as R
from tminus.operators import state as S
from tminus.operators import timeline as TL
from tminus.operators.board import BOARD_COLUMNS
from tminus.plans.jobs import GRID_END, GRID_EVERY_MS, GRID_START, UNTIL
from tminus.sources import tables as T
from tminus.streaming import deadlines as D
from tminus.streaming import ingest as SI
from tminus.streaming.release import StoredLog, late_rows, release
from tminus.streaming.sources import stream_table

LATENESS_US = 3_600_000_000  # rows that reach the collector later than this are ignored


def _dirs(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or T.new_output_dir(spark, job)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def _micros(value: str) -> int:
    dt = to_datetime(value)
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


def on_time(df: DataFrame, event_col: str) -> DataFrame:
    """Rows that reached the collector at most an hour after their event (early ones count)."""
    lag = F.unix_micros("received_at") - F.unix_micros(event_col)
    return df.where(F.col(event_col).isNotNull() & (lag <= F.lit(LATENESS_US)))


def stream_ingest_submissions(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate the command log as a stream into ``commands`` and ``quarantine`` tables."""
    output, checkpoint = _dirs(spark, "stream_ingest_submissions", out_dir)
    source = stream_table(spark, root, "submissions", max_files_per_trigger)
    SI.start_ingest(source, known_zone_ids(spark), output, checkpoint).awaitTermination()
    return SI.read_outputs(spark, output).select(*I.COMMAND_COLUMNS)


def maintain_deadlines(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a durable deadlines table current from the command stream; return its live rows."""
    output, checkpoint = _dirs(spark, "maintain_deadlines", out_dir)
    source = stream_table(spark, root, "submissions", max_files_per_trigger)
    D.start_maintain(source, known_zone_ids(spark), output, checkpoint).awaitTermination()
    return D.live_deadlines(spark, output)


def _commands_log(base: str) -> StoredLog:
    return StoredLog(f"{base}/commands", SI.COMMAND_SCHEMA, "changed_at", "seq")


def _stored_commands(spark: SparkSession, root: str, base: str, max_files_per_trigger: int | None) -> StoredLog:
    """Stream the timely accepted commands into a log under ``base``."""
    log = _commands_log(base)
    source = on_time(stream_table(spark, root, "submissions", max_files_per_trigger), "changed_at")
    commands = I.ingest_submissions(I.acceptable(source), known_zone_ids(spark), dedupe=False)
    log.append(I.accepted(commands), f"{base}/checkpoint/commands")
    return log


def _requests_log(base: str) -> StoredLog:
    schema = "request_id long, device_id long, deadline_id long, action string, requested_at timestamp"
    return StoredLog(f"{base}/requests", schema, "requested_at", "request_id")


def late_commands(spark: SparkSession, out_dir: str) -> DataFrame:
    """Commands that came after a result they should have been part of was released under ``out_dir``."""
    return late_rows(spark, f"{out_dir}/released", _commands_log(out_dir))


def late_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests that came after those of their time had been answered under ``out_dir``."""
    return late_rows(spark, f"{out_dir}/released", _requests_log(out_dir))


def stream_completions(
    spark: SparkSession,
    root: str,
    until: str = UNTIL,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    complete_to: str | None = None,
) -> DataFrame:
    """Every deadline that came due before it was replaced or deleted, appended once.

    The input counts as complete up to ``complete_to`` (default: ``until``), and completions
    up to there are released.  A run that does not have all of its input yet passes an earlier instant.
    """
    base = out_dir or T.new_output_dir(spark, "stream_completions")
    log = _stored_commands(spark, root, base, max_files_per_trigger)

    def completed(commands: DataFrame, after: int | None, upto: int) -> DataFrame:
        outcomes = TL.save_outcomes(TL.with_successor(commands), F.timestamp_micros(F.lit(upto)))
        fired = TL.completion_events(outcomes)
        return fired if after is None else fired.where(F.unix_micros("fire_at") > after)

    mark = min(_micros(complete_to or until), _micros(until))
    return release(spark, f"{base}/released", log, mark, completed)


def stream_refresh_snapshots(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    complete_to: str | None = None,
) -> DataFrame:
    """Answer update requests from the request stream against the command stream.

    Both logs count as complete up to ``complete_to``, by default the newest request, and
    requests up to there are answered, each once.
    """
    base = out_dir or T.new_output_dir(spark, "stream_refresh_snapshots")
    log = _stored_commands(spark, root, base, max_files_per_trigger)
    requests = _requests_log(base)
    source = on_time(stream_table(spark, root, "refreshes", max_files_per_trigger), "requested_at")
    requests.append(source.select("request_id", "device_id", "deadline_id", "action", "requested_at"), f"{base}/checkpoint/requests")
    widgets = S.live_instances(T.read_instances(spark, root))

    def answered(commands: DataFrame, after: int | None, upto: int) -> DataFrame:
        snaps = R.refresh_snapshots(requests.between(spark, after, upto), widgets, commands)
        return snaps.select("request_id", "action", "deadline_id", "requested_at", *BOARD_COLUMNS)

    if complete_to is None:
        known = R.distinct_requests(requests.rows(spark))
        mark = known.agg(F.coalesce(F.unix_micros(F.max("requested_at")), F.lit(0))).first()[0]
    else:
        mark = _micros(complete_to)
    return release(spark, f"{base}/released", log, mark, answered)


def stream_periodic_snapshots(
    spark: SparkSession,
    root: str,
    start: str = GRID_START,
    end: str = GRID_END,
    every_ms: int = GRID_EVERY_MS,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    complete_to: str | None = None,
) -> DataFrame:
    """Every live widget on a fixed time grid, each tick appended once when the input is complete up to it.

    The input counts as complete up to ``complete_to`` (default: ``end``).
    """
    base = out_dir or T.new_output_dir(spark, "stream_periodic_snapshots")
    log = _stored_commands(spark, root, base, max_files_per_trigger)
    widgets = S.live_instances(T.read_instances(spark, root))
    origin, every = to_datetime(start), timedelta(milliseconds=every_ms)

    def ticks(commands: DataFrame, after: int | None, upto: int) -> DataFrame:
        done = 0 if after is None else max(0, (after - _micros(start)) // (every_ms * 1000) + 1)
        stop = min(_micros(end), upto + 1)
        last = origin + timedelta(microseconds=stop - _micros(start))
        snaps = R.periodic_snapshots(widgets, commands, origin + done * every, last, every_ms)
        return snaps.select("tick_at", "deadline_id", *BOARD_COLUMNS)

    return release(spark, f"{base}/released", log, _micros(complete_to or end), ticks)
