"""Current state from a command log: last command wins, per key.

A save replaces a key's whole record (target and label together); a delete
removes it; a later save brings it back.  Commands are ordered by
``(changed_at, seq)``.  The reduction is a single ``groupBy(key)`` whose
aggregate picks the maximum ``(changed_at, seq)`` struct.  Spark computes it
as partial aggregates on the map side before the shuffle, so a hot key that
holds a large share of the log arrives at its reducer as one partial row per
input partition rather than as all its commands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tminus.operators.ingest import SAVE

RECORD_COLUMNS = ["deadline_id", "device_id", "seq", "changed_at", "target_ts", "label"]


def order_key() -> Column:
    """Total order of a key's commands."""
    return F.struct(F.col("changed_at"), F.col("seq"))


def last_commands(
    commands: DataFrame, as_of: Column | None = None, key: str = "deadline_id"
) -> DataFrame:
    """The last command per key (a save or a delete), optionally among those at or before ``as_of``.

    Copies of a command are harmless here: they tie and yield the same row.
    """
    if as_of is not None:
        commands = commands.where(F.col("changed_at") <= as_of)
    payload_cols = [c for c in commands.columns if c != key]
    last = F.max_by(F.struct(*payload_cols), order_key())
    return commands.groupBy(key).agg(last.alias("_last")).select(key, "_last.*")


def live_records(last: DataFrame) -> DataFrame:
    """Keep keys whose last command is a save; those are the records in force."""
    return last.where(F.col("op") == SAVE).select(*RECORD_COLUMNS)


def current_deadlines(accepted: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The record in force per key: the last accepted command, if it is a save.

    ``accepted`` holds validated commands (rejected ones already removed).
    """
    return live_records(last_commands(accepted.select(*RECORD_COLUMNS, "op"), as_of))


def live_instances(instances: DataFrame) -> DataFrame:
    """One row per placed widget (repeated listings are exact copies and collapse).

    Collapsing on the key alone leaves the widgets hash-partitioned by
    ``deadline_id``, the partitioning the following joins on the key need.
    """
    return instances.select("deadline_id", "device_id").dropDuplicates(["deadline_id"])


def attach_deadlines(widgets: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Look up each widget's record; widgets without one get NULL target and label.

    A plain equi-join on the key.  Spark chooses sort-merge or, through
    adaptive execution's runtime size check, a broadcast of a small side.
    """
    recs = deadlines.select("deadline_id", "seq", "changed_at", "target_ts", "label")
    return widgets.join(recs, "deadline_id", "left")


def orphan_records(deadlines: DataFrame, instances: DataFrame) -> DataFrame:
    """Records whose widget is not placed anywhere (left anti-join on the key)."""
    placed = instances.select("deadline_id")
    return deadlines.join(placed, "deadline_id", "left_anti")
