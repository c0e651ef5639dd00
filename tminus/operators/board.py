"""What a widget shows at an instant, and the form prefill.

Given a key's record in force (target and label, or none) and an instant
``as_of``, the widget is in one of three states, tested in this order:

* ``UNSET``    - no record: it shows "TAP TO SET";
* ``REACHED``  - the target is at or before ``as_of``: "EVENT REACHED";
* ``COUNTING`` - otherwise, with the time left as ``H:MM:SS``.

Instants compare and subtract in whole milliseconds.  ``as_of`` may be a
literal or a column (for per-request snapshots); either way the board is a
pure projection, so it fuses into the preceding stage's generated code.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tminus.functions.durations import compact_text, hms_text
from tminus.functions.instants import epoch_ms, fire_at, instant
from tminus.functions.labels import (
    SHOWN_WHEN_REACHED,
    SHOWN_WHEN_UNSET,
    shown_label,
)
from tminus.functions.localtime import local_fields, utc_fields

UNSET = "UNSET"
COUNTING = "COUNTING"
REACHED = "REACHED"
STATUSES = (UNSET, COUNTING, REACHED)

BOARD_COLUMNS = ["status", "display_label", "target_ts", "remaining_ms", "display_text"]


def board_columns(
    target_ts: Column, label: Column, as_of: Column, compact: bool = False
) -> list[Column]:
    """The five board columns for a record (``target_ts``, ``label``) at ``as_of``."""
    target_ms = epoch_ms(target_ts)
    now_ms = epoch_ms(as_of)
    unset = target_ts.isNull()
    reached = target_ms <= now_ms
    left = target_ms - now_ms
    text = compact_text(left) if compact else hms_text(left)
    status = F.when(unset, F.lit(UNSET)).when(reached, F.lit(REACHED)).otherwise(F.lit(COUNTING))
    return [
        status.alias("status"),
        F.when(unset, F.lit(SHOWN_WHEN_UNSET)).otherwise(shown_label(label)).alias("display_label"),
        F.when(~unset, target_ts).alias("target_ts"),
        F.when(unset, F.lit(None).cast("long"))
        .when(reached, F.lit(0).cast("long"))
        .otherwise(left)
        .alias("remaining_ms"),
        F.when(unset, F.lit(None).cast("string"))
        .when(reached, F.lit(SHOWN_WHEN_REACHED))
        .otherwise(text)
        .alias("display_text"),
    ]


def countdown_board(
    attached: DataFrame, as_of: datetime | str | Column, compact: bool = False
) -> DataFrame:
    """Board rows for widgets with their attached record (``target_ts``, ``label``).

    Output: ``deadline_id, device_id, as_of`` and the board columns.
    """
    when = as_of if isinstance(as_of, Column) else instant(as_of)
    return attached.select(
        "deadline_id",
        "device_id",
        when.alias("as_of"),
        *board_columns(F.col("target_ts"), F.col("label"), when, compact),
    )


def status_counts(board: DataFrame) -> DataFrame:
    """Widgets per status; always one row for each of the three statuses.

    One global pass with ``count_if`` (partial counts per partition), then a
    three-row ``stack``: no shuffle of the board itself.
    """
    counts = board.agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    pairs = ", ".join(f"'{s}', `{s}`" for s in STATUSES)
    return counts.select(F.expr(f"stack({len(STATUSES)}, {pairs}) as (status, widgets)"))


def save_confirmations(accepted_saves: DataFrame) -> DataFrame:
    """The view shown right after each accepted save, and the alarm it arms.

    Each save is evaluated at its own ``changed_at`` and nothing else about
    the key matters, so this is a projection of the accepted saves.
    """
    board = board_columns(F.col("target_ts"), F.col("label"), F.col("changed_at"))
    return accepted_saves.select(
        "seq",
        "deadline_id",
        "changed_at",
        fire_at(F.col("target_ts")).alias("fire_at"),
        *board,
    )


def pending_alarms(deadlines: DataFrame, as_of: datetime | str | Column) -> DataFrame:
    """The one alarm pending per key at ``as_of``: records whose fire time is later.

    A record reached less than the grace ago still has its alarm pending.
    """
    when = as_of if isinstance(as_of, Column) else instant(as_of)
    fires = fire_at(F.col("target_ts"))
    return deadlines.select("deadline_id", "seq", "target_ts", fires.alias("fire_at")).where(
        F.col("fire_at") > when
    )


def propose_targets(
    attached: DataFrame, as_of: datetime | str, zone: str, days: int = 7
) -> DataFrame:
    """Prefill of the edit form for each widget, in local fields of ``zone``.

    A widget with a target gets that target's local date and time and its
    label, even when the target has passed.  One without gets the local date
    of ``as_of`` plus ``days`` calendar days at ``as_of``'s local hour and
    minute, and an empty label; across a daylight-saving change that is not
    a multiple of 24 hours ahead.
    """
    when = instant(as_of)
    stored = local_fields(F.col("target_ts"), zone)
    now_local = F.from_utc_timestamp(when, F.lit(zone))
    # Calendar-day arithmetic on the local wall time (read as UTC): whole days
    # keep the hour and minute.
    ahead = utc_fields(F.timestamp_micros(F.unix_micros(now_local) + F.lit(days * 86_400_000_000)))
    has_target = F.col("target_ts").isNotNull() & (epoch_ms(F.col("target_ts")) > 0)
    fields = [
        F.when(has_target, stored[f]).otherwise(ahead[f]).cast("int").alias(f)
        for f in ("year", "month", "day", "hour", "minute")
    ]
    return attached.select(
        "deadline_id",
        *fields,
        F.when(has_target, F.coalesce(F.col("label"), F.lit(""))).otherwise(F.lit("")).alias("label"),
        (~has_target).alias("is_default"),
    )
