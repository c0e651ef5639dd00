"""Ingest the raw command log: resolve wall times, clean labels, validate.

A submission is one form save or widget removal.  Ingestion keeps the row's
identity columns, turns the typed local wall time into ``target_ts``, cleans
the label, and assigns ``reject_reason`` (NULL when the command is accepted).
Reasons, first that applies:

* ``invalid_id``       - the form lost its key (NULL, or a reserved id such as 0);
* ``invalid_command``  - ``op`` is not exactly ``save``/``delete``, or ``changed_at`` is NULL;
* ``invalid_datetime`` - a save whose wall time does not resolve to an instant;
* ``not_future``       - a save whose target is not after the moment it was made.

A rejected command changes nothing downstream.  All of it is row-wise
built-in expressions, so it stays inside whole-stage code generation and
needs no shuffle except the optional de-duplication of repeated deliveries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tminus.functions.instants import epoch_ms
from tminus.functions.labels import cap_utf16, clean_label, strip_space
from tminus.functions.localtime import resolve_wall_time

SAVE = "save"
DELETE = "delete"

# Outcome names of validation, in priority order.
INVALID_ID = "invalid_id"
INVALID_COMMAND = "invalid_command"
INVALID_DATETIME = "invalid_datetime"
NOT_FUTURE = "not_future"
REJECT_REASONS = (INVALID_ID, INVALID_COMMAND, INVALID_DATETIME, NOT_FUTURE)

COMMAND_COLUMNS = [
    "seq",
    "deadline_id",
    "device_id",
    "op",
    "changed_at",
    "received_at",
    "target_ts",
    "label",
    "reject_reason",
]


def resolve_submissions(submissions: DataFrame, zone_ids: list[str]) -> DataFrame:
    """Add ``target_ts`` (saves only) and the cleaned ``label`` (empty for deletes); drop the form fields.

    Also adds ``wall_time``, ``wall_kind`` and ``earlier_ts`` describing how the
    wall time resolved, for audits of daylight-saving changes.
    """
    is_save = F.col("op") == SAVE
    resolved = resolve_wall_time(submissions, zone_ids, when=is_save)
    keep = [c for c in submissions.columns if c not in ("year", "month", "day", "hour", "minute", "label")]
    return resolved.select(
        *keep,
        "target_ts",
        F.when(F.col("op") == DELETE, F.lit("")).otherwise(clean_label(F.col("label"))).alias("label"),
        "wall_time",
        "wall_kind",
        "earlier_ts",
    )


def reject_reason(invalid_ids: Iterable[int] = (0,)) -> Column:
    """The first validation rule a resolved command breaks, or NULL."""
    bad_ids = list(invalid_ids)
    bad_id = F.col("deadline_id").isNull()
    if bad_ids:
        bad_id = bad_id | F.col("deadline_id").isin(bad_ids)
    op = F.col("op")
    bad_command = op.isNull() | ~op.isin(SAVE, DELETE) | F.col("changed_at").isNull()
    is_save = op == SAVE
    return (
        F.when(bad_id, F.lit(INVALID_ID))
        .when(bad_command, F.lit(INVALID_COMMAND))
        .when(is_save & F.col("target_ts").isNull(), F.lit(INVALID_DATETIME))
        .when(
            is_save & (epoch_ms(F.col("target_ts")) <= epoch_ms(F.col("changed_at"))),
            F.lit(NOT_FUTURE),
        )
    )


def validate_commands(resolved: DataFrame, invalid_ids: Iterable[int] = (0,)) -> DataFrame:
    """Add ``reject_reason`` to resolved commands.

    The result is fenced: Catalyst would otherwise push every later filter
    on ``reject_reason`` (accepted, quarantined) below this projection by
    inlining the whole wall-time resolution into the filter, where it is
    evaluated without common-subexpression elimination, several times over.
    A projection holding a nondeterministic column is never crossed by
    filter pushdown, so the resolution runs once per row and the filters
    read the computed column.  The fence column itself is dropped.
    """
    validated = resolved.withColumn("reject_reason", reject_reason(invalid_ids))
    fenced = validated.withColumn("_fence", F.rand(0))
    return fenced.where(F.col("_fence") >= 0).drop("_fence")


def ingest_submissions(
    submissions: DataFrame,
    zone_ids: list[str],
    dedupe: bool = True,
    invalid_ids: Iterable[int] = (0,),
    keep_audit: bool = False,
) -> DataFrame:
    """Resolve and validate the command log: one row per command with its reason.

    ``dedupe`` drops repeated deliveries (equal ``seq``); consumers that only
    keep the last command per key may skip it, since a copy cannot change a
    maximum.  With ``keep_audit`` the wall-time columns stay on the output.
    """
    if dedupe:
        # Rows with equal seq are exact copies, so a plain distinct drops
        # them: a hash aggregate on the whole row that combines map-side
        # before the shuffle (dropDuplicates on seq would need first() over
        # string columns, which falls back to a sort-based aggregate).
        submissions = submissions.distinct()
    out = validate_commands(resolve_submissions(submissions, zone_ids), invalid_ids)
    cols = list(COMMAND_COLUMNS)
    if keep_audit:
        cols += ["zone", "wall_time", "wall_kind", "earlier_ts"]
    return out.select(*cols)


def accepted(commands: DataFrame) -> DataFrame:
    """Commands that passed validation."""
    return commands.where(F.col("reject_reason").isNull())


def acceptable(submissions: DataFrame, until: Column | None = None) -> DataFrame:
    """Raw commands that validation may accept, up to ``until``.

    For jobs that use accepted commands only: these conditions reach the scan, while a
    filter on validated commands comes after the whole log has been resolved.
    """
    kept = submissions.where(F.col("op").isin(SAVE, DELETE) & (F.col("deadline_id") != 0) & F.col("changed_at").isNotNull())
    return kept if until is None else kept.where(F.col("changed_at") <= until)


def quarantined(commands: DataFrame) -> DataFrame:
    """Commands that failed validation, with their reason."""
    return commands.where(F.col("reject_reason").isNotNull())


def outcome_counts(commands: DataFrame) -> DataFrame:
    """Count distinct commands (``seq``) per outcome: accepted saves, accepted deletes, each reason.

    Always six rows; outcomes with no command count 0.  ``commands`` may hold
    copies of a command: only the narrow ``(outcome, seq)`` pairs are made
    distinct (partial distinct per partition, then one shuffle of the pairs),
    and a single global ``count_if`` pass counts them.
    """
    reason = F.col("reject_reason")
    outcome = (
        F.when(reason.isNotNull(), reason)
        .when(F.col("op") == SAVE, F.lit("accepted_save"))
        .when(F.col("op") == DELETE, F.lit("accepted_delete"))
    )
    pairs = commands.select(outcome.alias("outcome"), "seq").distinct()
    names = ["accepted_save", "accepted_delete", *REJECT_REASONS]
    outcomes = [(name, F.col("outcome") == name) for name in names]
    counts = pairs.agg(
        *[F.count_if(cond).alias(f"n{i}") for i, (_, cond) in enumerate(outcomes)]
    )
    stacked = F.expr(
        "stack({n}, {pairs}) as (outcome, commands)".format(
            n=len(outcomes),
            pairs=", ".join(f"'{name}', n{i}" for i, (name, _) in enumerate(outcomes)),
        )
    )
    return counts.select(stacked)


def rejects_by_device(commands: DataFrame) -> DataFrame:
    """Rejected commands per phone, UTC day of arrival and reason.

    ``commands`` holds one row per distinct command.  One ``groupBy`` with
    partial counts before the shuffle; a phone with a broken clock or form
    shows up as a run of days with many rejects.
    """
    rejected = commands.where(F.col("reject_reason").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return rejected.groupBy("device_id", day.alias("day"), "reject_reason").agg(
        F.count(F.lit(1)).alias("commands")
    )


def label_changes(submissions: DataFrame) -> DataFrame:
    """Saves whose stored label differs from the typed one, and how.

    ``cut`` marks labels shortened to the 24-unit cap, ``stripped`` labels
    that lost white space at either end afterwards; ``lost`` is the text
    cut off by the cap.  ``submissions`` holds one row per distinct command.
    """
    saves = submissions.where(F.col("op") == SAVE)
    typed = F.coalesce(F.col("label"), F.lit(""))
    capped = cap_utf16(typed)
    stored = strip_space(capped)
    out = saves.select(
        "seq",
        "deadline_id",
        typed.alias("typed_label"),
        stored.alias("stored_label"),
        (capped != typed).alias("cut"),
        (stored != capped).alias("stripped"),
        F.substring(typed, F.length(capped) + 1, 1 << 30).alias("lost"),
    )
    return out.where(F.col("cut") | F.col("stripped"))
