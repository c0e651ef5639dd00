"""The phone store's entry format: decode backups, export records, merge.

On a phone, widget ``n`` keeps two entries: ``target_millis_<n>`` (epoch
milliseconds, ``-1``/``0`` when unset) and ``label_<n>``.  A widget's table key
is ``device_id * 1000 + n``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tminus.operators.ingest import SAVE

TARGET_PREFIX = "target_millis_"
LABEL_PREFIX = "label_"
WIDGETS_PER_DEVICE = 1000  # deadline_id = device_id * 1000 + widget number (1-999)

# A store key of one widget: prefix, then the widget number 1-999 written
# without sign or leading zero.
ENTRY_KEY = r"^(target_millis|label)_([1-9][0-9]{0,2})\z"


def latest_dumps(pref_dump: DataFrame) -> DataFrame:
    """Entries of each phone's latest dump only."""
    latest = pref_dump.groupBy("device_id").agg(F.max("dumped_at").alias("dumped_at"))
    return pref_dump.join(latest, ["device_id", "dumped_at"], "left_semi")


def decode_store_dump(pref_dump: DataFrame) -> DataFrame:
    """One record per widget found in each phone's latest dump; stray keys ignored."""
    entries = latest_dumps(pref_dump).select(
        "device_id",
        "dumped_at",
        F.regexp_extract("pref_key", ENTRY_KEY, 1).alias("kind"),
        F.regexp_extract("pref_key", ENTRY_KEY, 2).alias("n"),
        "long_value",
        "string_value",
    ).where(F.col("kind") != "")
    is_target = F.col("kind") == "target_millis"
    per_widget = entries.groupBy("device_id", "n").agg(
        F.max("dumped_at").alias("dumped_at"),
        F.max(F.when(is_target, F.col("long_value"))).alias("millis"),
        F.max(F.when(~is_target, F.col("string_value"))).alias("label"),
    )
    return per_widget.select(
        (F.col("device_id") * WIDGETS_PER_DEVICE + F.col("n").cast("long")).alias("deadline_id"),
        "device_id",
        "dumped_at",
        F.when(F.col("millis") > 0, F.timestamp_millis(F.col("millis"))).alias("target_ts"),
        F.coalesce(F.col("label"), F.lit("")).alias("label"),
    )


def export_store_entries(deadlines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Two store entries per record: its target in epoch ms and its label.  ``keep`` names columns to carry along."""
    n = (F.col("deadline_id") - F.col("device_id") * WIDGETS_PER_DEVICE).cast("string")
    entries = F.array(
        F.struct(
            F.concat(F.lit(TARGET_PREFIX), n).alias("pref_key"),
            F.unix_millis("target_ts").alias("long_value"),
            F.lit(None).cast("string").alias("string_value"),
        ),
        F.struct(
            F.concat(F.lit(LABEL_PREFIX), n).alias("pref_key"),
            F.lit(None).cast("long").alias("long_value"),
            F.coalesce(F.col("label"), F.lit("")).alias("string_value"),
        ),
    )
    return deadlines.select("device_id", *keep, F.explode(entries).alias("e")).select(
        "device_id", "e.pref_key", "e.long_value", "e.string_value", *keep
    )


def backup_patch(pref_dump: DataFrame, last: DataFrame) -> DataFrame:
    """Store entries by which each phone's latest dump differs from what the log says.

    ``last`` is each key's last command.  A widget with one should have the entries of its record, or
    none after a delete; any other keeps what the dump has.  Old and new entries meet in one aggregation by
    ``(device_id, pref_key)``.  Phones without a dump have nothing to patch.
    """
    entry = F.struct("long_value", "string_value")
    none = F.lit(None).cast("struct<long_value: bigint, string_value: string>")
    old = latest_dumps(pref_dump).where(F.col("pref_key").rlike(ENTRY_KEY)).select(
        "device_id", "pref_key", entry.alias("old"), none.alias("new"), F.lit(False).alias("told")
    )
    n = F.pmod("deadline_id", F.lit(WIDGETS_PER_DEVICE))
    device = F.floor((F.col("deadline_id") - n) / WIDGETS_PER_DEVICE)
    mine = last.where(n > 0).withColumn("device_id", device)
    phones = pref_dump.select("device_id").distinct()
    told = export_store_entries(mine.select("deadline_id", "device_id", "target_ts", "label", "op"), keep=["op"])
    told = told.join(phones, "device_id", "left_semi").select(
        "device_id", "pref_key", none.alias("old"), F.when(F.col("op") == SAVE, entry).alias("new"), F.lit(True).alias("told")
    )
    both = old.unionByName(told).groupBy("device_id", "pref_key").agg(
        F.max("old").alias("old"), F.max("new").alias("new"), F.max("told").alias("told")
    )
    action = F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "remove").otherwise("change")
    return both.where(F.col("told") & ~F.col("old").eqNullSafe(F.col("new"))).select(
        "device_id", "pref_key", action.alias("action"),
        F.col("old.long_value").alias("old_long"), F.col("old.string_value").alias("old_string"),
        F.col("new.long_value").alias("new_long"), F.col("new.string_value").alias("new_string"),
    )


def restore_and_apply(dump_records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Dump records overlaid with the whole command log, last command wins.

    The dump is older than every command, so any accepted command of a key
    decides its record (a delete removes it); keys without commands keep the
    dump record.  One ``groupBy(key)`` over the union picks, per key, the
    greatest ``(source rank, changed_at, seq)``, with partial aggregation
    before the shuffle.
    """
    dump = dump_records.where(F.col("target_ts").isNotNull()).select(
        "deadline_id",
        "device_id",
        F.lit(0).alias("_rank"),
        F.lit(SAVE).alias("op"),
        F.lit("dump").alias("source"),
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        "target_ts",
        "label",
    )
    log = accepted.select(
        "deadline_id",
        "device_id",
        F.lit(1).alias("_rank"),
        "op",
        F.lit("log").alias("source"),
        "seq",
        "changed_at",
        "target_ts",
        "label",
    )
    both = dump.unionByName(log)
    pick = F.max_by(
        F.struct("device_id", "op", "source", "seq", "changed_at", "target_ts", "label"),
        F.struct("_rank", "changed_at", "seq"),
    )
    last = both.groupBy("deadline_id").agg(pick.alias("r")).select("deadline_id", "r.*")
    return last.where(F.col("op") == SAVE).select(
        "deadline_id", "device_id", "source", "seq", "changed_at", "target_ts", "label"
    )
