"""A durable deadlines table kept current from the command stream.

The upsert store is Spark's own state store: a streaming ``groupBy`` on the
key keeps, per key, the last accepted command by ``(changed_at, seq)``,
deletes included.  An older command never replaces a newer one, and a late
save older than a delete cannot revive the key, because the delete stays in
state as the key's maximum.  In update mode each micro-batch emits only the
keys whose last command changed, and these are appended to the table.

Readers take the last command per key once more.  Rows that a repeated micro-batch appends
again change nothing then, so nothing has to guard against them.  Writing costs grow with the
batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tminus.operators import ingest as I
from tminus.operators import state as S
from tminus.streaming.appended import read_appended

STATE_COLUMNS = ["deadline_id", "device_id", "seq", "op", "changed_at", "target_ts", "label"]
STATE_SCHEMA = "deadline_id long, device_id long, seq long, op string, changed_at timestamp, target_ts timestamp, label string"


def live_deadlines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current records: keys whose last command is a save."""
    return S.live_records(S.last_commands(read_appended(spark, table_dir, STATE_SCHEMA)))


def start_maintain(
    submissions: DataFrame, zone_ids: list[str], table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps ``table_dir`` equal to last-command-wins state."""
    commands = I.accepted(I.ingest_submissions(I.acceptable(submissions), zone_ids, dedupe=False))

    def append(batch: DataFrame, _: int) -> None:
        batch.select(*STATE_COLUMNS).write.mode("append").parquet(table_dir)

    writer = S.last_commands(commands.select(*STATE_COLUMNS)).writeStream.outputMode("update").foreachBatch(append)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
