"""Streaming ingestion: validate the command log as it arrives.

Each row is validated on its own values, so arrival order cannot change the
result.  Repeated deliveries of a ``seq`` are dropped by a streaming
``dropDuplicates`` whose state lives in the query's checkpoint, so a copy
arriving in a later batch, or after a restart, adds nothing.  There is no
lateness bound, so that state keeps every ``seq`` seen; it is spread over
the state store's partitions by hash of ``seq``.  Accepted rows go to
``table=commands`` and rejected ones to ``table=quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tminus.operators import ingest as I
from tminus.streaming.appended import read_appended, start_append

COMMAND_SCHEMA = (
    "seq long, deadline_id long, device_id long, op string, changed_at timestamp, "
    "received_at timestamp, target_ts timestamp, label string, reject_reason string"
)


def start_ingest(
    submissions: DataFrame, zone_ids: list[str], out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; commands and quarantine land in ``out_dir``, in a folder each."""
    validated = I.ingest_submissions(submissions.dropDuplicates(["seq"]), zone_ids, dedupe=False)
    table = F.when(F.col("reject_reason").isNull(), "commands").otherwise("quarantine")
    return start_append(validated.withColumn("table", table), out_dir, checkpoint_dir, ["table"], available_now)


def read_outputs(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows stored so far, with the ``table`` that each is in."""
    return read_appended(spark, out_dir, f"{COMMAND_SCHEMA}, table string")
