"""Results released once, when their input is complete.

"This deadline completed" is final only when every command that could still change it has
arrived.  Rows come in any order, so arrival cannot tell; the caller says up to which instant
the input is complete, and that mark alone moves the results forward:

* streams only append what arrives to a log;
* ``release`` answers the stretch between the last mark and the new one with the batch
  operators, over the commands of that stretch and one carried command per key, the last
  before it.

Each release is one folder, named for its mark and time.  It counts once its last table is written in full, so a run that
stops half-way repeats its release, and a finished one is never repeated.

A row that arrives behind the mark cannot change what was released; ``late_rows`` lists such rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tminus.operators.state import last_commands
from tminus.streaming.appended import found, read_appended, start_append


@dataclass(frozen=True)
class StoredLog:
    """A log of rows at ``path`` with the columns of ``schema``: event time ``at``; rows equal in ``row_id`` are copies."""

    path: str
    schema: str
    at: str
    row_id: str

    def append(self, stream: DataFrame, checkpoint: str) -> None:
        """Store the rows of ``stream``, with the time of their micro-batch, until the files present are read."""
        start_append(stream.withColumn("stored_at", F.current_timestamp()), self.path, checkpoint).awaitTermination()

    def rows(self, spark: SparkSession) -> DataFrame:
        return read_appended(spark, self.path, f"{self.schema}, stored_at timestamp")

    def between(self, spark: SparkSession, after: int | None, upto: int) -> DataFrame:
        """Rows with an event time in ``(after, upto]`` (epoch microseconds)."""
        rows = self.rows(spark).drop("stored_at").where(F.col(self.at) <= _instant(upto))
        return rows if after is None else rows.where(F.col(self.at) > _instant(after))


def _instant(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def releases(spark: SparkSession, out: str) -> list[tuple[int, int, str]]:
    """Mark, time and folder of every finished release, the newest last."""
    folders = [path.removesuffix("/carried/_SUCCESS") for path in found(spark, f"{out}/*/carried/_SUCCESS")]
    return sorted((*map(int, folder.rsplit("/", 1)[1].split(".")[:2]), folder) for folder in folders)


def release(
    spark: SparkSession, out: str, commands: StoredLog, upto: int, answer: Callable[[DataFrame, int | None, int], DataFrame]
) -> DataFrame:
    """Move the mark to ``upto`` (never back) and return all results released so far.

    ``answer(commands, after, upto)`` gives the results that fall into ``(after, upto]``; its
    commands are those of that stretch and each key's last one before it.
    """
    done = releases(spark, out)
    after, _, last = done[-1] if done else (None, None, None)
    if after is None or upto > after:
        known = commands.between(spark, after, upto)
        if last:
            known = known.unionByName(spark.read.schema(known.schema).parquet(f"{last}/carried"))
        folder = f"{out}/{upto}.{time.time_ns() // 1000}.{uuid.uuid4().hex}"
        answer(known, after, upto).write.parquet(f"{folder}/results")
        last_commands(known).select(*known.columns).write.parquet(f"{folder}/carried")
        done = releases(spark, out)
    return spark.read.parquet(*[f"{folder}/results" for _, _, folder in done])


def late_rows(spark: SparkSession, out: str, log: StoredLog) -> DataFrame:
    """Rows of ``log`` stored after a release that should have had them, without repeated deliveries."""
    rows, done = log.rows(spark), releases(spark, out)
    marks = F.array(*[F.struct(F.lit(mark).alias("mark"), F.lit(at).alias("at")) for mark, at, _ in done])
    stored, event = F.unix_micros("stored_at"), F.unix_micros(log.at)
    late = F.exists(marks, lambda r: (r["at"] < stored) & (r["mark"] >= event)) if done else F.lit(False)
    known = rows.where(~late).select(log.row_id)
    return rows.where(late).drop("stored_at").distinct().join(known, log.row_id, "left_anti")
