"""Readers and writers for the deadline tables.

Every reader takes the folder that holds the tables and applies the declared
schema, so Parquet column pruning and filter pushdown reach the scan.  Writers
put each result in a fresh folder of its own and never replace an existing
path, so a rerun or a second job cannot clobber earlier output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tminus.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "submissions")


def read_instances(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instances")


def read_refreshes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "refreshes")


def read_pref_dump(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pref_dump")


def spread(df: DataFrame, least: int | None = None) -> DataFrame:
    """Spread rows over ``least`` tasks when the scan yields fewer splits than that.

    Parquet splits only at row-group boundaries, so a small table written as
    one row group is read by one task, and a CPU-heavy projection on it runs
    on one core.  A scan with ``least`` splits or more is left as it is (no
    shuffle); 0 leaves every scan alone.  The default is one task per core of the
    session.  Rows are the same either way.  Only the split count is planned, nothing runs.
    """
    if least is None:
        least = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= least:
        return df
    return df.repartition(least)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for durable intermediate data.

    This is ``spark.checkpoint.dir`` from the session.  It must name storage
    that every executor and the driver can reach (HDFS, object store, NFS).
    """
    from tminus.session import ensure_shared_dir

    return ensure_shared_dir(spark)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<shared dir>/tminus/<job>/<random id>``."""
    return os.path.join(shared_dir(spark), "tminus", job, uuid.uuid4().hex)


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later stages start from
    durable files, so a lost executor costs a re-read rather than a recompute
    of the whole plan.  The write fails if ``path`` already exists.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
