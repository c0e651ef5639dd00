"""Streaming readers for the log tables, with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tminus.sources.schemas import SCHEMAS


def _paths(folder: str, name: str) -> str:
    """Glob for the files or folders of table ``name``: ``<name>.parquet`` and every ``<name>-*.parquet``."""
    return os.path.join(folder, f"{name}{{.parquet,-*.parquet}}")


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    Picked are ``<name>.parquet`` and ``<name>-*.parquet``, each a file or a folder
    of files, so one folder can hold several tables.  A streaming source cannot infer a
    schema; the declared one is used.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_paths(folder, name))
