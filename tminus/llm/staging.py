"""Written steps between jobs, so that a lost executor costs a re-read and not a recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tminus.sources.tables import new_output_dir, write_table


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the session's shared folder and read it back."""
    return write_table(df, new_output_dir(df.sparkSession, job))


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")
