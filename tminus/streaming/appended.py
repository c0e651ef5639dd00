"""Tables that streams append to with Spark's own Parquet sink.

The sink logs which files each micro-batch added.  A batch that runs again after a failure therefore counts
once, and readers never see half of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_append(
    stream: DataFrame, path: str, checkpoint_dir: str, partition_by: Sequence[str] = (), available_now: bool = True
) -> StreamingQuery:
    """Start appending ``stream`` to the table at ``path``; with ``available_now``, until the files present are read."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern`` on whatever file system it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in matches or []]


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; without rows if nothing has been appended yet."""
    return spark.read.schema(schema).parquet(path) if found(spark, path) else spark.createDataFrame([], schema)
