"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring it) keeps every job's
column types fixed, lets the Parquet reader prune to the columns a job uses,
and makes streaming sources possible, since they cannot infer a schema.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw command log: one row per form save or widget removal as the collector got it.
SUBMISSIONS = StructType(
    [
        StructField("deadline_id", LongType()),
        StructField("device_id", LongType()),
        StructField("seq", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("hour", IntegerType()),
        StructField("minute", IntegerType()),
        StructField("zone", StringType()),
        StructField("label", StringType()),
    ]
)

# Widgets currently placed on a home screen.
INSTANCES = StructType(
    [
        StructField("deadline_id", LongType()),
        StructField("device_id", LongType()),
        StructField("host", StringType()),
        StructField("placed_at", TimestampType()),
    ]
)

# Update requests delivered to widgets.
REFRESHES = StructType(
    [
        StructField("request_id", LongType()),
        StructField("device_id", LongType()),
        StructField("deadline_id", LongType()),
        StructField("action", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

# Backups of the on-phone key-value store, one row per entry.
PREF_DUMP = StructType(
    [
        StructField("device_id", LongType()),
        StructField("pref_key", StringType()),
        StructField("long_value", LongType()),
        StructField("string_value", StringType()),
        StructField("dumped_at", TimestampType()),
    ]
)

# Validated commands, the output of ingestion.
COMMANDS = StructType(
    [
        StructField("seq", LongType()),
        StructField("deadline_id", LongType()),
        StructField("device_id", LongType()),
        StructField("op", StringType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("target_ts", TimestampType()),
        StructField("label", StringType()),
        StructField("reject_reason", StringType()),
    ]
)

SCHEMAS = {
    "submissions": SUBMISSIONS,
    "instances": INSTANCES,
    "refreshes": REFRESHES,
    "pref_dump": PREF_DUMP,
}
