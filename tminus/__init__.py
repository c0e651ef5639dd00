"""tminus: deadline analytics on Spark.

A deadline is one target instant and label per key, set and removed by a log of
commands.  The package turns such logs into current state, countdown boards,
completion signals and timelines, in batch or with Structured Streaming.

Subpackages:

* ``sources``   - declared schemas, readers and writers for the tables.
* ``functions`` - column expressions: wall-time resolution, labels, durations.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - complete jobs that read tables and produce one result each.
* ``streaming`` - Structured Streaming versions of the stateful jobs.
"""

__version__ = "0.1.0"
