"""tidewater: user-activity analytics on Spark DataFrames and Structured Streaming.

Subpackages:

* ``sources``   - readers for the activity tables, JSON documents, topics and JDBC.
* ``functions`` - column expressions (dates, epoch times, percent labels, JSON codecs).
* ``operators`` - DataFrame -> DataFrame building blocks (rollups, cohorts, audit, archival,
  catalog edits, outbox checks, message validation).
* ``plans``     - end-to-end jobs that read tables, run operators and write snapshots.
* ``streaming`` - incremental versions of the jobs on Structured Streaming with checkpoints.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
