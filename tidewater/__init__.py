"""Spark-native lakehouse for code-hosting activity events.

The package turns hourly JSON-lines archives of activity events into a keyed,
partitioned Parquet table, keeps it current with upserts, deletes and erasure,
keeps a change history for time travel, checks every commit with a quality
gate and answers the activity dashboard's questions.

Layout:

* ``tidewater.functions`` - column expressions (time parsing, actor labels, key rules).
* ``tidewater.operators`` - DataFrame -> DataFrame operators (flat view, charts,
  merges, history, quality checks, schema evolution, approximate top-k).
* ``tidewater.sources``   - readers and writers (raw archive lines, staged files,
  the stored event table and its catalog entry).
* ``tidewater.plans``     - runnable jobs over a folder of Parquet tables.
* ``tidewater.streaming`` - Structured Streaming ingest and running counts.
"""

__all__ = ["schema", "session"]
