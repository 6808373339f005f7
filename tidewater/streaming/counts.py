"""Running event counts per type over staged archive files, deduplicated by event key.

The keyed state is a small stored table of (id, type, created_at) that each
micro-batch upserts into, so an event delivered again, or corrected in a later
file, moves between types instead of being counted twice.  Counts are a
grouped count over that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schema import COMMIT_COL, KEY
from tidewater.sources import archive
from tidewater.sources.table import EventTable
from tidewater.streaming.ingest import ingest_files

STATE_FIELDS = ["id", "type", "created_at"]


def type_count_state(spark: SparkSession, name: str, root: str) -> EventTable:
    """An empty keyed state table for :func:`live_type_counts`."""
    empty = spark.createDataFrame([], f"id string, type string, created_at string, {COMMIT_COL} string")
    return EventTable.create(spark, name, root, empty)


def type_counts(state: EventTable) -> DataFrame:
    """Distinct keys per type in the state (the newest version of each key decides its type)."""
    return state.read().filter(F.col(KEY).isNotNull()).groupBy("type").agg(F.count(F.lit(1)).alias("events"))


def live_type_counts(
    spark: SparkSession,
    state: EventTable,
    staging_dir: str,
    checkpoint: str,
    listing: DataFrame | None = None,
    min_bytes: int = archive.MIN_BYTES,
) -> DataFrame:
    """Drain new staged files into the keyed state and return the current counts per type."""
    ingest_files(spark, state, staging_dir, checkpoint, listing=listing, min_bytes=min_bytes,
                 fields=STATE_FIELDS, drop_null_keys=True)
    return type_counts(state)
