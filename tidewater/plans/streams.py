"""Streaming jobs over the archive: its lines are staged as hourly gzip files, which then arrive as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.common import stored_table
from tidewater.session import fresh_dir
from tidewater.sources.archive import MIN_BYTES, stage_lines
from tidewater.sources.dataset import read_table
from tidewater.sources.table import EventTable
from tidewater.streaming.arrivals import WAIT, watch_arrivals
from tidewater.streaming.counts import live_type_counts, type_count_state
from tidewater.streaming.ingest import ingest_files


def _rows(table: EventTable) -> DataFrame:
    return table.read().select("id", "type", "created_at", F.col("actor.login").alias("actor_login"))


def streamed_table(spark: SparkSession, root: str, max_bytes: int | None = None, gate: bool = False) -> EventTable:
    """The stored table after all staged files have arrived."""
    staging = stage_lines(read_table(spark, root, "archive_lines"), fresh_dir(spark, "staged-archive"))
    table = stored_table(spark, root, "stream")
    ingest_files(spark, table, staging, f"{table.root}/_checkpoint", read_table(spark, root, "archive_files"), max_bytes=max_bytes, gate=gate)
    return table


def incremental_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Upsert staged hourly files into the stored table as they appear."""
    return _rows(streamed_table(spark, root))


def bounded_backlog_ingest(spark: SparkSession, root: str, max_bytes: int = 1 << 30) -> DataFrame:
    """Drain a backlog in commits of at most ``max_bytes`` of files, each with its quality gate."""
    return _rows(streamed_table(spark, root, max_bytes, gate=True))


def restarted_table(spark: SparkSession, root: str, first_files: int = 20) -> EventTable:
    """The stored table after a run that found ``first_files`` files staged, and a second one that found the others."""
    lines, listing = read_table(spark, root, "archive_lines"), read_table(spark, root, "archive_files")
    names = [r.file_name for r in listing.orderBy("file_name").limit(first_files).collect()]
    table = stored_table(spark, root, "restarted")
    staging, first = fresh_dir(spark, "staged-archive"), F.col("archive_file").isin(names)
    for files in (first, ~first):
        stage_lines(lines.filter(files), staging)
        ingest_files(spark, table, staging, f"{table.root}/_checkpoint", listing)
    return table


def restart_ingest(spark: SparkSession, root: str, first_files: int = 20) -> DataFrame:
    """A streaming ingest that stops after some files and goes on in a second run."""
    return _rows(restarted_table(spark, root, first_files))


def live_type_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Events per type over the files that have arrived, each key counted once."""
    staging = stage_lines(read_table(spark, root, "archive_lines"), fresh_dir(spark, "staged-archive"))
    where = fresh_dir(spark, "type-counts")
    state = type_count_state(spark, "type_counts_" + where.rsplit("-", 1)[-1], where)
    return live_type_counts(spark, state, staging, f"{where}/_checkpoint", read_table(spark, root, "archive_files"))


def missing_hour_alerts(spark: SparkSession, root: str, wait: dt.timedelta = WAIT, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Hourly files that were not staged in time, from the listing read as a stream."""
    schema = read_table(spark, root, "archive_files").schema
    # A stream takes a pattern or a folder, not the path of one file.
    listing = spark.readStream.schema(schema).parquet(f"{root.rstrip('/')}/archive_files.parquet*")
    return watch_arrivals(listing, fresh_dir(spark, "arrivals"), wait, min_bytes)
