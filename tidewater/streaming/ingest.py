"""Incremental ingest of staged hourly archive files with Structured Streaming.

The staging folder is a file stream.  The files of a micro-batch are dealt into
commits by their listed sizes.  In each commit the lines are numbered per file,
lines that are not JSON objects are set aside with their file and line number,
and the rest are read under the event contract and upserted into the stored
table, whose partitions are merged once, at the end of the run (the table is the state; there is no watermark, so late corrections are
never dropped).

The stream's checkpoint remembers consumed files, so a restart continues with
new files only.  A micro-batch that is replayed after a stop has the same
commits: those that are complete are skipped, and another one replaces its own
log of files and rejected lines, so each file and each bad line is kept once.
"""

from __future__ import annotations

import datetime as dt
import logging
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import commit_instant
from tidewater.operators.history import UPSERT
from tidewater.operators.quality import quality_gate
from tidewater.schema import COMMIT_COL, EVENT_FIELDS, KEY, OP
from tidewater.sources import archive
from tidewater.sources.table import EventTable, _lit

log = logging.getLogger(__name__)


class NoNewFiles(RuntimeError):
    """A run found no new staged file; nothing was ingested."""


def _parse_instant(text: str) -> dt.datetime:
    return dt.datetime.strptime(text[:14], "%Y%m%d%H%M%S") + dt.timedelta(milliseconds=int(text[14:17]))


def batch_commit(table: EventTable, stream: str, batch_id: int) -> str:
    """Commit instant of a micro-batch: later than every other commit, and the same when the batch is replayed.

    The table remembers the newest batch of each stream (named by its
    checkpoint folder) and its instant; only that batch can be replayed.
    """
    name = f"tidewater.stream.{zlib.crc32(stream.encode()):08x}"
    props = {r[0]: r[1] for r in table.spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()}
    last, _, commit = props.get(name, "").partition(" ")
    if last != str(batch_id):
        commits = table.commits()
        start = _parse_instant(commits[-1]) + dt.timedelta(seconds=1) if commits else dt.datetime(1970, 1, 1)
        commit = commit_instant(start)
        table.spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ({_lit(name)} = {_lit(f'{batch_id} {commit}')})")
    return commit


def deal(files: list[tuple[str, int]], max_bytes: int | None) -> list[list[str]]:
    """Paths of ``files`` (path, size) in groups of at most ``max_bytes``, in path order; a larger file is alone."""
    groups, room = [], 0
    for path, size in sorted(files):
        if not groups or (max_bytes is not None and size > room):
            groups.append([])
            room = max_bytes or 0
        groups[-1].append(path)
        room -= size
    return groups


def staged_line_stream(spark: SparkSession, staging_dir: str, max_file_age: str = "36500d") -> DataFrame:
    """Text stream over the staging folder with each line's file path and size.

    Spark ignores files older than the newest one by ``max_file_age``; the
    default keeps backfills and copies with old time stamps.
    """
    reader = spark.readStream.format("text").option("maxFileAge", max_file_age)
    raw = reader.load(staging_dir)
    return raw.select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"))


def _lines(batch: DataFrame) -> DataFrame:
    return archive.number_lines(
        batch.select(
            F.col("value"),
            F.struct(F.col("file_path"), F.col("file_size")).alias("_metadata"),
        )
    )


def ingest_files(
    spark: SparkSession,
    table: EventTable,
    staging_dir: str,
    checkpoint: str,
    listing: DataFrame | None = None,
    min_bytes: int = archive.MIN_BYTES,
    max_bytes: int | None = None,
    gate: bool = False,
    fields: list[str] | None = None,
    drop_null_keys: bool = False,
) -> dict:
    """Drain the staging folder into ``table`` and return run statistics.

    ``listing`` (file_name, size_bytes) gives the staged size of each file;
    without it the file's own size is used.  Files under ``min_bytes`` are
    skipped.  ``max_bytes`` caps the listed bytes of the files in one commit (one
    larger file is a commit alone).  With ``gate`` the quality gate checks
    the rows of every commit, as of the end of its newest hourly file, and
    stops the run on a failed check; a commit whose rows all lost is not checked.
    ``table.records("files")`` logs the files read, ``table.records("rejected")``
    holds the lines that are no JSON object.  Raises :class:`NoNewFiles` when the
    run read no new file.
    """
    fields = fields or EVENT_FIELDS
    stats = {"batches": 0, "files": 0, "lines": 0}

    def chosen_files(batch: DataFrame) -> list[tuple[str, int]]:
        """Path and size of the files that are large enough: one short row for each."""
        name = F.regexp_extract("file_path", archive.ARCHIVE_NAME, 1).alias("file_name")
        files = batch.select("file_path", name, "file_size").distinct()
        if listing is not None:
            files = files.drop("file_size").join(listing.select("file_name", F.col("size_bytes").alias("file_size")), "file_name")
        return [tuple(r) for r in files.filter(F.col("file_size") >= min_bytes).select("file_path", "file_size").collect()]

    def commit_files(lines: DataFrame, commit: str) -> None:
        good = archive.is_json_object(F.col("line"))
        table.record("rejected", lines.filter(~good).select("archive_file", "line_no", "line"), commit)
        table.record("files", lines.groupBy("archive_file").agg(F.count(F.lit(1)).alias("lines")), commit)
        events = archive.events_only(archive.parse_events(lines)).select(*fields)
        table.upsert(events.filter(F.col(KEY).isNotNull()) if drop_null_keys else events, commit, publish=False)

    def check(lines: DataFrame, commit: str) -> None:
        own = table.history().filter((F.col(COMMIT_COL) == commit) & (F.col(OP) == UPSERT))  # all live, as it is the newest
        if not own.isEmpty():
            hour = F.to_timestamp(F.substring_index("archive_file", ".", 1), "yyyy-MM-dd-H")
            end = lines.agg(F.date_format(F.max(hour) + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
            quality_gate(spark, own, end, fail=True)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        first = _parse_instant(batch_commit(table, checkpoint, batch_id))
        for number, paths in enumerate(deal(chosen_files(batch), max_bytes)):
            commit = commit_instant(first + dt.timedelta(milliseconds=number))
            if table.has_commit(commit):
                continue
            lines = _lines(batch.filter(F.col("file_path").isin(paths))).persist()
            try:
                commit_files(lines, commit)
                if gate:
                    check(lines, commit)
                read = table.records("files").filter(F.col(COMMIT_COL) == commit).agg(F.count(F.lit(1)), F.sum("lines")).first()
            finally:
                lines.unpersist()
            stats["batches"] += 1
            stats["files"] += read[0]
            stats["lines"] += read[1] or 0

    query = (
        staged_line_stream(spark, staging_dir)
        .writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        table.publish()
    read = sum(p.get("numInputRows", 0) for p in query.recentProgress)
    if read == 0:
        raise NoNewFiles(f"no new staged file under {staging_dir}")
    log.info("ingest run: %s", stats)
    return stats
