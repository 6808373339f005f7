"""Batch ingest jobs over raw archive lines: validation, staging, the daily run and rebuilds."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import commit_instant, event_time, to_utc, utc_value
from tidewater.operators import charts, flat
from tidewater.operators.merge import latest_per_key
from tidewater.operators.quality import QualityGateFailed, quality_gate
from tidewater.plans.common import stored_table
from tidewater.plans.quality import NoNewRecords, require_rows
from tidewater.schema import COMMIT_COL
from tidewater.session import fresh_dir
from tidewater.sources import archive
from tidewater.sources.dataset import read_table
from tidewater.sources.table import EventTable

log = logging.getLogger(__name__)


def raw_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line that is not exactly one JSON object, with its file, line number and length."""
    return archive.invalid_lines(read_table(spark, root, "archive_lines"))


def first_run_time(listing: DataFrame, lag_hours: int = 3, hours: int = 24) -> dt.datetime:
    """Run time of the first daily run over a staging listing: its window starts at the earliest staged hour."""
    first = utc_value(listing, F.min("hour_start"))
    return first + dt.timedelta(hours=hours - 1 + lag_hours)


def staging_coverage(
    spark: SparkSession, root: str, now: dt.datetime | str | None = None, min_bytes: int = archive.MIN_BYTES
) -> DataFrame:
    """Audit the staging area for the run's 24-hour window (default: the first full day staged)."""
    listing = read_table(spark, root, "archive_files")
    lines = read_table(spark, root, "archive_lines")
    now = now if now is not None else first_run_time(listing)
    report = archive.staging_coverage(spark, listing, lines, now, min_bytes)
    audit_coverage(report)
    return report


def audit_coverage(report: DataFrame) -> list[str]:
    """Warn about missing or undersized hours; raise when no hour is staged.  Returns the staged file names."""
    rows = report.select("file_name", "status").collect()
    gaps = [f"{r.file_name} {r.status}" for r in rows if r.status != "staged"]
    if gaps:
        log.warning("staging gaps: %s", ", ".join(gaps))
    staged = [r.file_name for r in rows if r.status == "staged"]
    if not staged:
        raise archive.NothingStaged("no hour of the window is staged")
    return staged


def backfill_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per published hourly file, how many of its events the stored table lacks or holds only in an older version."""
    tables = (read_table(spark, root, name) for name in ("published_files", "published_lines", "activity"))
    return archive.backfill_audit(*tables)


def stage_hourly_window(spark: SparkSession, root: str, now: dt.datetime | str | None = None) -> DataFrame:
    """Stage one 24-hour window of stored events as gzip JSON lines, one folder per hour, and read it back.

    By default the window ends with the hour of the newest stored event.
    """
    events = read_table(spark, root, "activity")
    if now is None:
        now = utc_value(events, F.max(event_time(F.col("created_at")))) + dt.timedelta(hours=3)
    where = fresh_dir(spark, "staging")
    archive.stage_hourly(archive.window_events(events, now), where)
    back = archive.read_staged_events(spark, where)
    return back.select("id", "created_at", "archive_file")


def top_developers_from_raw(spark: SparkSession, root: str, day: str | None = None, k: int = 10) -> DataFrame:
    """Parse one day of raw lines, keep the newest version per event, store it, and rank human developers.

    ``day`` is ``yyyy-MM-dd`` (default: the earliest archive day).  An
    unparseable line fails the job.
    """
    lines = read_table(spark, root, "archive_lines")
    if day is None:
        day = lines.agg(F.min(F.substring("archive_file", 1, 10))).first()[0]
    todays = lines.filter(F.col("archive_file").startswith(f"{day}-"))
    archive.require_readable(todays)
    latest = latest_per_key(archive.events_only(archive.parse_events(todays)), commit_col=None)
    where = fresh_dir(spark, "raw-day")
    latest.write.partitionBy("type").parquet(where)
    stored = spark.read.schema(latest.schema).parquet(where)
    return charts.top_developers(flat.events_flat(stored), k)


def daily_ingest(
    spark: SparkSession,
    table: EventTable,
    lines: DataFrame,
    listing: DataFrame,
    now: dt.datetime | str,
    commit: str | None = None,
    min_bytes: int = archive.MIN_BYTES,
) -> EventTable:
    """The daily job: audit staging, upsert the window's events as one commit, publish, then gate.

    Files under ``min_bytes`` are skipped.  An unparseable line fails the run
    before anything is written.  A run that wrote nothing fails, and so does a
    failed quality check (after the commit, which is not undone).  Each line is
    parsed once, into a table that the later steps read.
    """
    commit = commit or commit_instant(to_utc(now))
    staged = audit_coverage(archive.staging_coverage(spark, listing, lines, now, min_bytes))
    checked = archive.checked_events(lines.filter(F.col("archive_file").isin(staged)))
    where = fresh_dir(spark, "parsed")
    checked.write.parquet(where)
    parsed = spark.read.schema(checked.schema).parquet(where)
    archive.refuse(parsed.filter("not readable"))
    table.upsert(parsed.select("event.*"), commit)
    current = table.read()
    require_rows(current, commit)
    quality_gate(spark, current, now, fail=True)
    return table


def daily_ingest_run(
    spark: SparkSession, root: str, now: dt.datetime | str | None = None, commit: str | None = None
) -> DataFrame:
    """Run the daily job against the stored table (default run time: the first full staged day)."""
    listing = read_table(spark, root, "archive_files")
    lines = read_table(spark, root, "archive_lines")
    now = now if now is not None else first_run_time(listing)
    table = daily_ingest(spark, stored_table(spark, root, "daily"), lines, listing, now, commit)
    return table.read().select("id", "type", "created_at", F.col("actor.login").alias("actor_login"), COMMIT_COL)


def rebuild(spark: SparkSession, name: str, lines: DataFrame, root: str, commit: str) -> EventTable:
    """Rebuild a table from raw lines after a breaking schema change.

    Drops the catalog entry first, then reads every line under the current
    contract (an unparseable line fails the rebuild, leaving the old entry
    dropped and nothing new published), keeps the newest version per key and
    publishes a new table at a fresh location, all rows under one commit.  A
    later streaming ingest into it starts from a fresh checkpoint below
    ``root``.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}_history")
    archive.require_readable(lines)
    latest = latest_per_key(archive.events_only(archive.parse_events(lines)), commit_col=None)
    return EventTable.create(spark, name, root, latest.withColumn(COMMIT_COL, F.lit(commit)))


def rebuild_from_raw(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Drop the stored table and rebuild it from raw lines (default: every file whose lines all parse)."""
    old = stored_table(spark, root, "before-rebuild")
    lines = read_table(spark, root, "archive_lines")
    if files is None:
        health = lines.groupBy("archive_file").agg(F.count_if(~archive.is_json_object(F.col("line"))).alias("bad"))
        chosen = lines.join(health.filter(F.col("bad") == 0).select("archive_file"), "archive_file", "left_semi")
    else:
        chosen = lines.filter(F.col("archive_file").isin(files))
    last_hour = utc_value(chosen, F.max(F.to_timestamp(F.regexp_extract("archive_file", r"^(.*)\.json\.gz$", 1), "yyyy-MM-dd-H")))
    commit = commit_instant(last_hour + dt.timedelta(hours=1))
    table = rebuild(spark, old.name, chosen, fresh_dir(spark, "rebuilt"), commit)
    return table.read().select("id", "type", "created_at", F.col("actor.login").alias("actor_login"))


#: Two states of a table are compared by the sums of so many groups of rows before single rows are.
ROW_GROUPS = 4096


def _row_hashes(table: EventTable) -> DataFrame:
    """A hash of each row of the table."""
    rows = table.read()
    return rows.select(F.xxhash64(*rows.columns).alias("row"))


def _changed_rows(before: DataFrame, after: DataFrame) -> int:
    """Rows added or removed between two states (`_row_hashes`); an altered row counts as one of each."""
    group = F.pmod("row", F.lit(ROW_GROUPS))
    halves = [F.sum(F.expr("shiftright(row, 32)")), F.sum(F.expr("row & 4294967295"))]
    sums = [rows.groupBy(group.alias("group")).agg(F.count("*"), *halves).collect() for rows in (before, after)]
    different = [number for number, *_ in {tuple(r) for r in sums[0]} ^ {tuple(r) for r in sums[1]}]
    if not different:
        return 0
    old, new = (rows.filter(group.isin(different)).groupBy("row").agg(F.count("*").alias("times")) for rows in (before, after))
    both = old.withColumnRenamed("times", "old").join(new, "row", "full")
    difference = F.abs(F.coalesce("old", F.lit(0)) - F.coalesce("times", F.lit(0)))
    return both.agg(F.coalesce(F.sum(difference), F.lit(0))).first()[0]


def _outcome(run: Callable[[], object]) -> str:
    """What became of one daily run: ``passed``, the failed check, or why nothing was committed."""
    try:
        run()
    except archive.NothingStaged:
        return "not staged"
    except archive.UnreadableLines:
        return "bad line"
    except NoNewRecords:
        return "no new rows"
    except QualityGateFailed as failure:
        return failure.check
    return "passed"


def staged_day(spark: SparkSession, lines: DataFrame, listing: DataFrame, now: dt.datetime, min_bytes: int = archive.MIN_BYTES) -> tuple[int, DataFrame]:
    """Stage the hourly files of a run's window in a new staging area; returns their number and the lines read from there."""
    hours = archive.expected_hours(spark, now).join(listing.filter(F.col("size_bytes") >= min_bytes), "file_name", "left_semi")
    names = [r.file_name for r in hours.select("file_name").collect()]
    wanted = lines.filter(F.col("archive_file").isin(names))
    if not names:
        return 0, wanted
    area = archive.stage_lines(wanted, fresh_dir(spark, "staging-area"))
    return len(names), archive.read_staged_lines(spark, area)


def run_days(spark: SparkSession, table: EventTable, lines: DataFrame, listing: DataFrame, runs: list[dt.datetime]) -> DataFrame:
    """Run `daily_ingest` once for each run time, repeat it at once, and report each run.

    Every day has a staging area of its own, which takes the place of the one before.  A failed day is logged with its cause; later days still run.
    """
    report = []
    for now in runs:
        commit = commit_instant(now)
        staged, todays = staged_day(spark, lines, listing, now)
        run = lambda now=now, commit=commit, todays=todays: daily_ingest(spark, table, todays, listing, now, commit)
        outcome = _outcome(run)
        if outcome != "passed":
            log.error("daily run of %s: %s", now, outcome)
        where = fresh_dir(spark, "before-rerun")  # written, so that the repeated run doesn't change it
        _row_hashes(table).write.parquet(where)
        rows = table.read()
        committed, total = rows.agg(F.count_if(F.coalesce(F.col(COMMIT_COL) == commit, F.lit(False))), F.count("*")).first()
        _outcome(run)
        changes = _changed_rows(spark.read.parquet(where), _row_hashes(table))
        report.append((now.strftime("%Y-%m-%d %H:%M:%S"), commit, staged, committed, total, outcome, changes))
    schema = "run_at string, commit_time string, staged_files long, committed_rows long, table_rows long, outcome string, rerun_changes long"
    return spark.createDataFrame(report, schema).withColumn("run_at", F.to_timestamp("run_at"))


def run_pipeline(spark: SparkSession, root: str, runs: list[dt.datetime] | None = None) -> DataFrame:
    """The daily job over consecutive days of the published archive, each day repeated to show that nothing changes."""
    runs = runs or [dt.datetime(2024, 3, day) for day in range(10, 14)]
    lines, listing = read_table(spark, root, "published_lines"), read_table(spark, root, "published_files")
    return run_days(spark, stored_table(spark, root, "daily-runs"), lines, listing, runs)
