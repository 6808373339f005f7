"""Jobs that put the stored table right: erasure on request, and loading what an outage lost."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.history import UPSERT
from tidewater.operators.merge import erase_logins
from tidewater.plans.common import after, replay, stored_table
from tidewater.schema import OP
from tidewater.session import fresh_dir
from tidewater.sources import archive
from tidewater.sources.dataset import read_table
from tidewater.sources.table import EventTable

log = logging.getLogger(__name__)

ERASURES = "erasures"


def _per_request(requests: DataFrame, logins: DataFrame, name: str) -> DataFrame:
    """For each request how many of the ``logins`` (column ``login``) are its own; counted by login before the join."""
    wanted = requests.select("login").filter("login is not null").distinct()
    counts = logins.join(wanted, "login", "left_semi").groupBy("login").agg(F.count(F.lit(1)).alias(name))
    return requests.select("request_id", "login").join(counts, "login", "left").select("request_id", F.coalesce(name, F.lit(0).cast("long")).alias(name))


def fulfil_erasures(table: EventTable, requests: DataFrame, commit: str) -> DataFrame:
    """Erase the requested logins from table, history and files; returns what each request erased.

    The counts are taken and kept, by request number alone, before anything is
    erased, so a run that broke off ends with the same report when repeated.
    """
    login = F.col("actor.login").alias("login")
    if commit not in table.recorded(ERASURES):
        live = _per_request(requests, table.read().select(login), "erased_rows")
        versions = _per_request(requests, table.history().filter(F.col(OP) == UPSERT).select(login), "erased_versions")
        table.record(ERASURES, live.join(versions, "request_id"), commit)
    table.erase(requests, commit)
    return table.records(ERASURES).filter(F.col("commit_time") == commit).drop("commit_time")


def rows_in_files(table: EventTable) -> DataFrame:
    """``login`` of every event row in any data file under the table's folder, read or superseded."""
    reader = table.spark.read.schema("actor struct<login: string>").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return reader.parquet(table.root).select("actor.login")


def erasure_run(spark: SparkSession, root: str, retained: int = 5) -> DataFrame:
    """Erase all requested actors everywhere, then ingest the published archive without them, with proof per request."""
    requests = read_table(spark, root, "erasure_requests")
    table = replay(stored_table(spark, root, "erasure"), spark, root)
    table.retain(retained)
    erasure = after(table.commits()[-1])
    erased = fulfil_erasures(table, requests, erasure)

    schema = table.content_schema()  # the table may have fields that the contract began without
    checked = archive.checked_events(read_table(spark, root, "published_lines"), schema).filter("readable").select("event.*")
    where = fresh_dir(spark, "parsed")
    checked.write.parquet(where)
    published = spark.read.schema(checked.schema).parquet(where)
    table.upsert(erase_logins(published, requests), after(erasure))

    blocked = _per_request(requests, published.select("actor.login"), "blocked_lines")
    left = _per_request(requests, rows_in_files(table), "left_rows")
    report = requests.select("request_id", "login").join(erased, "request_id").join(blocked, "request_id").join(left, "request_id")
    return report.select("request_id", "login", "erased_rows", "erased_versions", "blocked_lines", "left_rows")


def backfill(table: EventTable, listing: DataFrame, lines: DataFrame, commit: str, min_bytes: int = archive.MIN_BYTES) -> DataFrame:
    """Load the published files that hold events which the table lacks or has in an older version; report every file.

    Unreadable lines are set aside under ``table.records("rejected")``.  Files
    that lack nothing are not read again, so a second run loads nothing.
    """
    hours = listing.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")).select(F.explode(F.expr("sequence(first, last, interval 1 hour)")).alias("hour_start"))
    never = [str(r[0]) for r in hours.join(listing, "hour_start", "left_anti").select(F.col("hour_start").cast("string")).orderBy("hour_start").collect()]
    if never:
        log.warning("never published: %s", ", ".join(never))
    gap = (F.col("missing_events") + F.col("outdated_events")).alias("gap")
    audit = lambda: archive.backfill_audit(listing, lines, table.read()).select("file_name", gap)
    where = fresh_dir(table.spark, "gaps")
    large = F.col("size_bytes") >= min_bytes
    action = F.when(~large, "too_small").when(F.col("gap") > 0, "loaded").otherwise("current")
    audit().join(listing, "file_name").select("file_name", action.alias("action"), F.col("gap").alias("gap_before")).write.parquet(where)
    before = table.spark.read.parquet(where)
    wanted = before.filter("action = 'loaded'").select(F.col("file_name").alias("archive_file"))
    if not wanted.isEmpty():
        checked = archive.checked_events(lines.join(wanted, "archive_file", "left_semi"))
        table.record("rejected", checked.filter("not readable").select("archive_file", "line_no"), commit)
        table.upsert(checked.filter("readable").select("event.*"), commit)
    return before.join(audit().withColumnRenamed("gap", "gap_after"), "file_name")


def backfill_run(spark: SparkSession, root: str) -> DataFrame:
    """Audit the published archive against the stored table, load the incomplete files, and audit again."""
    table = stored_table(spark, root, "backfill")
    listing, lines = read_table(spark, root, "published_files"), read_table(spark, root, "published_lines")
    return backfill(table, listing, lines, after(table.commits()[-1], dt.timedelta(days=1)))
