"""Quality-gate jobs over the stored table's latest batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import quality
from tidewater.operators.history import list_commits as commit_listing
from tidewater.operators.history import newest_commit
from tidewater.operators.history import rows_per_commit as commit_counts
from tidewater.plans.common import parse_commit
from tidewater.schema import COMMIT_COL
from tidewater.sources.dataset import read_table


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity")


def _now(rows: DataFrame, now: dt.datetime | str | None) -> dt.datetime | str:
    """By default the gate runs right after the newest commit: ``now`` is that commit's instant."""
    return now if now is not None else parse_commit(newest_commit(rows))


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows written by the newest commit; fails on an empty table."""
    rows = quality.latest_batch_of(_activity(spark, root))
    return rows.select("id", "type", "created_at", COMMIT_COL)


def check_volume(spark: SparkSession, root: str) -> DataFrame:
    """The latest batch holds at least one row."""
    return quality.check_volume(quality.latest_batch_of(_activity(spark, root)))


def check_key_present(spark: SparkSession, root: str) -> DataFrame:
    """No key of the latest batch is null or blank."""
    return quality.check_key_present(quality.latest_batch_of(_activity(spark, root)))


def check_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """No key appears twice in the latest batch."""
    return quality.check_key_unique(quality.latest_batch_of(_activity(spark, root)))


def check_freshness(spark: SparkSession, root: str, now: dt.datetime | str | None = None, hours: int = 24) -> DataFrame:
    """The newest event of the latest batch is at most ``hours`` old at ``now``."""
    rows = _activity(spark, root)
    return quality.check_freshness(quality.latest_batch_of(rows), _now(rows, now), hours)


def check_partition_diversity(spark: SparkSession, root: str, minimum: int = 2) -> DataFrame:
    """The latest batch spans at least ``minimum`` event types."""
    return quality.check_partition_diversity(quality.latest_batch_of(_activity(spark, root)), minimum)


def quality_gate(
    spark: SparkSession, root: str, now: dt.datetime | str | None = None, fail: bool = False
) -> DataFrame:
    """The five checks in order as a report; with ``fail`` it raises on the first failed check.

    The report is returned by default so every check can be read; the
    ingest pipeline runs the gate with ``fail`` set.  The table is never changed.
    """
    rows = _activity(spark, root)
    return quality.quality_gate(spark, rows, _now(rows, now), fail=fail)


def list_commits(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` newest commits that still have live rows."""
    return commit_listing(_activity(spark, root), n)


def rows_per_commit(spark: SparkSession, root: str) -> DataFrame:
    """Live rows per commit, newest first."""
    return commit_counts(_activity(spark, root))


class NoNewRecords(RuntimeError):
    """A run wrote no rows; its data must not be certified."""


def require_new_records(spark: SparkSession, root: str, commit: str | None = None) -> DataFrame:
    """Rows written by ``commit`` (default: the newest); raises when there are none."""
    rows = _activity(spark, root)
    commit = commit or newest_commit(rows)
    return require_rows(rows, commit)


def require_rows(rows: DataFrame, commit: str) -> DataFrame:
    """One row (commit_time, rows, passed); raises :class:`NoNewRecords` when the commit wrote nothing."""
    counted = rows.filter(F.col(COMMIT_COL) == F.lit(commit)).agg(F.count(F.lit(1)).alias("rows"))
    result = counted.select(F.lit(commit).alias(COMMIT_COL), "rows", (F.col("rows") > 0).alias("passed"))
    first = result.first()
    if not first.passed:
        raise NoNewRecords(f"commit {commit} wrote no rows")
    return result
