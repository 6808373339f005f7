"""The quality gate: five checks on the latest batch, run after every commit.

The latest batch is the rows whose ``commit_time`` equals the table's greatest
one; an empty table has no batch and fails.  All five metrics come from one
aggregate over that batch, so the gate scans the table twice: once for the
newest commit, once for the metrics (the second scan pushes the commit filter
into Parquet).  A failed gate raises after reporting every check; it never
undoes the commit.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.keys import is_blank_key
from tidewater.functions.time import event_time, to_utc, ts_lit
from tidewater.operators.history import newest_commit
from tidewater.schema import COMMIT_COL

log = logging.getLogger(__name__)

CHECKS = ("volume", "key_present", "key_unique", "freshness", "partition_diversity")


class QualityGateFailed(RuntimeError):
    """A quality check failed; the message names the first failed check."""

    def __init__(self, message: str, check: str) -> None:
        super().__init__(message)
        self.check = check


def latest_batch_of(rows: DataFrame) -> DataFrame:
    """Rows of the newest commit; raises on an empty table."""
    return rows.filter(F.col(COMMIT_COL) == F.lit(newest_commit(rows)))


def _metrics(batch: DataFrame, now: dt.datetime | str, hours: int) -> DataFrame:
    bound = ts_lit(to_utc(now) - dt.timedelta(hours=hours))
    m = batch.agg(
        F.count(F.lit(1)).alias("volume"),
        F.count_if(is_blank_key(F.col("id"))).alias("missing_keys"),
        (F.count("id") - F.count_distinct("id")).alias("duplicate_keys"),
        F.min("created_at").alias("min_created_at"),
        F.max("created_at").alias("max_created_at"),
        F.count_distinct("type").alias("types"),
    )
    fresh = F.coalesce(event_time(F.col("max_created_at")) >= bound, F.lit(False))
    return m.withColumn("fresh", fresh)


def check_volume(batch: DataFrame) -> DataFrame:
    """Rows in the batch; passes when there is at least one."""
    m = batch.agg(F.count(F.lit(1)).alias("observed"))
    return m.select(F.lit("volume").alias("check"), "observed", (F.col("observed") > 0).alias("passed"))


def check_key_present(batch: DataFrame) -> DataFrame:
    """Rows whose key is null, empty or white space only; passes at zero."""
    m = batch.agg(F.count_if(is_blank_key(F.col("id"))).cast("bigint").alias("observed"))
    return m.select(F.lit("key_present").alias("check"), "observed", (F.col("observed") == 0).alias("passed"))


def check_key_unique(batch: DataFrame) -> DataFrame:
    """Non-null keys minus distinct non-null keys (exact); passes at zero."""
    m = batch.agg((F.count("id") - F.count_distinct("id")).cast("bigint").alias("observed"))
    return m.select(F.lit("key_unique").alias("check"), "observed", (F.col("observed") == 0).alias("passed"))


def check_freshness(batch: DataFrame, now: dt.datetime | str, hours: int = 24) -> DataFrame:
    """Least and greatest ``created_at``; passes when the greatest is at most ``hours`` old at ``now``."""
    m = _metrics(batch, now, hours)
    return m.select(F.lit("freshness").alias("check"), "min_created_at", "max_created_at", F.col("fresh").alias("passed"))


def check_partition_diversity(batch: DataFrame, minimum: int = 2) -> DataFrame:
    """Distinct event types in the batch; passes at ``minimum`` or more."""
    m = batch.agg(F.count_distinct("type").cast("bigint").alias("observed"))
    return m.select(
        F.lit("partition_diversity").alias("check"), "observed", (F.col("observed") >= minimum).alias("passed")
    )


def gate_report(batch: DataFrame, now: dt.datetime | str, hours: int = 24, minimum: int = 2) -> DataFrame:
    """The five checks as rows (position, check, observed text, passed) from one aggregate."""
    m = _metrics(batch, now, hours)
    rows = F.expr(
        "stack(5, "
        "1, 'volume', cast(volume as string), volume > 0, "
        "2, 'key_present', cast(missing_keys as string), missing_keys = 0, "
        "3, 'key_unique', cast(duplicate_keys as string), duplicate_keys = 0, "
        "4, 'freshness', max_created_at, fresh, "
        f"5, 'partition_diversity', cast(types as string), types >= {int(minimum)}"
        ") as (position, check, observed, passed)"
    )
    return m.select(rows).select(F.col("position").cast("int"), "check", "observed", "passed")


def quality_gate(
    spark: SparkSession,
    rows: DataFrame,
    now: dt.datetime | str,
    hours: int = 24,
    minimum: int = 2,
    fail: bool = True,
) -> DataFrame:
    """Run the five checks on the newest commit and report them (position, check, observed, passed).

    Every check is logged.  With ``fail`` (the default, as in the ingest
    pipeline) a failed check raises :class:`QualityGateFailed` naming the lowest
    failed position; without it the report is returned and failures are logged
    as errors.  The table is never changed.
    """
    report = gate_report(latest_batch_of(rows), now, hours, minimum).collect()
    for r in report:
        log.info("quality check %s %s: observed=%s passed=%s", r.position, r.check, r.observed, r.passed)
    failed = [r for r in report if not r.passed]
    if failed:
        first = failed[0]
        message = f"check {first.position} ({first.check}) failed: observed {first.observed}"
        if fail:
            raise QualityGateFailed(message, first.check)
        log.error("quality gate: %s", message)
    return spark.createDataFrame(report, "position int, check string, observed string, passed boolean")
