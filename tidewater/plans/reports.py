"""Reports that follow events over time, and dashboard answers from stored summaries."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import behaviour, drift, lifecycles, summaries, volume
from tidewater.operators.flat import events_flat
from tidewater.plans.common import commit_sequence, evolved_inputs, replay, stored_table
from tidewater.schema import COMMIT_COL
from tidewater.session import fresh_dir
from tidewater.sources.dataset import read_table

log = logging.getLogger(__name__)


def resolution_times(spark: SparkSession, root: str) -> DataFrame:
    """How long pull requests and issues stay open, over stored and incoming versions; medians are logged."""
    stored, incoming = evolved_inputs(read_table(spark, root, "activity"), read_table(spark, root, "event_batches"))
    items = lifecycles.resolution_times(stored.unionByName(incoming))
    where = fresh_dir(spark, "resolution-times")
    items.write.parquet(where)
    found = spark.read.schema(items.schema).parquet(where)
    for row in lifecycles.median_resolution(found).orderBy("kind", "state").collect():
        log.info("%s, %s: open for %s s in the median", *row)
    return found


def repository_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each repository kept its name."""
    return lifecycles.name_history(read_table(spark, root, "activity"))


def developer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each day's new developers come back on later days."""
    return lifecycles.developer_retention(events_flat(read_table(spark, root, "activity")))


def bots_by_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Every actor's pauses between events, and whether they look automated; agreement with names is logged."""
    patterns = behaviour.acting_patterns(read_table(spark, root, "activity"))
    where = fresh_dir(spark, "acting-patterns")
    patterns.write.parquet(where)
    found = spark.read.schema(patterns.schema).parquet(where)
    log.info("automated actors against bot names: precision %s, recall %s", *behaviour.agreement_with_names(found).first())
    return found


def hourly_volume_alerts(
    spark: SparkSession, root: str, first_day: str = "2024-03-01", last_day: str = "2024-03-08", factor: float = 2
) -> DataFrame:
    """Hours with far fewer or far more events than usual."""
    return volume.hourly_volume_alerts(read_table(spark, root, "activity"), first_day, last_day, factor)


def raw_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Paths and types in the raw archive, judged by the event contract."""
    return drift.schema_drift(read_table(spark, root, "archive_lines"))


def current_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per type after each incoming commit, kept current from its changes."""
    table = stored_table(spark, root, "counted")
    summaries.refresh_hourly_counts(table)
    replay(table, spark, root, upkeep=summaries.refresh_hourly_counts)
    incoming = [commit for commit, _ in commit_sequence(spark, root)]
    return table.records(summaries.HOURLY).filter(F.col(COMMIT_COL).isin(incoming)).select(COMMIT_COL, "hour", "type", "events")


def store_daily_summaries(events: DataFrame, folder: str, eps: float = 0.001) -> None:
    """Add the days of ``events`` to the daily summaries in ``folder``; earlier days are not read."""
    found = summaries.daily_summaries(events_flat(events), eps)
    found.write.mode("append").partitionBy("event_date").parquet(folder)


def top_lists_for_range(
    spark: SparkSession, root: str, first_day: dt.date | str = "2024-03-04", last_day: dt.date | str = "2024-03-06", eps: float = 0.001
) -> DataFrame:
    """The dashboard's top-ten lists for a range of days, from stored daily summaries."""
    where = fresh_dir(spark, "daily-summaries")
    store_daily_summaries(read_table(spark, root, "activity"), where, eps)
    return summaries.top_lists(spark.read.parquet(where), first_day, last_day)
