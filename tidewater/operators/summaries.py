"""Small stored summaries that answer dashboard questions without the events.

* Hourly counts per type follow each commit of the stored table by its changes.
* Daily lists of frequent names are sketches that can be merged, so any range of
  days is answered from one small row for each list and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.actors import HUMANS
from tidewater.functions.time import event_time, hour_start
from tidewater.operators.approx import tracked_values
from tidewater.operators.history import changes_between, snapshot_as_of
from tidewater.schema import COMMIT_COL
from tidewater.sources.table import EventTable

HOURLY = "hourly_counts"


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Events per hour and type; an unreadable time counts under a null hour."""
    return rows.groupBy(hour_start(event_time(F.col("created_at"))).alias("hour"), "type").agg(F.count(F.lit(1)).alias("events"))


def changed_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """``counts`` after ``changes``: a replaced or deleted version leaves its hour and type, a new one joins its own."""
    sides = [
        hourly_counts(changes.filter(f"{side} is not null").select(f"{side}.created_at", f"{side}.type")).withColumn("events", sign * F.col("events"))
        for side, sign in (("old", F.lit(-1)), ("new", F.lit(1)))
    ]
    total = counts.unionByName(sides[0]).unionByName(sides[1]).groupBy("hour", "type").agg(F.sum("events").alias("events"))
    return total.filter("events > 0")


def refresh_hourly_counts(table: EventTable) -> DataFrame:
    """Bring the table's hourly counts up to its newest commit and return them.

    The first call counts the table; later ones read only what the commits since
    then changed.  Counts of commits that a restore undid are gone with them.
    """
    commits = table.commits()
    counted = [c for c in commits if c in set(table.recorded(HOURLY))]
    newest = counted[-1] if counted else None
    if newest != commits[-1]:
        history = table.history()
        if newest is None:
            counts = hourly_counts(snapshot_as_of(history, commits[-1]))
        else:
            counts = changed_counts(counts_after(table, newest), changes_between(history, newest, commits[-1]))
        table.record(HOURLY, counts, commits[-1])
    return counts_after(table, commits[-1])


def counts_after(table: EventTable, commit: str) -> DataFrame:
    """The stored hourly counts right after ``commit``."""
    return table.records(HOURLY).filter(F.col(COMMIT_COL) == commit).select("hour", "type", "events")


#: For each list its name column and the flat rows that it counts.
LISTS = {
    "top_repositories": ("repo_name", "true"),
    "top_developers": ("actor_login", f"actor_type = '{HUMANS}'"),
    "top_organizations": ("org_login", "org_login != ''"),
    "trending_repositories": ("repo_name", "type = 'WatchEvent'"),
}


def daily_summaries(flat: DataFrame, eps: float = 0.001) -> DataFrame:
    """One sketch of frequent names for each list and day, in one pass over the events."""
    named = [F.struct(F.lit(name).alias("list"), F.when(F.expr(rows), F.col(column)).alias("name")) for name, (column, rows) in LISTS.items()]
    each = flat.filter(F.col("event_date").isNotNull()).select("event_date", F.explode(F.array(*named)).alias("_n")).select("event_date", "_n.*")
    sketch = F.expr(f"approx_top_k_accumulate(name, {tracked_values(eps)})")
    return each.filter(F.col("name").isNotNull()).groupBy("event_date", "list").agg(sketch.alias("names"))


def top_lists(summaries: DataFrame, first_day: dt.date | str, last_day: dt.date | str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent names of every list over the days from ``first_day`` to ``last_day``, from daily summaries."""
    days = summaries.filter(F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    merged = days.groupBy("list").agg(F.expr("approx_top_k_combine(names)").alias("names"))
    best = merged.select("list", F.explode(F.expr(f"approx_top_k_estimate(names, {int(k)})")).alias("_n"))
    return best.select("list", F.col("_n.item").alias("name"), F.col("_n.count").alias("events_estimate"))
