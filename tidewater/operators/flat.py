"""The flat view of stored events, its time parts, actor labels and the dashboard filter."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.actors import actor_type
from tidewater.functions.time import day_name, event_time, ts_lit

#: Text shown for events whose type carries no action.
NO_ACTION = "action"

FLAT_COLUMNS = [
    "id", "type", "public", "event_time", "event_date", "event_hour", "day_name",
    "actor_login", "actor_type", "repo_name", "org_login", "action", "release_tag", "issue_title",
]


def time_parts(events: DataFrame, source: str = "created_at") -> DataFrame:
    """Add ``event_time``, ``event_date``, ``event_hour`` and ``day_name`` derived from ISO-8601 text.

    All four are null when the text is null or does not parse.
    """
    ts = event_time(F.col(source))
    return (
        events.withColumn("event_time", ts)
        .withColumn("event_date", F.to_date(F.col("event_time")))
        .withColumn("event_hour", F.hour(F.col("event_time")))
        .withColumn("day_name", day_name(F.col("event_time")))
    )


def events_flat(events: DataFrame) -> DataFrame:
    """The 14-column flat view behind every dashboard chart, one row per stored row.

    Nested fields are read by path, so Parquet scans prune to the leaves used.
    """
    ts = event_time(F.col("created_at"))
    return events.select(
        F.col("id"),
        F.col("type"),
        F.col("public"),
        ts.alias("event_time"),
        F.to_date(ts).alias("event_date"),
        F.hour(ts).alias("event_hour"),
        day_name(ts).alias("day_name"),
        F.col("actor.login").alias("actor_login"),
        actor_type(F.col("actor.login")).alias("actor_type"),
        F.col("repo.name").alias("repo_name"),
        F.col("org.login").alias("org_login"),
        F.coalesce(F.col("payload.action"), F.lit(NO_ACTION)).alias("action"),
        F.col("payload.release.tag_name").alias("release_tag"),
        F.col("payload.issue.title").alias("issue_title"),
    )


def classify_actor(events: DataFrame) -> DataFrame:
    """One row per distinct actor login (null included) with its ``actor_type`` label."""
    logins = events.select(F.col("actor.login").alias("actor_login")).distinct()
    return logins.select("actor_login", actor_type(F.col("actor_login")).alias("actor_type"))


def dashboard_filter(
    flat: DataFrame,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    types: Iterable[str] | None = None,
) -> DataFrame:
    """The dashboard's controls: ``start <= event_time < end`` and ``type`` in ``types``.

    An absent control does not filter; with a time bound, rows without an event
    time are dropped.  ``type`` stays untransformed so a filter on it prunes the
    stored table's partitions.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_time") >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col("event_time") < ts_lit(end))
    if types is not None:
        cond = cond & F.col("type").isin(list(types))
    return flat.filter(cond)
