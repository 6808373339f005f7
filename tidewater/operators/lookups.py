"""Point lookups, counts and sample rows of the stored table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_records(events: DataFrame, login: str | None = None) -> DataFrame:
    """One row ``rows``: all rows, or the rows whose ``actor.login`` equals ``login`` exactly."""
    if login is not None:
        events = events.filter(F.col("actor.login") == F.lit(login))
    return events.agg(F.count(F.lit(1)).alias("rows"))


def most_active_login(events: DataFrame) -> DataFrame:
    """One row ``login``: the login with most events (ties by login)."""
    counts = events.filter(F.col("actor.login").isNotNull()).groupBy(F.col("actor.login").alias("login")).count()
    return counts.orderBy(F.desc("count"), "login").limit(1).select("login")


def lookup_events(events: DataFrame, ids: DataFrame | None = None, logins: DataFrame | None = None) -> DataFrame:
    """Rows whose key is in ``ids.id`` or whose ``actor.login`` is in ``logins.login`` (exact text).

    The wanted values arrive as a DataFrame, so a list of any length works; a
    short list becomes a broadcast semi join and the filter values reach the
    Parquet scan through dynamic filtering.
    """
    if ids is not None:
        wanted = ids.select(F.col("id").alias("_want")).filter(F.col("_want").isNotNull()).distinct()
        events = events.join(wanted, events["id"] == wanted["_want"], "left_semi")
    if logins is not None:
        wanted = logins.select(F.col("login").alias("_want")).filter(F.col("_want").isNotNull()).distinct()
        events = events.join(wanted, F.col("actor.login") == wanted["_want"], "left_semi")
    return events


def _of_types(events: DataFrame, types: Iterable[str] | None) -> DataFrame:
    types = list(types or [])
    return events.filter(F.col("type").isin(types)) if types else events


def sample_events(events: DataFrame, types: Iterable[str] | None = None, n: int = 1) -> DataFrame:
    """Any ``n`` rows among ``types`` (all when empty)."""
    rows = _of_types(events, types).select("id", "type", "created_at")
    return rows.limit(n)


def push_details(events: DataFrame, n: int = 5) -> DataFrame:
    """Push id, branch ref and head commit of ``n`` push events."""
    rows = events.filter(F.col("type") == "PushEvent").select(
        "id",
        F.col("payload.push_id").alias("push_id"),
        F.col("payload.ref").alias("ref"),
        F.col("payload.head").alias("head"),
    )
    return rows.limit(n)


def pull_request_branches(events: DataFrame, n: int = 5) -> DataFrame:
    """Number, source branch and target branch of ``n`` pull-request events."""
    rows = events.filter(F.col("type") == "PullRequestEvent").select(
        "id",
        F.col("payload.pull_request.number").cast("bigint").alias("number"),
        F.col("payload.pull_request.head.ref").alias("source_branch"),
        F.col("payload.pull_request.base.ref").alias("target_branch"),
    )
    return rows.limit(n)
