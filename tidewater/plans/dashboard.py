"""Dashboard and exploration jobs over the stored activity table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import charts, flat
from tidewater.operators.approx import approx_top_k
from tidewater.operators.lookups import (
    count_records as count_rows,
    lookup_events,
    most_active_login,
    pull_request_branches as pr_branches,
    push_details as push_rows,
    sample_events as sample_rows,
)
from tidewater.session import fresh_dir
from tidewater.sources.dataset import read_table


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return flat.events_flat(read_table(spark, root, "activity"))


def events_flat(spark: SparkSession, root: str) -> DataFrame:
    """The 14-column flat view of every stored event."""
    return _flat(spark, root)


def time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Event time, UTC date, hour and weekday label of every stored event."""
    events = read_table(spark, root, "activity").select("id", "created_at")
    return flat.time_parts(events)


def classify_actor(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct actor login with its human or automation label."""
    return flat.classify_actor(read_table(spark, root, "activity"))


def dashboard_filter(
    spark: SparkSession,
    root: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    types: Iterable[str] | None = None,
) -> DataFrame:
    """Flat rows that pass the dashboard's date-range and event-type controls."""
    rows = flat.dashboard_filter(_flat(spark, root), start, end, types)
    return rows.select("id", "type", "event_time", "actor_login", "actor_type", "repo_name", "org_login", "action")


def _chart(name: str):
    chart = charts.CHARTS[name]

    def job(spark: SparkSession, root: str) -> DataFrame:
        return chart(_flat(spark, root))

    job.__name__ = name
    job.__doc__ = f"Dashboard chart: {chart.__doc__}"
    return job


total_events_trend = _chart("total_events_trend")
activity_heatmap = _chart("activity_heatmap")
events_by_type = _chart("events_by_type")
hourly_volume_top_types = _chart("hourly_volume_top_types")
top_repositories = _chart("top_repositories")
top_developers = _chart("top_developers")
top_organizations = _chart("top_organizations")
event_type_share = _chart("event_type_share")
recent_events = _chart("recent_events")
trending_repositories = _chart("trending_repositories")
most_forked_repositories = _chart("most_forked_repositories")
pull_request_lifecycle = _chart("pull_request_lifecycle")
issue_resolution = _chart("issue_resolution")
humans_vs_bots = _chart("humans_vs_bots")
top_bots = _chart("top_bots")


def dashboard(
    spark: SparkSession,
    root: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    types: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """All fifteen charts over one snapshot of the filtered flat rows.

    The filtered rows are written once to the shared folder as Parquet, so every
    chart reads the same rows even if the table changes meanwhile, and only the
    columns it needs.
    """
    rows = flat.dashboard_filter(_flat(spark, root), start, end, types)
    where = fresh_dir(spark, "dashboard")
    rows.write.parquet(where)
    snapshot = spark.read.schema(rows.schema).parquet(where)
    return {name: chart(snapshot) for name, chart in charts.CHARTS.items()}


def dashboard_refresh(
    spark: SparkSession,
    root: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    types: Iterable[str] | None = None,
) -> DataFrame:
    """Row count of every chart evaluated over one shared snapshot."""
    results = dashboard(spark, root, start, end, types)
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("result_rows")).select(F.lit(name).alias("chart"), "result_rows")
        for name, df in results.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def partition_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stored events per event type, largest first."""
    events = read_table(spark, root, "activity")
    return events.groupBy("type").agg(F.count(F.lit(1)).alias("events")).orderBy(F.desc("events"), "type")


def count_records(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    """Number of stored rows, or of rows of one exact actor login."""
    return count_rows(read_table(spark, root, "activity"), login)


def lookup_by_id(spark: SparkSession, root: str, id: str | None = None) -> DataFrame:
    """Stored events with one exact key; by default the greatest key in the table."""
    events = read_table(spark, root, "activity")
    if id is None:
        id = events.agg(F.max("id")).first()[0]
    return events.filter(F.col("id") == F.lit(id)).select(
        "id", "type", "created_at", F.col("actor.login").alias("actor_login"), "commit_time"
    )


def lookup_by_login(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    """Every stored event of one exact login; by default the most active login."""
    events = read_table(spark, root, "activity")
    wanted = (
        spark.createDataFrame([(login,)], "login string") if login is not None else most_active_login(events)
    )
    return lookup_events(events, logins=wanted).select("id", "type", "created_at", "commit_time")


def sample_events(
    spark: SparkSession, root: str, types: Iterable[str] | None = ("PullRequestEvent", "IssuesEvent"), n: int = 1
) -> DataFrame:
    """``n`` stored events among ``types`` (all types when empty), as the mutation demo picks."""
    return sample_rows(read_table(spark, root, "activity"), types, n)


def push_details(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Push id, branch ref and head commit of ``n`` push events."""
    return push_rows(read_table(spark, root, "activity"), n)


def pull_request_branches(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Number, source and target branch of ``n`` pull-request events."""
    return pr_branches(read_table(spark, root, "activity"), n)


def approx_top_repositories(spark: SparkSession, root: str, k: int = 10, eps: float = 0.001) -> DataFrame:
    """Approximate top repositories by events, each estimate within ``eps`` x rows of the truth."""
    top = approx_top_k(_flat(spark, root), "repo_name", k, eps)
    return top.select("repo_name", F.col("estimate").alias("events_estimate"))


EVENTS_AND_ACTORS_BY_TYPE = """
    SELECT stored.type, stored.events, flat.actors
    FROM (SELECT type, count(*) AS events FROM github_events GROUP BY type) AS stored
    JOIN (SELECT type, count(DISTINCT actor_login) AS actors FROM github_events_flat GROUP BY type) AS flat
      ON stored.type = flat.type
    ORDER BY stored.events DESC, stored.type
"""


def query_sql(spark: SparkSession, root: str, text: str | None = None) -> DataFrame:
    """Ad hoc Spark SQL over ``github_events`` and ``github_events_flat`` temp views.

    By default it compares both views: events and distinct actors of each type.
    """
    events = read_table(spark, root, "activity")
    events.createOrReplaceTempView("github_events")
    flat.events_flat(events).createOrReplaceTempView("github_events_flat")
    return spark.sql(text or EVENTS_AND_ACTORS_BY_TYPE)
