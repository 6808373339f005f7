"""The activity dashboard's fifteen charts, each as the table behind the picture.

Every chart reads the flat view.  Counts are partial aggregates before the
shuffle; rankings are one ``TakeOrderedAndProject`` (sort and limit together),
so only ``k`` rows per task reach the final stage.  Every ranking breaks ties
by its group key ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.actors import BOTS, HUMANS
from tidewater.functions.time import hour_start

PULL_REQUEST_ACTIONS = ("opened", "merged", "closed")


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double; null (never an error) when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def top_k(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` groups of ``key`` with most rows (null keys left out): rank, key, events."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc(key)))
    return top.select(rank.cast("int").alias("rank"), key, "events")


def total_events_trend(flat: DataFrame) -> DataFrame:
    """Events per UTC hour plus the grand total (rows without a time count in the total only)."""
    per_hour = flat.groupBy(hour_start(F.col("event_time")).alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    # A window over the few hourly counts: a join of the total would scan the events twice.
    total = F.sum("events").over(Window.partitionBy()).alias("total_events")
    return per_hour.select("hour", "events", total).filter(F.col("hour").isNotNull())


def activity_heatmap(flat: DataFrame) -> DataFrame:
    """Event counts per weekday label and UTC hour."""
    return (
        flat.filter(F.col("event_time").isNotNull())
        .groupBy("day_name", "event_hour")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def events_by_type(flat: DataFrame) -> DataFrame:
    """Event counts per type."""
    return flat.groupBy("type").agg(F.count(F.lit(1)).alias("events"))


def hourly_volume_top_types(flat: DataFrame, k: int = 5) -> DataFrame:
    """Hourly counts of the ``k`` types with most events overall (ties by type)."""
    by_hour_type = flat.groupBy(hour_start(F.col("event_time")).alias("hour"), "type").agg(
        F.count(F.lit(1)).alias("events")
    )
    # Totals and ranks are windows over the reduced hour x type counts, so the events are scanned once.
    totals = by_hour_type.withColumn("n", F.sum("events").over(Window.partitionBy("type")))
    ranked = totals.withColumn("place", F.dense_rank().over(Window.orderBy(F.desc("n"), F.asc("type"))))
    shown = (F.col("place") <= k) & F.col("hour").isNotNull() & F.col("type").isNotNull()
    return ranked.filter(shown).select("hour", "type", "events")


def top_repositories(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with most events."""
    return top_k(flat, "repo_name", k)


def top_developers(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active human logins."""
    return top_k(flat.filter(F.col("actor_type") == HUMANS), "actor_login", k)


def top_organizations(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` organizations with most events; empty logins are left out, blanks kept."""
    return top_k(flat.filter(F.col("org_login") != ""), "org_login", k)


def event_type_share(flat: DataFrame) -> DataFrame:
    """Every type ranked by events, with its percent of all events."""
    counts = events_by_type(flat)
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.desc("events"), F.asc("type"))
    # The window runs over one row per type, a few dozen rows at most.
    return counts.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        "type",
        "events",
        (F.lit(100.0) * _ratio(F.col("events"), F.sum("events").over(everything))).alias("pct"),
    )


def recent_events(flat: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest events (ties by id, null ids last)."""
    order = [F.desc("event_time"), F.asc_nulls_last("id")]
    top = flat.filter(F.col("event_time").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "event_time", "type", "actor_login",
    )


def trending_repositories(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with most star (``WatchEvent``) events."""
    return top_k(flat.filter(F.col("type") == "WatchEvent"), "repo_name", k)


def most_forked_repositories(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` repositories with most ``ForkEvent`` rows."""
    return top_k(flat.filter(F.col("type") == "ForkEvent"), "repo_name", k)


def pull_request_lifecycle(flat: DataFrame) -> DataFrame:
    """Counts and shares of pull requests opened, merged and closed, plus the merge rate."""
    prs = flat.filter(F.col("type") == "PullRequestEvent")
    c = {a: F.count_if(F.col("action") == a).alias(a) for a in PULL_REQUEST_ACTIONS}
    one = prs.agg(*c.values())
    denominator = F.col("opened") + F.col("merged") + F.col("closed")
    stacked = F.expr("stack(3, 'opened', opened, 'merged', merged, 'closed', closed) as (action, events)")
    return one.select(
        stacked,
        denominator.alias("_all"),
        _ratio(F.col("merged"), F.col("merged") + F.col("closed")).alias("merge_rate"),
    ).select(
        "action",
        F.col("events").cast("bigint").alias("events"),
        _ratio(F.col("events"), F.col("_all")).alias("share"),
        "merge_rate",
    )


def issue_resolution(flat: DataFrame) -> DataFrame:
    """Issues opened and closed, with the close rate closed / opened."""
    issues = flat.filter(F.col("type") == "IssuesEvent")
    one = issues.agg(
        F.count_if(F.col("action") == "opened").alias("opened"),
        F.count_if(F.col("action") == "closed").alias("closed"),
    )
    return one.select(
        F.col("opened").cast("bigint"), F.col("closed").cast("bigint"),
        _ratio(F.col("closed"), F.col("opened")).alias("close_rate"),
    )


def humans_vs_bots(flat: DataFrame) -> DataFrame:
    """Event count and share of human developers versus automation and bots."""
    counts = flat.groupBy("actor_type").agg(F.count(F.lit(1)).alias("events"))
    return counts.select(
        "actor_type", "events", _ratio(F.col("events"), F.sum("events").over(Window.partitionBy())).alias("share")
    )


def top_bots(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active automation logins."""
    return top_k(flat.filter(F.col("actor_type") == BOTS), "actor_login", k)


#: The dashboard's charts in catalogue order.
CHARTS = {
    "total_events_trend": total_events_trend,
    "activity_heatmap": activity_heatmap,
    "events_by_type": events_by_type,
    "hourly_volume_top_types": hourly_volume_top_types,
    "top_repositories": top_repositories,
    "top_developers": top_developers,
    "top_organizations": top_organizations,
    "event_type_share": event_type_share,
    "recent_events": recent_events,
    "trending_repositories": trending_repositories,
    "most_forked_repositories": most_forked_repositories,
    "pull_request_lifecycle": pull_request_lifecycle,
    "issue_resolution": issue_resolution,
    "humans_vs_bots": humans_vs_bots,
    "top_bots": top_bots,
}
