"""How events follow each other: open spells of pull requests and issues, repository names, returning developers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.actors import HUMANS
from tidewater.functions.time import event_time
from tidewater.operators.sequences import with_previous, with_running_count

#: Actions that open or end an item, in the order in which they apply at one instant.
OPENING, CLOSED, MERGED = 0, 1, 2


def item_actions(events: DataFrame) -> DataFrame:
    """Opening and ending actions of pull requests and issues: kind, item_id, time, day, step; each once."""
    pull = F.col("type") == "PullRequestEvent"
    action = F.col("payload.action")
    step = (
        F.when(action.isin("opened", "reopened"), OPENING).when(action == "closed", CLOSED).when(pull & (action == "merged"), MERGED)
    )
    found = events.filter(F.col("type").isin("PullRequestEvent", "IssuesEvent")).select(
        F.when(pull, "pull_request").otherwise("issue").alias("kind"),
        F.when(pull, F.col("payload.pull_request.id")).otherwise(F.col("payload.issue.id")).alias("item_id"),
        event_time(F.col("created_at")).alias("time"), step.alias("step"),
    )
    return found.dropna().distinct().withColumn("day", F.to_date("time"))


def resolution_times(events: DataFrame) -> DataFrame:
    """Per pull request and issue: when it first opened, its open spells, their total length and its present state.

    An item is open after an opening action and not after an ending one.  A
    spell starts when an item that is not open opens; the first ending action
    after it ends it.  Repeated events change nothing.
    """
    keys = ["kind", "item_id"]
    steps = with_previous(item_actions(events), keys, "day", ["time", "step"], "step")
    opening = F.col("step") == OPENING
    was_open = F.coalesce(F.col("previous_step") == OPENING, F.lit(False))
    items = steps.groupBy(*keys).agg(
        F.min(F.when(opening & ~was_open, F.col("time"))).alias("opened_at"),
        F.count_if(opening & ~was_open).alias("spells"),
        F.count_if(~opening & was_open).alias("ended"),
        F.sum(F.when(~opening & was_open, F.unix_micros("time"))).alias("ends"),
        F.sum(F.when(opening & ~was_open, F.unix_micros("time"))).alias("starts"),
        F.max(F.when(opening & ~was_open, F.unix_micros("time"))).alias("newest"),
        F.max_by("step", F.struct("time", "step")).alias("last"),
    )
    running = F.when(F.col("last") == OPENING, F.col("newest")).otherwise(0)
    length = (F.col("ends") - F.col("starts") + running) / 1e6
    state = F.element_at(F.array(*map(F.lit, ("open", "closed", "merged"))), F.col("last") + 1)
    return items.select(*keys, "opened_at", "spells", F.when(F.col("ended") > 0, length).alias("open_seconds"), state.alias("state"))


def median_resolution(items: DataFrame) -> DataFrame:
    """Median ``open_seconds`` of each kind and state, from a bounded sketch."""
    return items.groupBy("kind", "state").agg(F.percentile_approx("open_seconds", 0.5, 10_000).alias("median_seconds"))


def name_history(events: DataFrame) -> DataFrame:
    """Periods in which a repository, told by its id, kept one name.

    Rows follow by time, at one instant by name.  ``valid_to`` is when the next
    name began, null for the present one, which ``current_name`` repeats.
    """
    order = ["time", "repo_name"]
    rows = events.select(
        F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"), event_time(F.col("created_at")).alias("time")
    ).dropna()
    counted = rows.groupBy("repo_id", *order).agg(F.count(F.lit(1)).alias("events")).withColumn("day", F.to_date("time"))
    named = with_previous(counted, ["repo_id"], "day", order, "repo_name")
    new = ~F.col("repo_name").eqNullSafe(F.col("previous_repo_name"))
    numbered = with_running_count(named, ["repo_id"], "day", order, new, "period")
    periods = numbered.groupBy("repo_id", "period").agg(
        F.first("repo_name").alias("repo_name"), F.min("time").alias("valid_from"), F.sum("events").alias("events")
    )
    later = Window.partitionBy("repo_id").orderBy("period")
    return periods.select(
        "repo_id", "repo_name", "valid_from", F.lead("valid_from").over(later).alias("valid_to"), "events",
        F.last("repo_name").over(later.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("current_name"),
    )


def developer_retention(flat: DataFrame) -> DataFrame:
    """For each day's new human developers, how many of them act on each later day."""
    active = flat.filter((F.col("actor_type") == HUMANS) & F.col("actor_login").isNotNull() & F.col("event_date").isNotNull())
    days = active.select("actor_login", F.col("event_date").alias("day")).distinct()
    since = days.withColumn("first_day", F.min("day").over(Window.partitionBy("actor_login")))
    counts = since.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("developers"))
    newcomers = F.max(F.when(F.col("day") == F.col("first_day"), F.col("developers"))).over(Window.partitionBy("first_day"))
    found = counts.withColumn("newcomers", newcomers)
    return found.select("first_day", "day", "newcomers", "developers", (F.col("developers") / F.col("newcomers")).alias("share"))
