"""Lifecycles, names, stored summaries and schema drift against plain-Python versions."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.operators import drift, lifecycles, summaries
from tidewater.operators.flat import events_flat
from tidewater.operators.history import snapshot_as_of
from tidewater.plans import reports
from tidewater.plans.common import commit_sequence, replay, stored_table
from tidewater.session import fresh_dir
from tidewater.sources.dataset import read_table


def walk(actions):
    """opened_at, spells, open_seconds and state of one item's (time, rank, action)."""
    start, first, spells, total, state = None, None, 0, None, None
    for time, _, action in sorted(actions):
        opens = action in ("opened", "reopened")
        if opens and start is None:
            start, first, spells = time, first or time, spells + 1
        if not opens and start is not None:
            total, start = (total or 0) + (time - start).total_seconds(), None
        state = "open" if opens else action
    return first, spells, total, state


def test_resolution_times_equal_a_walk_over_each_item(spark):
    # Made-up actions over a few days and hours, so that many share an instant; some rows repeat.
    dice = random.Random(7)
    rank = {"opened": 0, "reopened": 0, "closed": 1, "merged": 2}
    rows, expected = [], defaultdict(set)
    for _ in range(900):
        pull, item, action = dice.random() < 0.5, dice.randrange(25), dice.choice(["opened", "reopened", "closed", "merged", "labeled", None])
        time = dt.datetime(2024, 3, dice.randint(1, 4), dice.randrange(0, 24, 6))
        record = Row(id=item)
        rows.append(("PullRequestEvent" if pull else "IssuesEvent", time.isoformat() + "Z", (action, record, record)))
        if action in rank and (pull or action != "merged"):
            expected["pull_request" if pull else "issue", item].add((time, rank[action], action))
    schema = "type string, created_at string, payload struct<action: string, issue: struct<id: long>, pull_request: struct<id: long>>"
    rows += rows[:50] + [("IssuesEvent", None, ("opened", Row(id=1), None)), ("IssuesEvent", "soon", ("opened", Row(id=1), None)), ("IssuesEvent", "2024-03-01T00:00:00Z", ("opened", None, None))]
    found = lifecycles.resolution_times(spark.createDataFrame(rows, schema)).withColumn("opened_at", F.col("opened_at").cast("string"))
    text = lambda time: time and str(time)
    assert {(r.kind, r.item_id): tuple(r)[2:] for r in found.collect()} == {k: (text(first), *rest) for k, v in expected.items() for first, *rest in [walk(v)]}


def test_hourly_counts_follow_commits_and_a_restore(spark):
    root = data_dir("odd")
    counts = lambda frame: {(str(r.hour), r.type): r.events for r in frame.collect()}
    table = stored_table(spark, root, "counted")
    summaries.refresh_hourly_counts(table)
    replay(table, spark, root, upkeep=summaries.refresh_hourly_counts)
    history, commits = table.history(), [c for c, _ in commit_sequence(spark, root)]
    recount = {c: counts(summaries.hourly_counts(snapshot_as_of(history, c))) for c in commits}
    for commit in commits:
        assert counts(summaries.counts_after(table, commit)) == recount[commit]
    table.restore(commits[2])
    assert counts(summaries.refresh_hourly_counts(table)) == recount[commits[2]]
    assert table.recorded(summaries.HOURLY)[-1] == commits[2]


@pytest.mark.parametrize("eps", [0.001, 0.05])
def test_top_lists_are_within_their_bounds(spark, eps):
    flat = events_flat(read_table(spark, data_dir("sf0.01"), "activity"))
    where = fresh_dir(spark, "daily-summaries")
    for days in ("= '2024-03-03'", "!= '2024-03-03'"):  # days are added one after the other
        reports.store_daily_summaries(read_table(spark, data_dir("sf0.01"), "activity").filter(f"to_date(try_cast(created_at as timestamp)) {days}"), where, eps)
    for first, last in (("2024-03-02", "2024-03-06"), ("2024-03-03", "2024-03-03"), ("2025-01-01", "2025-01-02")):
        found = defaultdict(dict)
        for row in summaries.top_lists(spark.read.parquet(where), first, last).collect():
            found[row.list][row.name] = row.events_estimate
        rows = flat.filter(F.col("event_date").between(first, last))
        for name, (column, counted) in summaries.LISTS.items():
            exact = Counter(r[0] for r in rows.filter(counted).select(column).collect() if r[0] is not None)
            slack = eps * sum(exact.values())
            tenth = exact.most_common(10)[9][1] if len(exact) >= 10 else 0
            assert len(found[name]) <= 10
            assert all(abs(events - exact[n]) <= slack and exact[n] >= tenth - 2 * slack for n, events in found[name].items())
            assert {n for n, events in exact.items() if events > tenth + 2 * slack} <= found[name].keys()


def test_drift_reports_every_path_and_type(spark):
    # Made-up archive lines; the last three are not one JSON object.
    lines = [
        {"id": "1", "payload": {"commits": [{"author": {"name": "ann"}}, {"author": None}], "size": 1.5}, "public": True},
        {"id": 2, "payload": [], "actor": {"login": None, "site_admin": False}, "a.b": {}}, {}, {"id": "1"},
    ]
    texts = [*map(json.dumps, lines), '{"id": ', "[1]", ""]
    found = drift.schema_drift(spark.createDataFrame([(t,) for t in texts], "line string")).collect()
    assert {tuple(r) for r in found} == {
        ("id", "string", 2, "declared"), ("id", "number", 1, "conflict"), ("payload", "object", 1, "declared"), ("payload", "array", 1, "conflict"),
        ("payload.commits", "array", 1, "undeclared"), ("payload.commits[]", "object", 1, "undeclared"),
        ("payload.commits[].author", "object", 1, "undeclared"), ("payload.commits[].author", "null", 1, "undeclared"),
        ("payload.commits[].author.name", "string", 1, "undeclared"), ("payload.size", "number", 1, "undeclared"), ("public", "boolean", 1, "declared"),
        ("actor", "object", 1, "declared"), ("actor.login", "null", 1, "declared"), ("actor.site_admin", "boolean", 1, "undeclared"), ("a.b", "object", 1, "undeclared"),
    }
