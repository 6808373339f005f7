"""Results that leave a choice, or depend on commits, compared with the tables they come from."""

import datetime as dt
import json
from collections import Counter

import pytest

from tests import simulate
from tests.compare import duck, same
from tests.conftest import data_dir
from tests.test_recovery import FIRST, events, new_table
from tests.test_streaming import newest
from tidewater.plans import dashboard, expected_sql as sql, history, ingest, storage
from tidewater.session import fresh_dir
from tidewater.sources import archive

CHOICES = {
    "sample_events": (dashboard.sample_events, "SELECT id, type, created_at FROM activity WHERE type IN ('PullRequestEvent', 'IssuesEvent')", 1),
    "push_details": (dashboard.push_details, "SELECT id, payload.push_id, payload.ref, payload.head FROM activity WHERE type = 'PushEvent'", 5),
    "pull_request_branches": (
        dashboard.pull_request_branches,
        "SELECT id, payload.pull_request.number, payload.pull_request.head.ref, payload.pull_request.base.ref FROM activity WHERE type = 'PullRequestEvent'", 5,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHOICES)
def test_chosen_rows_are_rows_of_the_table(spark, name, folder):
    job, text, size = CHOICES[name]
    got, every = same(job(spark, data_dir(folder)), duck(data_dir(folder)), text)
    assert len(got) == min(size, len(every)) and not Counter(got) - Counter(every)
    assert len(job(spark, data_dir(folder), n=10**6).collect()) == len(every)


@pytest.mark.parametrize("controls, condition", [
    ({"start": "2024-03-04T00:00:00Z"}, "event_time >= '2024-03-04'"),
    ({"end": "2024-03-04T00:00:00Z"}, "event_time < '2024-03-04'"),
    ({"types": ["ForkEvent", "PushEvent"]}, "type IN ('ForkEvent', 'PushEvent')"),
    ({"start": "2024-03-03T12:00:00Z", "end": "2024-03-04T00:00:00Z", "types": ["PushEvent"]}, "event_time >= '2024-03-03 12:00' AND event_time < '2024-03-04' AND type = 'PushEvent'"),
])
def test_each_dashboard_control_filters(spark, controls, condition):
    root = data_dir("odd")
    got, want = same(dashboard.dashboard_filter(spark, root, **controls), duck(root), f"{sql.DASHBOARD_ROWS} WHERE {condition}")
    assert got == want and 0 < len(got) < len(simulate.load(root, "activity"))


def test_retained_hours_keep_what_was_visible(spark):
    root = data_dir("odd")
    model = simulate.replay(root)
    commits = sorted(model.visible_at)
    for hours in (30, 72):
        cutoff = (dt.datetime.strptime(commits[-1][:14], "%Y%m%d%H%M%S") - dt.timedelta(hours=hours)).strftime("%Y%m%d%H%M%S") + commits[-1][14:]
        seen = [c for c in commits if c >= cutoff] + [c for c in commits if c < cutoff][-1:]
        want = {(i, c, "U") for at in seen for i, c in model.visible_at[at]} | {(i, c, op) for i, c, op in model.accepted if op == "D" and c >= cutoff}
        found = history.retain_hours(spark, root, hours=hours).collect()
        assert {tuple(r) for r in found if r.id is not None} == want
        assert sum(r.id is None for r in found) == len(model.nulls)


def test_a_new_field_comes_from_the_winning_row(spark):
    root = data_dir("odd")
    given = {}
    for name, commit in (("activity", "commit_time"), ("event_batches", "batch_commit")):
        for row in simulate.load(root, name)[["id", commit, "payload"]].itertuples(index=False):
            payload = row[2] or {}
            number, merged = payload.get("number"), (payload.get("pull_request") or {}).get("merged")
            given.setdefault((row[0], row[1]), set()).add((None if number != number else number, merged))
    found = storage.evolve_add_field(spark, root).collect()
    assert all((r.number, r.merged) in given[r.id, r.commit_time] for r in found)
    assert any(r.merged is not None for r in found)


def test_a_rebuilt_table_holds_the_newest_version_of_each_line(spark):
    root = data_dir("odd")
    lines = simulate.load(root, "archive_lines")
    parsed, bad = [], set()
    for name, line in zip(lines["archive_file"], lines["line"]):
        try:
            parsed.append((name, json.loads(line)))
        except ValueError:
            bad.add(name)
    kept = [event for name, event in parsed if name not in bad]
    found = ingest.rebuild_from_raw(spark, root).collect()
    assert {r.id: r.created_at for r in found if r.id is not None} == {i: rank[1] or None for i, (rank, _) in newest(kept).items()}
    assert sum(r.id is None for r in found) == sum(event.get("id") is None for event in kept)


def test_staged_events_read_back_as_they_were(spark):
    # Made-up events around the edges of a window of 24 hours that ends at 10:59.
    times = ["2024-03-01T10:59:59Z", "2024-03-01T11:00:00Z", "2024-03-02T10:59:59.9Z", "2024-03-02T11:00:00Z", "2024-03-02T12:30:00+02:00", None, "soon"]
    rows = events(spark, [(str(i), "A", at, "ann") for i, at in enumerate(times)])
    chosen = archive.window_events(rows, "2024-03-02T13:20:00Z")
    assert {r.id: r.archive_file for r in chosen.collect()} == {"1": "2024-03-01-11.json.gz", "2": "2024-03-02-10.json.gz", "4": "2024-03-02-10.json.gz"}
    where = fresh_dir(spark, "staged")
    archive.stage_hourly(chosen, where)
    back = archive.read_staged_events(spark, where)
    assert sorted(map(repr, back.select(*chosen.columns).collect())) == sorted(map(repr, chosen.collect()))
