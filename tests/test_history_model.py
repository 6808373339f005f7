"""Keyed upserts, deletes, time travel and retention against the plain-Python commit model."""

import pytest

from tests.conftest import data_dir
from tests.simulate import load, replay
from tidewater.plans import history, mutations


def _keyed(df):
    return sorted((r.id, r.created_at, r.commit_time) for r in df.filter("id is not null").collect())


def _row_key(row):
    return tuple((v is None, v or "") for v in row)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_replay_commits_matches_model(spark, dataset):
    root = data_dir(dataset)
    model = replay(root)
    got = mutations.replay_commits(spark, root)
    assert _keyed(got) == model.snapshot()
    assert got.filter("id is null").count() == len(model.nulls)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_snapshot_as_of_every_incoming_commit(spark, dataset):
    root = data_dir(dataset)
    commits = sorted(set(load(root, "event_batches")["batch_commit"]) | set(load(root, "event_deletes")["batch_commit"]))
    for commit in commits:
        model = replay(root, until=commit)
        got = history.snapshot_as_of(spark, root, commit)
        assert _keyed(got) == model.snapshot(), commit


def test_upsert_batches_matches_model_without_deletes(spark):
    root = data_dir("sf0.01")
    activity = load(root, "activity")
    batches = load(root, "event_batches")
    from tests.simulate import Model

    model = Model()
    steps = [(c, True) for c in activity["commit_time"].unique()] + [(c, False) for c in batches["batch_commit"].unique()]
    for commit, stored in sorted(steps):
        src = activity[activity["commit_time"] == commit] if stored else batches[batches["batch_commit"] == commit]
        model.upsert([(i if isinstance(i, str) else None, c if isinstance(c, str) else None)
                      for i, c in zip(src["id"], src["created_at"])], commit, stored)
    got = mutations.upsert_batches(spark, root)
    assert _keyed(got) == model.snapshot()
    assert got.filter("id is null").count() == len(model.nulls)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_retain_commits_keeps_what_retained_commits_see_or_wrote(spark, dataset):
    root = data_dir(dataset)
    model = replay(root)
    commits = sorted(model.visible_at)
    retained = commits[-5:]
    want = set()
    for c in retained:
        want |= {(i, v, "U") for i, v in model.visible_at[c]}
    want |= {(i, c, op) for i, c, op in model.accepted if c >= retained[0] and i is not None}
    got = history.retain_commits(spark, root).collect()
    assert {(r.id, r.commit_time, r.op) for r in got if r.id is not None} == want
    assert sum(1 for r in got if r.id is None) == len(model.nulls)


def test_reapply_batch_equals_single_apply(spark):
    root = data_dir("sf0.01")
    once = sorted((tuple(r) for r in mutations.apply_changes(spark, root).collect()), key=_row_key)
    twice = sorted((tuple(r) for r in mutations.reapply_batch(spark, root).collect()), key=_row_key)
    assert once == twice
