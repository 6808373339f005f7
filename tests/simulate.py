"""A plain-Python model of the table's commits, used as a brute-force check of the Spark jobs.

It applies commits one at a time to a dict of live versions, exactly as the
version order describes, and records what every commit made visible.
"""

from __future__ import annotations

import os

import pandas as pd


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _rank(created_at, commit):
    return (created_at is not None, created_at or "", commit)


class Model:
    def __init__(self):
        self.live: dict[str, tuple] = {}  # id -> (created_at, commit)
        self.nulls: list[tuple] = []  # (None, created_at, commit)
        self.visible_at: dict[str, set] = {}
        self.accepted: list[tuple] = []  # (id, commit, op)

    def upsert(self, rows: list[tuple], commit: str, stored: bool) -> None:
        """rows: (id, created_at) of one commit."""
        for rid, created in rows:
            if rid is None:
                self.nulls.append((None, created, commit))
                self.accepted.append((None, commit, "U"))
                continue
            cur = self.live.get(rid)
            if cur is None or _rank(created, commit) >= _rank(*cur):
                self.live[rid] = (created, commit)
        written = {rid for rid, _ in rows if rid is not None}
        for rid in written:
            if stored or self.live[rid][1] == commit:
                self.accepted.append((rid, commit, "U"))
        self.visible_at[commit] = {(k, v[1]) for k, v in self.live.items()}

    def delete(self, ids: set, commit: str) -> None:
        for rid in ids:
            self.live.pop(rid, None)
            self.accepted.append((rid, commit, "D"))
        self.visible_at[commit] = {(k, v[1]) for k, v in self.live.items()}

    def snapshot(self) -> list[tuple]:
        return sorted((k, v[0], v[1]) for k, v in self.live.items())


def replay(root: str, until: str | None = None) -> Model:
    activity = load(root, "activity")
    batches = load(root, "event_batches")
    deletes = load(root, "event_deletes")
    steps = [(c, "stored") for c in activity["commit_time"].unique()]
    steps += [(c, "upsert") for c in batches["batch_commit"].unique()]
    steps += [(c, "delete") for c in deletes["batch_commit"].unique()]
    model = Model()
    for commit, kind in sorted(steps):
        if until is not None and commit > until:
            break
        if kind == "delete":
            ids = set(deletes.loc[deletes["batch_commit"] == commit, "id"].dropna())
            model.delete(ids, commit)
            continue
        src = activity[activity["commit_time"] == commit] if kind == "stored" else batches[batches["batch_commit"] == commit]
        rows = [(None if pd.isna(i) else i, None if pd.isna(c) else c) for i, c in zip(src["id"], src["created_at"])]
        model.upsert(rows, commit, stored=kind == "stored")
    return model
