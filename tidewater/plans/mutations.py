"""Keyed mutation jobs: upserts, row updates, key deletes and erasure, persisted as commits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import commit_instant, utc_value
from tidewater.operators import merge
from tidewater.operators.history import newest_commit
from tidewater.operators.lookups import sample_events
from tidewater.plans.common import after, batch_commits, parse_commit, replay, stored_table
from tidewater.schema import BATCH_COMMIT_COL, COMMIT_COL, EVENT_DATE
from tidewater.sources.dataset import read_table
from tidewater.sources.table import EventTable

def upsert_columns() -> list:
    """Columns reported for an upserted table."""
    return [
        "id", "type", "created_at", COMMIT_COL,
        F.col("actor.login").alias("actor_login"),
        F.col("payload.action").alias("action"),
        F.col("payload.number").cast("bigint").alias("number"),
    ]


def dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of each key within each incoming batch; null-key rows kept as written."""
    batches = read_table(spark, root, "event_batches")
    latest = merge.dedupe_latest(batches, batch_col=BATCH_COMMIT_COL)
    return latest.select(
        BATCH_COMMIT_COL, "id", "type", "created_at",
        F.col("actor.login").alias("actor_login"), F.col("payload.action").alias("action"),
    )


def upserted_table(spark: SparkSession, root: str, commits: Iterable[str] | None = None) -> EventTable:
    """The stored table after applying incoming batches as upserts, one commit per batch, in order."""
    batches = read_table(spark, root, "event_batches")
    table = stored_table(spark, root, "upsert")
    for commit in commits if commits is not None else batch_commits(batches):
        table.upsert(batches.filter(F.col(BATCH_COMMIT_COL) == commit).drop(BATCH_COMMIT_COL), commit, publish=False)
    table.publish()
    return table


def upsert_batches(spark: SparkSession, root: str) -> DataFrame:
    """Apply every incoming batch in commit order as keyed upserts; newer versions win."""
    return upserted_table(spark, root).read().select(*upsert_columns())


def apply_changes(spark: SparkSession, root: str, commit: str | None = None) -> DataFrame:
    """Persist the first (or the given) batch's upsert, rewriting only the partitions it changes."""
    commit = commit or batch_commits(read_table(spark, root, "event_batches"))[0]
    return upserted_table(spark, root, [commit]).read().select("id", "type", "created_at", COMMIT_COL)


def reapply_batch(spark: SparkSession, root: str, commit: str | None = None) -> DataFrame:
    """Apply a batch, then apply it again under the same commit: the replay changes nothing."""
    commit = commit or batch_commits(read_table(spark, root, "event_batches"))[0]
    return upserted_table(spark, root, [commit, commit]).read().select("id", "type", "created_at", COMMIT_COL)


def update_where(
    spark: SparkSession,
    root: str,
    ids: Iterable[str] | None = None,
    created_at: str | None = None,
    commit: str | None = None,
) -> DataFrame:
    """Move chosen events to a new ``created_at`` as one new commit; the row count is unchanged.

    By default one pull-request or issue event is picked (as the mutation demo
    does), the commit is one hour after the newest stored commit, and the new
    time is that commit's instant.
    """
    table = stored_table(spark, root, "update")
    current = table.read()
    commit = commit or after(newest_commit(current))
    created_at = created_at or parse_commit(commit).strftime("%Y-%m-%dT%H:%M:%SZ")
    wanted = (
        spark.createDataFrame([(i,) for i in ids], "id string")
        if ids is not None
        else sample_events(current, ("PullRequestEvent", "IssuesEvent"), 1).select("id")
    )
    table.update(wanted, created_at, commit)
    return table.read().select("id", "type", "created_at", COMMIT_COL)


def delete_keys(spark: SparkSession, root: str, commit: str | None = None) -> DataFrame:
    """Remove stored rows named by the delete table: one commit (or all, in order), keys matched by id only."""
    deletes = read_table(spark, root, "event_deletes")
    table = stored_table(spark, root, "delete")
    for c in [commit] if commit else batch_commits(deletes):
        table.delete(deletes.filter(F.col(BATCH_COMMIT_COL) == c), c)
    return table.read().select("id", "type", "created_at", COMMIT_COL)


def _erasure_commit(table: EventTable, requests: DataFrame) -> str:
    """A commit instant after the newest stored commit and the newest request."""
    newest_request = utc_value(requests, F.max("requested_at"))
    candidates = [after(newest_commit(table.read()), dt.timedelta(milliseconds=1))]
    if newest_request is not None:
        candidates.append(commit_instant(newest_request))
    return max(candidates)


def erase_actor(spark: SparkSession, root: str) -> DataFrame:
    """Right to erasure: delete every stored event of the requested logins, live table and history."""
    requests = read_table(spark, root, "erasure_requests")
    table = stored_table(spark, root, "erase")
    table.erase(requests, _erasure_commit(table, requests))
    return table.read().select("id", "type", F.col("actor.login").alias("actor_login"), COMMIT_COL)


def erasure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per erasure request, the number of stored events it erases."""
    return merge.erasure_report(read_table(spark, root, "activity"), read_table(spark, root, "erasure_requests"))


def replay_commits(spark: SparkSession, root: str) -> DataFrame:
    """Apply all upsert and delete commits in order, keeping history for time travel."""
    table = replay(stored_table(spark, root, "replay"), spark, root)
    return table.read().select("id", "type", "created_at", COMMIT_COL)


def upsert_by_date(spark: SparkSession, root: str) -> DataFrame:
    """All upsert and delete commits applied to a table kept by UTC event day, where a commit rewrites few days."""
    table = replay(stored_table(spark, root, "by-day", EVENT_DATE), spark, root)
    return table.read().select("id", "type", "created_at", COMMIT_COL, EVENT_DATE)
