"""Time travel and history retention jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import history as h
from tidewater.operators.merge import erase_logins
from tidewater.plans.common import after, candidate_history, commit_sequence, parse_commit, replay, stored_table
from tidewater.schema import COMMIT_COL, EVENT_FIELDS
from tidewater.sources.dataset import read_table
from tidewater.sources.table import EventTable

log = logging.getLogger(__name__)


def snapshot_as_of(spark: SparkSession, root: str, commit: str | None = None) -> DataFrame:
    """The table right after ``commit`` (default: the last commit but one of the incoming sequence)."""
    if commit is None:
        sequence = [c for c, _ in commit_sequence(spark, root)]
        commit = sequence[-2] if len(sequence) > 1 else sequence[-1]
    snap = h.snapshot_as_of(candidate_history(spark, root), commit)
    return snap.select("id", "type", "created_at", COMMIT_COL)


def accepted_history(spark: SparkSession, root: str) -> DataFrame:
    """The history the commits write: stored versions, accepted incoming versions, delete markers."""
    annotated = h.visibility(candidate_history(spark, root))
    return annotated.filter(F.col("_stored") | F.col("ever_visible") | (F.col(h.OP) == h.DELETE))


def _commits(spark: SparkSession, root: str) -> list[str]:
    stored = [r[0] for r in read_table(spark, root, "activity").select(COMMIT_COL).distinct().collect()]
    return sorted(set(stored) | {c for c, _ in commit_sequence(spark, root)})


def _rewritten(spark: SparkSession, root: str, kept: DataFrame, erased: DataFrame | None = None) -> DataFrame:
    """Replace a stored table's history with ``kept`` and read it back; ``erased`` logins leave the live table as well."""
    table = stored_table(spark, root, "retained")
    if erased is not None:
        table.erase(erased, after(table.commits()[-1]))
    table.rewrite_history(kept.select(*EVENT_FIELDS, COMMIT_COL, h.OP))
    return table.history()


def retain_commits(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Versions that one of the last ``n`` commits can see or wrote; delete markers of those commits."""
    kept = h.retain_commits(accepted_history(spark, root), _commits(spark, root), n)
    return _rewritten(spark, root, kept).select("id", COMMIT_COL, h.OP)


def retain_hours(spark: SparkSession, root: str, now: dt.datetime | str | None = None, hours: int = 72) -> DataFrame:
    """Versions visible at any instant of the last ``hours`` (default: ending at the newest commit)."""
    commits = _commits(spark, root)
    now = now if now is not None else parse_commit(commits[-1])
    kept = h.retain_hours(accepted_history(spark, root), commits, now, hours)
    return _rewritten(spark, root, kept).select("id", COMMIT_COL, h.OP)


def erase_from_history(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Retained versions without any row of the requested logins; delete markers stay."""
    kept = h.retain_commits(accepted_history(spark, root), _commits(spark, root), n)
    requests = read_table(spark, root, "erasure_requests")
    clean = erase_logins(kept, requests)
    return _rewritten(spark, root, clean, requests).select("id", COMMIT_COL, h.OP, F.col("actor.login").alias("actor_login"))


def changes_between_commits(spark: SparkSession, root: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Net row changes between two commits (default: the first and the last of the incoming sequence)."""
    sequence = [c for c, _ in commit_sequence(spark, root)]
    changes = h.changes_between(candidate_history(spark, root).drop("_stored"), since or sequence[0], until or sequence[-1])
    return changes.select(
        "id", "change", "new.type", F.col("old.type").alias("previous_type"), "new.created_at", f"new.{COMMIT_COL}",
        F.col("new.actor.login").alias("actor_login"),
    )


def restore_table(spark: SparkSession, root: str, commit: str | None = None) -> DataFrame:
    """Apply all commits, then go back to the table right after ``commit`` (default: the last but one)."""
    table = replay(stored_table(spark, root, "restore"), spark, root)
    table.restore(commit or table.commits()[-2])
    return table.read().select(
        "id", "type", "created_at", COMMIT_COL, F.col("actor.login").alias("actor_login"), F.col("payload.action").alias("action"),
        F.col("payload.number").cast("bigint").alias("number"), F.col("payload.pull_request.merged").alias("merged"),
    )


def maintain(table: EventTable, retained: int = 5, merge_every: int = 4) -> None:
    """Upkeep after a commit: keep ``retained`` commits readable, merge small files, delete superseded ones."""
    table.retain(retained)
    table.compact(every=merge_every)
    log.info("%s: deleted %d files of %d bytes", table.name, *table.purge())


def maintain_table(spark: SparkSession, root: str, retained: int = 5, merge_every: int = 4) -> DataFrame:
    """Apply all commits, each followed by upkeep, and count the rows of every snapshot that is still readable."""
    table = replay(stored_table(spark, root, "upkeep"), spark, root, upkeep=lambda t: maintain(t, retained, merge_every))
    history = table.history()
    own = F.count_if(F.col(COMMIT_COL) == F.col("commit"))
    counts = [
        h.snapshot_as_of(history, commit).withColumn("commit", F.lit(commit)).agg(
            F.lit(commit).alias(COMMIT_COL), F.count("*").alias("snapshot_rows"), own.alias("written_rows")
        )
        for commit in table.commits()[-retained:]
    ]
    return h.combine(*counts)
