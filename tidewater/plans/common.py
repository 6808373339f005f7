"""Helpers shared by the jobs: loading the activity tables, commit instants and default run times."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import commit_instant
from tidewater.operators.evolution import conform, evolve_schema
from tidewater.operators.history import as_versions, combine, delete_markers
from tidewater.schema import BATCH_COMMIT_COL, COMMIT_COL, EVENT_FIELDS, PARTITION, stored_schema
from tidewater.sources.dataset import read_table
from tidewater.sources.table import EventTable
from tidewater.session import fresh_dir


def parse_commit(commit: str) -> dt.datetime:
    """Naive UTC datetime of a ``yyyyMMddHHmmssSSS`` commit instant."""
    return dt.datetime.strptime(commit[:14], "%Y%m%d%H%M%S") + dt.timedelta(milliseconds=int(commit[14:17] or 0))


def after(commit: str, delta: dt.timedelta = dt.timedelta(hours=1)) -> str:
    """A commit instant ``delta`` later than ``commit``."""
    return commit_instant(parse_commit(commit) + delta)


def content_schema(df: DataFrame):
    from pyspark.sql import types as T

    return T.StructType([df.schema[c] for c in EVENT_FIELDS if c in df.columns])


def batch_commits(df: DataFrame) -> list[str]:
    """Distinct ``batch_commit`` values, ascending (one short row per commit)."""
    return [r[0] for r in df.select(BATCH_COMMIT_COL).distinct().orderBy(BATCH_COMMIT_COL).collect()]


def evolved_inputs(activity: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows and incoming batches conformed to one evolved schema (batches keep ``batch_commit``)."""
    target = evolve_schema(content_schema(activity), content_schema(batches))
    stored = conform(activity, stored_schema(target))
    incoming = conform(batches.withColumnRenamed(BATCH_COMMIT_COL, COMMIT_COL), stored_schema(target))
    return stored, incoming


def candidate_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions the commits could write: stored rows, every batch row, delete markers.

    ``_stored`` marks rows that were already stored.  A batch row is accepted
    only if it wins at its commit (see ``visibility``); snapshots do not need
    that distinction, because a rejected row never wins.
    """
    activity = read_table(spark, root, "activity")
    batches = read_table(spark, root, "event_batches")
    deletes = read_table(spark, root, "event_deletes")
    stored, incoming = evolved_inputs(activity, batches)
    return combine(
        as_versions(stored).withColumn("_stored", F.lit(True)),
        as_versions(incoming).withColumn("_stored", F.lit(False)),
        delete_markers(deletes, commit_col=BATCH_COMMIT_COL).withColumn("_stored", F.lit(False)),
    )


def commit_sequence(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """The upsert and delete commits of the incoming tables, ascending: (commit, 'upsert' | 'delete')."""
    ups = [(c, "upsert") for c in batch_commits(read_table(spark, root, "event_batches"))]
    dels = [(c, "delete") for c in batch_commits(read_table(spark, root, "event_deletes"))]
    return sorted(ups + dels)


def stored_table(spark: SparkSession, root: str, purpose: str, partition_by: str = PARTITION) -> EventTable:
    """A new catalog table holding the stored activity rows, in a fresh folder."""
    where = fresh_dir(spark, purpose)
    name = "events_" + where.rsplit("-", 1)[-1]
    return EventTable.create(spark, name, where, read_table(spark, root, "activity"), partition_by)


def replay(
    table: EventTable, spark: SparkSession, root: str, until: str | None = None, upkeep: Callable[[EventTable], object] | None = None
) -> EventTable:
    """Apply the incoming upsert and delete commits to ``table`` in order, up to ``until``, each followed by ``upkeep``; then publish them."""
    batches = read_table(spark, root, "event_batches")
    deletes = read_table(spark, root, "event_deletes")
    for commit, kind in commit_sequence(spark, root):
        if until is not None and commit > until:
            break
        if kind == "upsert":
            table.upsert(batches.filter(F.col(BATCH_COMMIT_COL) == commit).drop(BATCH_COMMIT_COL), commit, publish=False)
        else:
            table.delete(deletes.filter(F.col(BATCH_COMMIT_COL) == commit), commit, publish=False)
        if upkeep:
            upkeep(table)
    table.publish()
    return table
