"""Change history: versions, delete markers, time travel and retention.

A history row is a version of a key written at its ``commit_time`` (``op`` =
``U``) or a key-only delete marker (``op`` = ``D``).  The snapshot after commit
C holds, per key, the winning version (see :mod:`tidewater.operators.merge`)
among the versions written after the key's last delete at or before C; rows
with a null key are always visible once written.

:func:`visibility` computes, in one pass partitioned by key, the commit range
over which each version is the visible one.  Time travel and both retention
rules are filters on those ranges, so none of them rebuilds one snapshot per
commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import to_utc
from tidewater.operators.matching import KeySet, repeated_keys
from tidewater.operators.merge import TIE, row_hash, version_order
from tidewater.schema import COMMIT_COL, KEY, OP, ORDERING

UPSERT = "U"
DELETE = "D"


def as_versions(rows: DataFrame) -> DataFrame:
    """Stored rows (with ``commit_time``) as upsert versions."""
    return rows.withColumn(OP, F.lit(UPSERT))


def delete_markers(keys: DataFrame, commit: str | None = None, commit_col: str = COMMIT_COL, key: str = KEY) -> DataFrame:
    """One key-only delete marker per distinct non-null key and commit."""
    commit_expr = F.lit(commit) if commit is not None else F.col(commit_col)
    return (
        keys.filter(F.col(key).isNotNull())
        .select(F.col(key).alias(key), commit_expr.alias(COMMIT_COL))
        .distinct()
        .withColumn(OP, F.lit(DELETE))
    )


def combine(*parts: DataFrame) -> DataFrame:
    """Union history parts by name; columns missing from a part (as in markers) read null."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def snapshot_as_of(history: DataFrame, commit: str, key: str = KEY) -> DataFrame:
    """The live rows right after ``commit``: one winning version per key plus every null-key row.

    A key deleted and written again is absent between the two commits.  Only
    rows of keys written more than once are moved and ranked.
    """
    upto = history.filter(F.col(COMMIT_COL) <= F.lit(commit))
    repeated = KeySet(repeated_keys(upto, key), key)
    return live_versions(repeated.within(upto), key).unionByName(repeated.outside(upto).filter(F.col(OP) == UPSERT).drop(OP))


def live_versions(versions: DataFrame, key: str) -> DataFrame:
    """The winning version of each key that was not deleted after it."""
    keyed = versions.withColumn(TIE, row_hash(versions))  # before any row is moved, so that unused columns need not be
    last_delete = F.max(F.when(F.col(OP) == DELETE, F.col(COMMIT_COL))).over(Window.partitionBy(key))
    alive = (
        keyed.withColumn("_last_delete", last_delete)
        .filter((F.col(OP) == UPSERT) & (F.col("_last_delete").isNull() | (F.col(COMMIT_COL) > F.col("_last_delete"))))
        .drop("_last_delete")
    )
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*version_order()))
    return alive.withColumn("_rn", rank).filter("_rn = 1").drop("_rn", TIE, OP)


def with_changes(rows: DataFrame, changes: DataFrame, changed: KeySet) -> DataFrame:
    """Live ``rows`` after the versions and delete markers of later commits; only rows of the ``changed`` keys are compared."""
    key = changed.key
    versions = as_versions(changed.within(rows)).unionByName(changes.filter(F.col(key).isNotNull()))
    added = changes.filter(F.col(key).isNull() & (F.col(OP) == UPSERT)).drop(OP)
    return changed.outside(rows).unionByName(live_versions(versions, key)).unionByName(added)


def visibility(history: DataFrame, key: str = KEY) -> DataFrame:
    """Annotate history rows with the commit range over which each version is visible.

    Adds ``ever_visible`` (the version was the winner right after its own
    commit, i.e. an upsert accepted it), ``visible_until`` (the first later
    commit at which a better version or a delete replaced it; null while it is
    live).  A version is identified by its key and commit: of several rows
    with the same key and commit only the best one is returned.  Delete
    markers are kept, one per key and commit.  Only rows of keys written more
    than once are moved and compared.
    """
    rank_key = F.struct(
        F.col(ORDERING).isNotNull().alias("_has"), F.col(ORDERING).alias("_at"), F.col(COMMIT_COL).alias("_c"),
        F.col(TIE).alias("_tie"),
    )
    repeated = KeySet(repeated_keys(history, key), key)
    keyed = repeated.within(history).withColumn(TIE, row_hash(history)).withColumn("_rank", rank_key)

    # Best row per key, commit and op.  row_number() == 1 is planned with a
    # partial limit before the shuffle, so a hot key is reduced map-side.
    per_commit = Window.partitionBy(key, COMMIT_COL, OP).orderBy(F.col("_rank").desc())
    ranked = keyed.withColumn("_rn", F.row_number().over(per_commit))
    reps = ranked.filter(F.col("_rn") == 1)

    by_key = Window.partitionBy(key).orderBy(COMMIT_COL)
    is_delete = F.col(OP) == DELETE
    with_epoch = reps.withColumn(
        "_epoch", F.max(F.when(is_delete, F.col(COMMIT_COL))).over(by_key.rangeBetween(Window.unboundedPreceding, 0))
    ).withColumn(
        "_next_delete", F.min(F.when(is_delete, F.col(COMMIT_COL))).over(by_key.rangeBetween(0, Window.unboundedFollowing))
    )
    by_epoch = Window.partitionBy(key, "_epoch").orderBy(COMMIT_COL)
    best = F.max(F.when(~is_delete, F.col("_rank"))).over(by_epoch.rangeBetween(Window.unboundedPreceding, 0))
    flagged = with_epoch.withColumn("ever_visible", ~is_delete & (F.col("_rank") == best))
    next_best = F.min(F.when(F.col("ever_visible"), F.col(COMMIT_COL))).over(by_epoch.rowsBetween(1, Window.unboundedFollowing))
    annotated = flagged.withColumn(
        "visible_until", F.when(F.col("ever_visible"), F.coalesce(next_best, F.col("_next_delete")))
    ).drop("_epoch", "_next_delete")

    single = (
        repeated.outside(history)
        .filter(F.col(key).isNotNull() | (F.col(OP) == UPSERT))
        .withColumn("ever_visible", F.col(OP) == UPSERT)
        .withColumn("visible_until", F.lit(None).cast("string"))
    )
    cols = history.columns + ["ever_visible", "visible_until"]
    return annotated.select(cols).unionByName(single.select(cols))


def changes_between(history: DataFrame, since: str, until: str, key: str = KEY) -> DataFrame:
    """Net changes from the table right after ``since`` to the table right after ``until``.

    One row per key that differs, with ``change`` (``insert``, ``update`` or
    ``delete``) and both versions as the structs ``old`` and ``new``; each row
    without a key written in between is an insert.  Only keys that a commit in
    between wrote or deleted are compared, so the rest of the history is
    neither ranked nor joined.
    """
    between = history.filter((F.col(COMMIT_COL) > F.lit(since)) & (F.col(COMMIT_COL) <= F.lit(until)))
    versions = KeySet(between, key).within(history)
    state = lambda commit, name: live_versions(versions.filter(F.col(COMMIT_COL) <= F.lit(commit)), key).select(key, F.struct("*").alias(name))
    both = state(since, "old").join(state(until, "new"), key, "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    same = F.col(f"old.{COMMIT_COL}").eqNullSafe(F.col(f"new.{COMMIT_COL}"))
    keyed = both.filter(~same).select(key, change.alias("change"), "old", "new")
    added = between.filter(F.col(key).isNull() & (F.col(OP) == UPSERT)).drop(OP)
    row = F.struct("*")
    return keyed.unionByName(added.select(key, F.lit("insert").alias("change"), F.lit(None).cast(keyed.schema["old"].dataType).alias("old"), row.alias("new")))


def retain_commits(annotated: DataFrame, commits: list[str], n: int = 5) -> DataFrame:
    """Versions that one of the last ``n`` commits can still see, or that those commits wrote.

    ``annotated`` comes from :func:`visibility` over accepted versions and
    delete markers.  Delete markers of retained commits stay.  Live rows
    always survive.
    """
    if not commits:
        return annotated.limit(0)
    oldest = sorted(commits)[-n:][0]
    written = F.col(COMMIT_COL) >= F.lit(oldest)
    visible = (F.col(OP) == UPSERT) & F.col("ever_visible") & (
        F.col("visible_until").isNull() | (F.col("visible_until") > F.lit(oldest))
    )
    return annotated.filter(written | visible)


def retain_hours(annotated: DataFrame, commits: list[str], now: dt.datetime | str, hours: int = 72) -> DataFrame:
    """Versions visible at any instant of the last ``hours`` hours, including the state at the cutoff.

    The state at the cutoff is the snapshot of the newest commit before it.
    Delete markers written after the cutoff stay; live rows always survive.
    """
    cutoff = to_utc(now) - dt.timedelta(hours=hours)
    cutoff_text = cutoff.strftime("%Y%m%d%H%M%S") + f"{cutoff.microsecond // 1000:03d}"
    before = [c for c in sorted(commits) if c < cutoff_text]
    after = [c for c in sorted(commits) if c >= cutoff_text]
    start = before[-1] if before else (after[0] if after else None)
    if start is None:
        return annotated.limit(0)
    markers = (F.col(OP) == DELETE) & (F.col(COMMIT_COL) >= F.lit(cutoff_text))
    upsert = (F.col(OP) == UPSERT) & F.col("ever_visible")
    seen = (F.col(COMMIT_COL) >= F.lit(start)) | F.col("visible_until").isNull() | (F.col("visible_until") > F.lit(start))
    return annotated.filter(markers | (upsert & seen))


def newest_commit(rows: DataFrame) -> str:
    """The greatest ``commit_time``; raises on an empty table."""
    value = rows.agg(F.max(COMMIT_COL)).first()[0]
    if value is None:
        raise RuntimeError("the table has no commit: it is empty")
    return value


def list_commits(rows: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest commit instants that still have live rows, newest first, with positions."""
    newest = rows.select(COMMIT_COL).distinct().orderBy(F.desc(COMMIT_COL)).limit(n)
    return newest.select(
        F.row_number().over(Window.orderBy(F.desc(COMMIT_COL))).cast("int").alias("position"), COMMIT_COL
    )


def rows_per_commit(rows: DataFrame) -> DataFrame:
    """Live row count per commit, newest commit first."""
    return rows.groupBy(COMMIT_COL).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc(COMMIT_COL))
