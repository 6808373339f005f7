"""Keyed mutation: newest version per key, upserts, row rewrites, key deletes and erasure.

Version order, used everywhere a key has several versions: the greater
``created_at`` text wins and a null one is lowest; on equal ``created_at`` the
later commit wins, so an incoming row beats a stored one; rows that tie on
both are ordered by a hash of the whole row so reruns pick the same winner.
Rows with a null key are never merged, dropped or deduplicated.

The newest-per-key filter is ``row_number() == 1`` over the key, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle: each task keeps
one row per key, so a key holding a large share of the rows does not flood
one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.schema import COMMIT_COL, EVENT_DATE, KEY, OP, ORDERING

TIE = "_tie"


def row_hash(df: DataFrame) -> Column:
    """A deterministic 64-bit hash of a row's content, the last tie-breaker between versions.

    Columns that only label rows (derived, or named with a leading underscore)
    are left out, so the live table and its history pick the same version.
    """
    return F.xxhash64(*[F.col(c) for c in df.columns if c not in (OP, EVENT_DATE) and not c.startswith("_")])


def version_order(commit_col: str | None = COMMIT_COL, ordering: str = ORDERING) -> list[Column]:
    """Sort expressions that put the winning version of a key first."""
    order = [F.col(ordering).desc_nulls_last()]
    if commit_col is not None:
        order.append(F.col(commit_col).desc_nulls_last())
    order.append(F.col(TIE).desc())
    return order


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    commit_col: str | None = COMMIT_COL,
    ordering: str = ORDERING,
) -> DataFrame:
    """One row per key (the winning version); rows with any null key pass through untouched."""
    keys = list(keys)
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    keyed = df.filter(has_keys).withColumn(TIE, row_hash(df))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*version_order(commit_col, ordering)))
    winners = keyed.withColumn("_rn", rank).filter(F.col("_rn") == 1).drop("_rn", TIE)
    return winners.unionByName(df.filter(~has_keys))


def dedupe_latest(batches: DataFrame, batch_col: str | None = None, key: str = KEY) -> DataFrame:
    """Newest version per key within each batch (``batch_col``), null-key rows kept as written."""
    keys = [batch_col, key] if batch_col else [key]
    return latest_per_key(batches, keys=keys, commit_col=None)


def upsert(current: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """The table after keyed upserts: the winning version of every key among both sides.

    Both frames carry ``commit_time`` (incoming rows: the commit that writes
    them) and share one schema.  Keys may move between partitions; stored keys
    that occur twice collapse to one winner.
    """
    return latest_per_key(current.unionByName(incoming), keys=[key])


def update_rows(current: DataFrame, ids: DataFrame, created_at: str, commit: str, key: str = KEY) -> DataFrame:
    """Rewrite selected rows: rows whose key is in ``ids`` get ``created_at`` and ``commit``.

    A row is rewritten only when the new time is not lower than its own (a null
    time is lowest); every other row and field is unchanged and the row count
    stays the same.  Returns the rows with a boolean ``_changed`` column.
    """
    wanted = ids.select(F.col(key).alias("_want")).filter(F.col("_want").isNotNull()).distinct()
    marked = current.join(wanted, current[key] == wanted["_want"], "left").withColumn(
        "_changed",
        F.col("_want").isNotNull() & (F.col(ORDERING).isNull() | (F.lit(created_at) >= F.col(ORDERING))),
    ).drop("_want")
    return (
        marked.withColumn(ORDERING, F.when(F.col("_changed"), F.lit(created_at)).otherwise(F.col(ORDERING)))
        .withColumn(COMMIT_COL, F.when(F.col("_changed"), F.lit(commit)).otherwise(F.col(COMMIT_COL)))
    )


def delete_keys(current: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Rows whose key is not named by ``keys``; any other column of ``keys`` (type, time) is ignored."""
    wanted = keys.select(F.col(key).alias("_del")).filter(F.col("_del").isNotNull()).distinct()
    return current.join(wanted, current[key] == wanted["_del"], "left_anti")


def erase_logins(rows: DataFrame, requests: DataFrame, login_col: str = "actor.login") -> DataFrame:
    """Rows whose actor login is not requested for erasure (exact text; null logins match nothing)."""
    wanted = requests.select(F.col("login").alias("_erase")).filter(F.col("_erase").isNotNull()).distinct()
    return rows.join(wanted, F.col(login_col) == wanted["_erase"], "left_anti")


def erased_rows(rows: DataFrame, requests: DataFrame, login_col: str = "actor.login") -> DataFrame:
    """Rows whose actor login is requested for erasure."""
    wanted = requests.select(F.col("login").alias("_erase")).filter(F.col("_erase").isNotNull()).distinct()
    return rows.join(wanted, F.col(login_col) == wanted["_erase"], "left_semi")


def erasure_report(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Per erasure request, the number of rows its login erases (0 for unknown or null logins).

    Rows are counted per login first (a partial aggregate), so only one row per
    requested login meets the request list, however many events it has.
    """
    wanted = requests.select(F.col("login").alias("_login")).filter(F.col("_login").isNotNull()).distinct()
    counts = (
        rows.select(F.col("actor.login").alias("_login"))
        .join(wanted, "_login", "left_semi")
        .groupBy("_login")
        .agg(F.count(F.lit(1)).alias("erased_rows"))
    )
    joined = requests.join(counts, requests["login"] == counts["_login"], "left")
    return joined.select("request_id", "login", F.coalesce(F.col("erased_rows"), F.lit(0)).cast("bigint").alias("erased_rows"))
