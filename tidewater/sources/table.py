"""The stored event table: keyed, partitioned Parquet with a change history, kept by Spark jobs.

Layout below the table's root folder:

* ``data/<tag>/<partition>=<value>/`` - partition contents written by one job.
  The catalog table ``<name>`` has one partition per value, each pointing at
  the folder that holds its current content.
* ``history-<tag>/commit_time=<C>/`` - the change history: the versions each
  commit accepted (``op`` = ``U``) and its key-only delete markers (``op`` =
  ``D``), registered as the catalog table ``<name>_history``.

A commit writes only the partitions it changes into a fresh folder, then
points those catalog partitions at it and drops partitions it emptied.
Untouched partitions keep their files, and a crashed job leaves the previous
content in place.  Superseded files stay until :meth:`EventTable.purge`.  One writer at a time is assumed.  The
commit's history partition is registered last, as the sign of completion: a
commit that broke off is not in the history, and running it again gives what
one clean run gives.

A commit may also enter the history alone (``publish=False``), which writes no
more than it changes.  Readers through :meth:`EventTable.read` see it at once;
:meth:`EventTable.publish` merges all such commits into the partitions together.

A catalog entry whose columns or files all change is built under a second name
and takes the old entry's place once it is complete.  If the job stops between
those two statements, the next use of the table finishes the change.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.evolution import conform, evolve_schema
from tidewater.functions.time import event_date
from tidewater.operators.history import UPSERT, as_versions, delete_markers, live_versions, snapshot_as_of, with_changes
from tidewater.operators.matching import KeySet, repeated_keys
from tidewater.operators.merge import TIE, erase_logins, erased_rows, latest_per_key, row_hash, update_rows, version_order
from tidewater.schema import COMMIT_COL, EVENT_DATE, EVENT_FIELDS, KEY, OP, ORDERING, PARTITION
from tidewater.session import open_partitions, use_utc

COMPACTED_AT = "tidewater.compacted_at"
#: ``true`` once no key has two live rows; upserts and deletes keep it so.  ``merge``: the next merge sees to it.
SINGLE_KEYS = "tidewater.single_keys"

#: The newest commit that the partitions hold, while later ones are in the history alone.
MERGED = "tidewater.merged"

#: Set on a new catalog entry once all its partitions are registered.
COMPLETE = "tidewater.complete"

#: Commits copy rows often, so small files matter more than the quickest writes.
CODEC = "zstd"

#: Name Spark uses for the folder and catalog partition of a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ddl_type(dt: T.DataType) -> str:
    """Spark SQL DDL of a type, with every nested field name quoted."""
    if isinstance(dt, T.StructType):
        return "struct<" + ",".join(f"`{f.name}`:{ddl_type(f.dataType)}" for f in dt.fields) + ">"
    if isinstance(dt, T.ArrayType):
        return f"array<{ddl_type(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"map<{ddl_type(dt.keyType)},{ddl_type(dt.valueType)}>"
    return dt.simpleString()


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {ddl_type(f.dataType)}" for f in schema.fields)


def _lit(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _plain(path: str) -> str:
    """A path without its scheme, to compare names from different sources."""
    return re.sub("^[a-z0-9]+:/*", "/", path)


def _folder(value: str | None) -> str:
    """Folder name Spark's writer gives a partition value (nulls go to the default partition)."""
    if value is None:
        return NULL_PARTITION
    escaped = "".join(f"%{ord(ch):02X}" if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 32 else ch for ch in value)
    return escaped


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: str) -> DataFrame:
    """Publish a partitioned Parquet folder as an external catalog table and register every partition.

    The schema is given, not inferred, so partition values keep their text
    type.  Re-running refreshes the entry.  Returns the table as read through
    the catalog, columns in ``schema`` order.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl_columns(schema)}) USING parquet "
        f"PARTITIONED BY (`{partition_by}`) LOCATION {_lit(path)}"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*[f.name for f in schema.fields])


class EventTable:
    """A keyed event table in the catalog, with its change history.

    ``name`` is the catalog name, ``root`` a folder that this table owns.
    ``partition_by`` is an event field or ``event_date``, the UTC day of the
    event, which is derived from ``created_at``; unreadable times share one folder.
    """

    #: Folders written by this process, by table root; `purge` removes nothing else.
    _written_here: dict[str, list[str]] = {}

    def __init__(self, spark: SparkSession, name: str, root: str, partition_by: str = PARTITION, key: str = KEY):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        self.key = key
        self._made = self._written_here.setdefault(self.root, [])
        use_utc(spark)

    # ------------------------------------------------------------------ catalog
    @property
    def history_name(self) -> str:
        return f"{self.name}_history"

    def _new_folder(self, what: str) -> str:
        folder = f"{self.root}/{what}-{uuid.uuid4().hex[:12]}"
        self._made.append(folder)
        return folder

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Rows with their partition column."""
        return rows.withColumn(EVENT_DATE, event_date(F.col(ORDERING))) if self.partition_by == EVENT_DATE else rows

    def _alter(self, statement: str) -> None:
        """Run one statement that changes the catalog."""
        self.spark.sql(statement)

    def _properties(self, name: str | None = None) -> dict[str, str]:
        return {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {name or self.name}").collect()}

    def _set_property(self, key: str, value: str, name: str | None = None) -> None:
        self._alter(f"ALTER TABLE {name or self.name} SET TBLPROPERTIES ({_lit(key)} = {_lit(value)})")

    def _create(
        self, name: str, schema: T.StructType, partition_col: str, location: str, partitions: dict | None = None,
        properties: dict[str, str] | None = None,
    ) -> None:
        """Put a new catalog entry in the place of ``name``: with the partitions found at ``location``, or those given."""
        cols = T.StructType([f for f in schema.fields if f.name != partition_col])
        part = [f for f in schema.fields if f.name == partition_col][0]
        following = f"{name}_next"
        self._alter(f"DROP TABLE IF EXISTS {following}")
        self._alter(
            f"CREATE TABLE {following} ({ddl_columns(cols)}, `{part.name}` {ddl_type(part.dataType)}) "
            f"USING parquet PARTITIONED BY (`{partition_col}`) LOCATION {_lit(location)}"
        )
        if partitions is None:
            self._alter(f"ALTER TABLE {following} RECOVER PARTITIONS")
        else:
            self._repoint(following, partition_col, partitions)
        for key, value in (properties or {}).items():
            self._set_property(key, value, following)
        self._set_property(COMPLETE, "true", following)
        self._settle(name)

    def _settle(self, name: str) -> str:
        """Finish a change of the catalog entry ``name`` that is complete but has not taken its place; returns ``name``."""
        following = f"{name}_next"
        if self.spark.catalog.tableExists(following) and COMPLETE in self._properties(following):
            self._alter(f"DROP TABLE IF EXISTS {name}")
            self._alter(f"ALTER TABLE {following} RENAME TO {name}")
        return name

    def _partitions(self, name: str) -> list[str | None]:
        rows = self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        values = [unquote(r[0].split("=", 1)[1]) for r in rows]
        return [None if v == NULL_PARTITION else v for v in values]

    def _location(self, name: str, column: str, value: str | None) -> str:
        spec = _lit(NULL_PARTITION if value is None else value)
        info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION (`{column}` = {spec})").collect()
        return [r[1] for r in info if r[0] == "Location"][0]

    def _spec(self, column: str, value: str | None) -> str:
        return f"PARTITION (`{column}` = {_lit(NULL_PARTITION if value is None else value)})"

    def _repoint(self, name: str, column: str, locations: dict) -> None:
        """Point partitions at new folders (value -> folder) or drop them (value -> None).

        A partition that exists changes its location in one statement, so it is
        never missing; the statements together are not atomic.
        """
        existing = set(self._partitions(name))
        drop = [v for v, loc in locations.items() if loc is None and v in existing]
        add = [(v, loc) for v, loc in locations.items() if loc is not None and v not in existing]
        for value, loc in locations.items():
            if loc is not None and value in existing:
                self._alter(f"ALTER TABLE {name} {self._spec(column, value)} SET LOCATION {_lit(loc)}")
        if drop:
            self._alter(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(self._spec(column, v) for v in drop))
        if add:
            self._alter(
                f"ALTER TABLE {name} ADD " + " ".join(f"{self._spec(column, v)} LOCATION {_lit(loc)}" for v, loc in add)
            )

    def _order(self, df: DataFrame) -> DataFrame:
        first = [c for c in EVENT_FIELDS + [COMMIT_COL, OP] if c in df.columns]
        return df.select(*first, *[c for c in df.columns if c not in first])

    # ------------------------------------------------------------------ reading
    def read(self) -> DataFrame:
        """The live rows, in contract column order."""
        rows, late = self._parts()
        return rows if late is None else self._order(with_changes(rows, late, self._changed(rows, late)))

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        """Rows as the partitions hold them, and the versions and delete markers of commits that are not merged yet."""
        self._settle(self.name)
        self.spark.catalog.refreshTable(self.name)
        rows = self._order(self.spark.table(self.name))
        merged = self._properties().get(MERGED)
        if merged is None or self._newest() <= merged:
            return rows, None
        # Later rows in the partitions come from a merge that broke off.
        rows = rows.filter(F.coalesce(F.col(COMMIT_COL) <= merged, F.lit(True)))
        return rows, self._order(self._placed(self.history().filter(F.col(COMMIT_COL) > merged)))

    def history(self) -> DataFrame:
        """The change history: accepted versions and delete markers, with ``commit_time`` and ``op``."""
        self._settle(self.history_name)
        self.spark.catalog.refreshTable(self.history_name)
        return self._order(self.spark.table(self.history_name))

    def commits(self) -> list[str]:
        """Commit instants recorded in the history, oldest first (catalog metadata only)."""
        return sorted(self._partitions(self._settle(self.history_name)))

    def _newest(self) -> str:
        return max(self.commits(), default="")

    def has_commit(self, commit: str) -> bool:
        return commit in self.commits()

    def content_schema(self) -> T.StructType:
        schema = self.spark.table(self._settle(self.name)).schema
        return T.StructType([schema[c] for c in EVENT_FIELDS if c in schema.fieldNames()])

    # ------------------------------------------------------------------ creating
    @classmethod
    def create(
        cls, spark: SparkSession, name: str, root: str, rows: DataFrame, partition_by: str = PARTITION
    ) -> "EventTable":
        """Write ``rows`` (``commit_time`` and all or some event fields, ``id`` and ``created_at`` among them) as a new table with its history.

        Rows are stored as given - repeats and null keys included - and each is
        recorded in the history as a version written at its own commit.
        """
        table = cls(spark, name, root, partition_by)
        rows = table._order(table._placed(rows))
        data = table._new_folder("data/initial")
        table._write(rows, partition_by, data)
        table._create(name, rows.schema, partition_by, data)
        table._write_history(as_versions(rows.select(*[c for c in EVENT_FIELDS if c in rows.columns], COMMIT_COL)))
        return table

    def _write(self, rows: DataFrame, column: str, folder: str) -> None:
        """Write ``rows`` with one folder per value of ``column``, without moving or sorting them."""
        with open_partitions(self.spark):
            rows.write.option("compression", CODEC).partitionBy(column).parquet(folder)

    def _write_history(self, history: DataFrame) -> None:
        location = self._new_folder("history")
        history = self._order(history)
        self._write(history, COMMIT_COL, location)
        self._create(self.history_name, history.schema, COMMIT_COL, location)
        self.spark.catalog.refreshTable(self.history_name)

    def _evolve(self, target: T.StructType) -> None:
        """Re-declare both catalog tables with a wider schema; stored files are not rewritten."""
        for name, part, extra in (
            (self._settle(self.history_name), COMMIT_COL, [T.StructField(OP, T.StringType()), T.StructField(COMMIT_COL, T.StringType())]),
            (self._settle(self.name), self.partition_by, [T.StructField(COMMIT_COL, T.StringType())]),
        ):
            old = self.spark.table(name).schema
            fields = [f for f in target.fields] + [f for f in extra if f.name not in target.fieldNames()]
            schema = T.StructType([f if f.name != part else old[part] for f in fields])
            if part not in schema.fieldNames():
                schema = T.StructType(schema.fields + [old[part]])
            if {f.name: f.dataType for f in schema} == {f.name: f.dataType for f in old}:
                continue
            locations = {v: self._location(name, part, v) for v in self._partitions(name)}
            kept = {key: value for key, value in self._properties(name).items() if key.startswith("tidewater.") and key != COMPLETE}
            root_location = [r[1] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r[0] == "Location"][0]
            self._create(name, schema, part, root_location, locations, kept)
            self.spark.catalog.refreshTable(name)

    # ------------------------------------------------------------------ commits
    def _commit(self, rows: DataFrame, affected: list[str | None], history: DataFrame, commit: str) -> None:
        """Replace the ``affected`` partitions with ``rows``, then register ``history`` under ``commit``."""
        location = self._write_changes(history, commit)
        if affected:
            self._replace(rows.filter(self._within(affected)), affected, f"data/{commit}")
        self._register(commit, location)

    def _write_changes(self, history: DataFrame, commit: str) -> str:
        """Write what ``commit`` changes as a partition of the history; returns its folder."""
        location = f"{self._new_folder('history')}/{COMMIT_COL}={commit}"
        hist_cols = [f.name for f in self.spark.table(self.history_name).schema.fields if f.name != COMMIT_COL]
        history = history.withColumn(OP, F.coalesce(F.col(OP), F.lit(UPSERT))) if OP in history.columns else history.withColumn(OP, F.lit(UPSERT))
        conform(history, T.StructType([self.spark.table(self.history_name).schema[c] for c in hist_cols])).write.option("compression", CODEC).parquet(location)
        return location

    def _register(self, commit: str, location: str) -> None:
        """Enter ``commit`` into the history."""
        self._repoint(self.history_name, COMMIT_COL, {commit: location})
        self.spark.catalog.refreshTable(self.history_name)

    def _within(self, values: list[str | None]) -> Column:
        """Whether a row lies in one of these partitions."""
        part = F.col(self.partition_by)
        chosen = part.isin([v for v in values if v is not None])
        return chosen | part.isNull() if None in values else chosen

    def _replace(self, rows: DataFrame, affected: list[str | None], folder: str) -> None:
        """Write ``rows`` and point the ``affected`` partitions at them; those without a row are dropped."""
        data = self._new_folder(folder)
        out = rows.select(*[f.name for f in self.spark.table(self.name).schema.fields])
        self._write(out, self.partition_by, data)
        present = {r[0] for r in self.spark.read.schema(out.schema).parquet(data).select(self.partition_by).distinct().collect()}
        self._repoint(self.name, self.partition_by, {
            value: (f"{data}/{self.partition_by}={_folder(value)}" if value in present else None) for value in affected
        })
        self.spark.catalog.refreshTable(self.name)

    def rewrite(self, rows: DataFrame, folder: str) -> None:
        """Store the live rows anew as laid out in ``rows``, which must hold them all."""
        self.publish()
        self._replace(rows, self._partitions(self.name), folder)

    def publish(self) -> None:
        """Merge the commits that are in the history alone into the partitions that they change."""
        rows, late = self._parts()
        if late is not None:
            changed = self._changed(rows, late)
            touched = changed.within(rows.select(self.key, self.partition_by)).select(self.partition_by)
            affected = [r[0] for r in touched.union(late.filter(F.col(OP) == UPSERT).select(self.partition_by)).distinct().collect()]
            if affected:
                self._replace(with_changes(rows, late, changed).filter(self._within(affected)), affected, "data/merged")
            if self._properties().get(SINGLE_KEYS) == "merge":
                self._set_property(SINGLE_KEYS, "true")
        self._all_merged()

    def _changed(self, rows: DataFrame, late: DataFrame) -> KeySet:
        """Keys whose live row in the partitions may not be the right one."""
        keys = late.select(self.key)
        if self._properties().get(SINGLE_KEYS) == "merge":
            keys = keys.union(repeated_keys(rows, self.key))
        return KeySet(keys, self.key)

    def _all_merged(self) -> None:
        if MERGED in self._properties():
            self._alter(f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ({_lit(MERGED)})")

    def _log(self, history: DataFrame, commit: str) -> None:
        """Register ``history`` under ``commit``, later than all others, and leave the partitions for `publish`."""
        location = self._write_changes(history, commit)
        if MERGED not in self._properties():
            self._set_property(MERGED, self._newest())
        self._register(commit, location)

    def _accepted(self, incoming: DataFrame, keys: KeySet) -> DataFrame:
        """The rows of a later commit, one for each key, that are no older than the live version of their key."""
        rows, late = self._parts()
        compared = [self.key, ORDERING, COMMIT_COL, OP]
        versions = as_versions(rows).select(compared)
        versions = keys.within(versions if late is None else versions.unionByName(late.select(compared)))
        known = live_versions(versions, self.key).select(F.col(self.key).alias("_known"), F.col(ORDERING).alias("_at"))
        newer = F.col("_at").isNull() | F.coalesce(F.col(ORDERING) >= F.col("_at"), F.lit(False))
        return incoming.join(known, F.col(self.key) == F.col("_known"), "left").filter(newer).drop("_known", "_at")

    def upsert(self, batch: DataFrame, commit: str, publish: bool = True) -> bool:
        """Apply one batch as keyed upserts under ``commit``; False when that commit was already applied.

        Every key's winning version among stored and incoming rows is kept; the
        history records the incoming versions that won.  Only stored rows with a
        key of the batch are ranked (the first upsert also settles keys stored
        twice).  Only partitions that gain or lose a row are rewritten, the old
        and the new one of a moved key included, and their other rows are copied.
        Without ``publish`` the partitions are left for a later `publish`, unless
        ``commit`` is not the newest.
        """
        if self.has_commit(commit):
            return False
        publish = publish or commit < self._newest()
        if publish:
            self.publish()
        target = evolve_schema(self.content_schema(), T.StructType([f for f in batch.schema.fields if f.name in EVENT_FIELDS]))
        self._evolve(target)
        # Rows of this very commit come from a run that broke off; the batch brings them again.
        stored = self._parts()[0].filter(~F.col(COMMIT_COL).eqNullSafe(commit))
        rows = conform(self._placed(batch.withColumn(COMMIT_COL, F.lit(commit))), stored.schema)
        incoming = latest_per_key(rows, [self.key])
        keys = rows.select(self.key)
        single = self._properties().get(SINGLE_KEYS) == "true"
        if not publish:
            if not single:
                self._set_property(SINGLE_KEYS, "merge")
            self._log(self._accepted(incoming, KeySet(keys, self.key)), commit)
            return True
        if not single:
            keys = keys.union(repeated_keys(stored, self.key))
        chosen = KeySet(keys, self.key)
        # Keys alone tell which partitions hold stored versions; only there are whole rows read.
        holding = chosen.within(stored.select(self.key, self.partition_by)).select(self.partition_by).distinct()
        found = self._within([r[0] for r in holding.collect()])
        matched = chosen.within(stored.filter(found))
        both = matched.withColumn("_incoming", F.lit(False)).unionByName(incoming.withColumn("_incoming", F.lit(True)))
        keyed = both.filter(F.col(self.key).isNotNull()).withColumn(TIE, row_hash(both))
        rank = F.row_number().over(Window.partitionBy(self.key).orderBy(*version_order()))
        ranked = keyed.withColumn("_wins", rank == 1).drop(TIE).unionByName(
            both.filter(F.col(self.key).isNull()).withColumn("_wins", F.lit(True))
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = F.col("_incoming") == F.col("_wins")  # a new winner, or a stored row that lost
            affected = [r[0] for r in ranked.filter(changed).select(self.partition_by).distinct().collect()]
            winners = ranked.filter("_wins").drop("_wins")
            others = chosen.outside(stored)
            accepted = winners.filter("_incoming").drop("_incoming")
            self._commit(others.unionByName(winners.drop("_incoming")), affected, accepted, commit)
        finally:
            ranked.unpersist()
        self._set_property(SINGLE_KEYS, "true")
        return True

    def delete(self, keys: DataFrame, commit: str, publish: bool = True) -> bool:
        """Remove every live row whose key is named in ``keys`` (any type) as a delete-only commit.

        Without ``publish`` the partitions are left for a later `publish`, unless ``commit`` is not the newest.
        """
        if self.has_commit(commit):
            return False
        ids = keys.select(self.key).filter(F.col(self.key).isNotNull()).distinct()
        if not publish and commit > self._newest():
            self._log(delete_markers(ids, commit), commit)
            return True
        self.publish()
        current = self.read()
        doomed = KeySet(ids, self.key)
        affected = [r[0] for r in doomed.within(current.select(self.key, self.partition_by)).select(self.partition_by).distinct().collect()]
        survivors = doomed.outside(current)
        self._commit(survivors, affected, delete_markers(ids, commit), commit)
        return True

    def update(self, ids: DataFrame, created_at: str, commit: str) -> bool:
        """Rewrite ``created_at`` of the rows with the given keys as one commit; the row count is kept.

        Rows stay in their partition, so a table kept by day refuses; upsert the new versions there.
        """
        if self.partition_by == EVENT_DATE:
            raise ValueError("an update of created_at would move rows to another day; use upsert")
        if self.has_commit(commit):
            return False
        self.publish()
        current = self.read()
        keys = ids.select(self.key).filter(F.col(self.key).isNotNull()).distinct()
        keys = self._saved(keys, "chosen")  # a choice such as "any row" must not change from use to use
        matched = current.join(keys, self.key, "left_semi").select(current.columns)
        marked = update_rows(matched, keys, created_at, commit, self.key).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            affected = [r[0] for r in marked.filter("_changed").select(self.partition_by).distinct().collect()]
            history = marked.filter("_changed").drop("_changed")
            others = current.join(keys, self.key, "left_anti").select(current.columns)
            self._commit(others.unionByName(marked.drop("_changed")), affected, history, commit)
        finally:
            marked.unpersist()
        return True

    def erase(self, requests: DataFrame, commit: str) -> bool:
        """Erase every row of the requested logins from the live table, the whole history and the files.

        The live rows go by a delete commit.  Then the history is rewritten
        without any version of those logins, so no readable snapshot holds them,
        and the files of this run that still do are deleted.  Each step looks at
        what is left, so an erasure that broke off anywhere can be repeated.
        Raw staged files are not touched.
        """
        self.publish()
        done = self.has_commit(commit)
        versions = erased_rows(self.history(), requests)
        if not done:
            current = self.read()
            doomed = erased_rows(current, requests)
            survivors = erase_logins(current, requests)
            affected = [r[0] for r in doomed.select(self.partition_by).distinct().collect()]
            # From the history, as the live rows may have gone in a run that broke off.
            gone = versions.select(self.key).join(survivors.select(self.key), self.key, "left_anti")
            self._commit(survivors, affected, delete_markers(gone, commit), commit)
        if not done or not versions.isEmpty():
            self._write_history(erase_logins(self.history(), requests))
            self.purge()
            return True
        return False

    def rewrite_history(self, kept: DataFrame) -> None:
        """Replace the history with ``kept`` (for retention); the live table is unchanged."""
        self.publish()
        self._write_history(kept)

    def restore(self, commit: str) -> None:
        """Make the table as it stood right after ``commit`` live again, from the history alone.

        The live table may be intact, half written or gone from the catalog.
        Later commits leave the history last, so a restore that broke off can
        run again, and the undone commits can be applied again.
        """
        if not self.has_commit(commit):
            raise ValueError(f"commit {commit} is not in the history")
        rows = self._order(self._placed(snapshot_as_of(self.history(), commit)))
        if not self.spark.catalog.tableExists(self._settle(self.name)):
            self._create(self.name, rows.schema, self.partition_by, self._new_folder("data/restored"), {})
        wanted = [r[0] for r in rows.select(self.partition_by).distinct().collect()]
        self._replace(rows, list({*wanted, *self._partitions(self.name)}), "data/restored")
        if self._properties().get(COMPACTED_AT, "") > commit:
            self._set_property(COMPACTED_AT, commit)
        self._set_property(SINGLE_KEYS, "true")
        self._all_merged()
        for name in [t.tableName for t in self.spark.sql(f"SHOW TABLES LIKE '{self.name}_*'").collect()]:
            if name != self.history_name:  # records of the undone commits
                self._repoint(name, COMMIT_COL, {later: None for later in self._partitions(name) if later > commit})
        self._repoint(self.history_name, COMMIT_COL, {later: None for later in self.commits() if later > commit})
        self.spark.catalog.refreshTable(self.history_name)

    # ------------------------------------------------------------------ records beside the events
    def _saved(self, rows: DataFrame, what: str) -> DataFrame:
        """The rows as written to a new folder of the table."""
        folder = self._new_folder(what)
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def record(self, kind: str, rows: DataFrame, commit: str) -> None:
        """Keep ``rows`` about a commit in the catalog table ``<name>_<kind>``; a repeated commit replaces its own."""
        name = f"{self.name}_{kind}"
        folder = self._new_folder(kind)
        rows.write.parquet(f"{folder}/{COMMIT_COL}={commit}")
        if not self.spark.catalog.tableExists(self._settle(name)):
            self._create(name, rows.withColumn(COMMIT_COL, F.lit(commit)).schema, COMMIT_COL, folder, {})
        self._repoint(name, COMMIT_COL, {commit: f"{folder}/{COMMIT_COL}={commit}"})

    def records(self, kind: str) -> DataFrame:
        """What `record` keeps under ``kind``, with ``commit_time``."""
        self.spark.catalog.refreshTable(f"{self.name}_{kind}")
        return self.spark.table(f"{self.name}_{kind}")

    def recorded(self, kind: str) -> list[str]:
        """The commits that `record` keeps rows for under ``kind``."""
        name = self._settle(f"{self.name}_{kind}")
        return sorted(self._partitions(name)) if self.spark.catalog.tableExists(name) else []

    # ------------------------------------------------------------------ maintenance
    def retain(self, commits: int = 5) -> None:
        """Drop versions that none of the last ``commits`` commits can see from the history.

        Only the history partitions that lose a version are rewritten.  An older
        commit of which nothing is left is no longer listed.
        """
        self.publish()
        listed = self.commits()
        readable = listed[-commits:]
        history = self.history()
        old = F.col(COMMIT_COL) < readable[0]
        kept = as_versions(snapshot_as_of(history, readable[0])).filter(old).select(history.columns)
        before = dict(map(tuple, history.filter(old).groupBy(COMMIT_COL).count().collect()))
        after = dict(map(tuple, kept.groupBy(COMMIT_COL).count().collect()))
        smaller = [c for c in listed if c < readable[0] and (after.get(c, 0) < before.get(c, 0) or c not in before)]
        if smaller:
            folder = self._new_folder("history")
            self._write(kept.filter(F.col(COMMIT_COL).isin(smaller)), COMMIT_COL, folder)
            self._repoint(self.history_name, COMMIT_COL, {c: f"{folder}/{COMMIT_COL}={c}" if c in after else None for c in smaller})
            self.spark.catalog.refreshTable(self.history_name)

    def purge(self) -> tuple[int, int]:
        """Delete superseded files of the table; returns how many there were and their bytes.

        Only folders that this process has written are looked at, through
        whichever object; what other runs left is named by `superseded`.
        Readers that still use an older state of the table must have finished.
        """
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path
        system = path(self.root).getFileSystem(context._jsc.hadoopConfiguration())
        used = self._used_folders()
        files = size = 0
        for folder in [made for made in self._made if system.exists(path(made))]:
            entries = [e.getPath() for e in system.listStatus(path(folder)) if e.isDirectory()]
            for entry in entries or [path(folder)]:
                if _plain(entry.toString()) not in used:
                    summary = system.getContentSummary(entry)
                    files, size = files + summary.getFileCount(), size + summary.getLength()
                    system.delete(entry, True)
        return files, size

    def _used_folders(self) -> set[str]:
        """Folders with files of the live table, its history or its records."""
        tables = [r.tableName for r in self.spark.sql(f"SHOW TABLES LIKE '{self.name.rsplit('.', 1)[-1]}*'").collect()]
        used: set[str] = set()
        for name in tables:
            self.spark.catalog.refreshTable(name)
            used |= {unquote(_plain(file.rsplit("/", 1)[0])) for file in self.spark.table(name).inputFiles()}
        return used

    def superseded(self) -> DataFrame:
        """Files (``path``, ``length``) under the table's root that no readable state needs, whichever run wrote them."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(self.root)
        used = self.spark.createDataFrame([(folder,) for folder in self._used_folders()], "folder string")
        folder = F.regexp_replace(F.regexp_replace("path", "/[^/]*$", ""), "^[a-z0-9]+:/*", "/")
        return files.select("path", "length", folder.alias("folder")).join(used, "folder", "left_anti").drop("folder")

    def compact(self, target_bytes: int = 120 * 1024 * 1024, every: int = 4) -> bool:
        """Merge small files when ``every`` commits have passed since the last compaction.

        Partitions with more than one file under ``target_bytes`` are rewritten
        into as many files as leave each half as large again as the target, since
        rows are dealt by hash and files differ in size.  Rows and commit times are unchanged; the history and
        older file locations stay readable.
        """
        last = self._properties().get(COMPACTED_AT, "")
        commits = self.commits()
        if len([c for c in commits if c > last]) < every:
            return False
        self.publish()
        live = self.spark.table(self.name)
        files = live.select(self.partition_by, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).distinct()
        sizes = files.groupBy(self.partition_by).agg(
            F.sum("s").alias("bytes"), F.count_if(F.col("s") < target_bytes).alias("small")
        )
        plan = sizes.filter(F.col("small") > 1).select(
            self.partition_by, F.greatest(F.lit(1), F.floor(F.col("bytes") / (1.5 * target_bytes))).cast("int").alias("_files")
        ).collect()
        if plan:
            files_per = {r[0]: r[1] for r in plan}
            buckets = self.spark.createDataFrame(list(files_per.items()), f"`{self.partition_by}` string, _files int")
            buckets = buckets.withColumnRenamed(self.partition_by, "_value")
            rows = live.join(F.broadcast(buckets), live[self.partition_by].eqNullSafe(F.col("_value"))).drop("_value")
            rows = rows.withColumn("_bucket", F.pmod(row_hash(live), F.col("_files")))
            shaped = rows.repartition(sum(files_per.values()), self.partition_by, "_bucket").drop("_files", "_bucket")
            self._replace(shaped, list(files_per), "data/compacted")
        self._set_property(COMPACTED_AT, commits[-1] if commits else "")
        return True
