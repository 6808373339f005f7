"""A stored table laid out by repository and time, and lookups that open few of its files.

Within a partition, hours are dealt to about as many slices as each slice gets
files, and a slice's rows are ordered by repository.  So one repository lies in
one or two files of each slice, and one hour in the files of one slice.  Which
names and times a file holds is kept beside the table.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import event_time, hour_start, ts_lit
from tidewater.schema import COMMIT_COL, ORDERING
from tidewater.session import fresh_dir
from tidewater.sources.table import EventTable

FILE_BYTES = 120 * 1024 * 1024
RANGES = "file_ranges"
#: A lookup that needs more files than this reads the table without naming them.
MOST_NAMED_FILES = 10_000


def _path() -> Column:
    return F.col("_metadata.file_path")


def _hour() -> Column:
    return hour_start(event_time(F.col(ORDERING)))


def _slices(rows: DataFrame, part: str, files: int) -> DataFrame:
    """The time slice of every partition and hour: slices of a partition hold about equally many rows."""
    hours = rows.groupBy(F.col(part).alias("_part"), _hour().alias("_hour")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("_part")
    before = F.coalesce(F.sum("n").over(whole.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = hours.withColumn("before", before).withColumn("rows", F.sum("n").over(whole)).crossJoin(hours.agg(F.sum("n").alias("all")))
    slices = F.greatest(F.lit(1), F.floor(F.sqrt(files * F.col("rows") / F.col("all"))))
    return shares.select("_part", "_hour", F.floor(F.col("before") * slices / F.col("rows")).alias("_slice"))


def _sliced(rows: DataFrame, slices: DataFrame, part: str) -> DataFrame:
    return rows.withColumn("_h", _hour()).join(slices, F.col(part).eqNullSafe(F.col("_part")) & F.col("_h").eqNullSafe(F.col("_hour")))


def cluster(table: EventTable, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the live rows in the new layout, in files of about ``file_bytes``; no row changes.

    Later commits rewrite the partitions that they change in the usual layout;
    lookups stay right, and clustering again restores the layout.
    """
    part = table.partition_by
    table.read()
    live = table.spark.table(table.name)
    size = live.select(_path().alias("file"), F.col("_metadata.file_size").alias("size")).distinct().agg(F.sum("size")).first()[0]
    if not size:
        return
    files = math.ceil(size / file_bytes)
    where = fresh_dir(table.spark, "slices")
    found = _slices(live, part, files)
    found.write.parquet(where)
    slices = table.spark.read.schema(found.schema).parquet(where)
    order = [part, "_slice", "repo.name", ORDERING]
    shaped = _sliced(live, slices, part).repartitionByRange(files, *order).sortWithinPartitions(*order)
    table.rewrite(shaped, "data/clustered")

    stored = table.spark.table(table.name).select(part, "repo", ORDERING, _path().alias("file"))
    time = event_time(F.col(ORDERING))
    # A file that ends one slice and begins the next gets a row for each.
    ranges = _sliced(stored, slices, part).groupBy(F.col(part).alias("part"), "_slice", "file").agg(
        F.min("repo.name").alias("first_repo"), F.max("repo.name").alias("last_repo"), F.min(time).alias("first_time"), F.max(time).alias("last_time")
    )
    table.record(RANGES, ranges.drop("_slice"), max(table.commits()))


def _ranges(table: EventTable) -> DataFrame:
    return table.records(RANGES).filter(F.col(COMMIT_COL) == max(table.recorded(RANGES)))


def _may_hold(repo_name: str | None, hour: dt.datetime | str | None) -> Column:
    """Whether a file's ranges admit a row of the lookup."""
    found = F.lit(True)
    if repo_name is not None:
        found &= F.lit(repo_name).between(F.col("first_repo"), F.col("last_repo"))
    if hour is not None:
        start = ts_lit(hour)
        found &= (F.col("last_time") >= start) & (F.col("first_time") < start + F.expr("INTERVAL 1 HOUR"))
    return F.coalesce(found, F.lit(False))


def files_opened(table: EventTable, repo_name: str | None = None, hour: dt.datetime | str | None = None) -> DataFrame:
    """Per partition, how many clustered files a lookup opens (``opened``) and how many there are (``files``)."""
    file = F.when(_may_hold(repo_name, hour), F.col("file"))
    return _ranges(table).groupBy("part").agg(F.count_distinct(file).alias("opened"), F.count_distinct("file").alias("files"))


def find_events(table: EventTable, repo_name: str | None = None, hour: dt.datetime | str | None = None) -> DataFrame:
    """All live rows of one repository, one UTC hour (given by its start) or both."""
    columns = table.read().columns
    rows = table.spark.table(table.name)
    wanted = _ranges(table).filter(_may_hold(repo_name, hour)).select("file").distinct()
    named = [r.file for r in wanted.limit(MOST_NAMED_FILES + 1).collect()]
    if len(named) <= MOST_NAMED_FILES:
        layout = _ranges(table).select(F.regexp_extract("file", "/(clustered-[0-9a-f]+)/[^/]+/[^/]+$", 1)).first()[0]
        # Files that later commits wrote have no ranges and are always read.
        rows = rows.filter(_path().isin(named) | ~_path().contains(f"/{layout}/"))
    if repo_name is not None:
        rows = rows.filter(F.col("repo.name") == repo_name)
    return (rows if hour is None else rows.filter(_hour() == ts_lit(hour))).select(columns)
