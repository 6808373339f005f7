"""Storage jobs: partitioned writes, catalog registration, schema evolution and compaction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.time import event_date, event_time, hour_start, utc_value
from tidewater.operators.evolution import evolve_schema, schema_change_report
from tidewater.plans.common import content_schema, stored_table
from tidewater.plans.mutations import upserted_table
from tidewater.schema import BATCH_COMMIT_COL, COMMIT_COL, stored_schema
from tidewater.session import fresh_dir
from tidewater.sources.clustering import FILE_BYTES, cluster, files_opened
from tidewater.sources.dataset import read_table
from tidewater.sources.table import register_table as publish

log = logging.getLogger(__name__)


def write_by_type_to(events: DataFrame, path: str, partition_by: str = "type") -> DataFrame:
    """Write events as Parquet with one folder per ``type`` value; returns the folder read back."""
    events.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    return events.sparkSession.read.schema(events.schema).parquet(path).select(*events.columns)


def write_by_date_to(events: DataFrame, path: str) -> DataFrame:
    """Write events partitioned by the UTC day of ``created_at`` (``yyyy-MM-dd``); null days share one folder."""
    dated = events.withColumn("event_date", event_date(F.col("created_at")))
    dated.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)
    return dated.sparkSession.read.schema(dated.schema).parquet(path).select(*dated.columns)


def write_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Stored events written under ``type=<value>`` folders and read back unchanged."""
    events = read_table(spark, root, "activity")
    back = write_by_type_to(events, fresh_dir(spark, "by-type"))
    return back.select("id", "type", "created_at", COMMIT_COL)


def write_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Stored events written under ``event_date=<yyyy-MM-dd>`` folders and read back."""
    events = read_table(spark, root, "activity")
    back = write_by_date_to(events, fresh_dir(spark, "by-date"))
    return back.select("id", "type", "created_at", "event_date")


def register_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored events by type, publish them to the catalog and count rows per partition through it."""
    events = read_table(spark, root, "activity")
    where = fresh_dir(spark, "registered")
    events.write.partitionBy("type").parquet(where)
    name = "github_events_" + where.rsplit("-", 1)[-1]
    table = publish(spark, name, where, events.schema, "type")
    partitions = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    counted = table.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    listed = spark.createDataFrame([(p,) for p in partitions], "type string")
    return listed.join(counted, "type", "left").select("type", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def compact_files(spark: SparkSession, root: str) -> DataFrame:
    """Compact the stored table's small files (it has passed four commits) and read it back."""
    table = stored_table(spark, root, "compact")
    table.compact()
    return table.read().select("id", "type", "created_at", COMMIT_COL)


def cluster_table(spark: SparkSession, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """The stored table laid out by repository and time, read back; what two sample lookups open is logged."""
    table = stored_table(spark, root, "clustered")
    cluster(table, file_bytes)
    rows = table.read()
    newest = utc_value(rows, F.max(hour_start(event_time(F.col("created_at")))))
    some_repo = rows.agg(F.max("repo.name")).first()[0]
    for lookup in ({"hour": newest}, {"repo_name": some_repo}):
        for part, opened, files in files_opened(table, **lookup).collect():
            log.info("%s: opens %s of %s files of %s", lookup, opened, files, part)
    return rows.select("id", "type", "created_at", COMMIT_COL, F.col("repo.name").alias("repo_name"))


def schema_change_check(spark: SparkSession, root: str) -> DataFrame:
    """Classify every leaf of the incoming batches' schema against the stored table's."""
    stored = read_table(spark, root, "activity").schema
    incoming = read_table(spark, root, "event_batches").schema
    return schema_change_report(spark, stored, incoming)


def evolve_widen_type(spark: SparkSession, root: str) -> DataFrame:
    """Read stored files (32-bit ``payload.number``) and incoming ones (64-bit) under one widened schema.

    The stored files are read with the wider schema directly; nothing is rewritten.
    """
    stored_files = read_table(spark, root, "activity")
    incoming_files = read_table(spark, root, "event_batches")
    target = evolve_schema(content_schema(stored_files), content_schema(incoming_files))
    base = root.rstrip("/")
    stored = spark.read.schema(stored_schema(target)).parquet(f"{base}/activity.parquet")
    wide_batches = T.StructType(target.fields + [T.StructField(BATCH_COMMIT_COL, T.StringType())])
    incoming = spark.read.schema(wide_batches).parquet(f"{base}/event_batches.parquet")
    return _numbers(stored, "stored").unionByName(_numbers(incoming, "incoming"))


def _numbers(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "id", F.col("payload.number").alias("number"))


def evolve_add_field(spark: SparkSession, root: str) -> DataFrame:
    """The upserted table read with the widened schema: ``payload.pull_request.merged`` appears, old rows read null."""
    table = upserted_table(spark, root).read()
    return table.select(
        "id", COMMIT_COL,
        F.col("payload.number").alias("number"),
        F.col("payload.pull_request.merged").alias("merged"),
    )
