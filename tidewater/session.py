"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: event hours, days and commit instants are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it so that
    every executor can read them and they survive lost executors.  When the
    setting is absent, a local session gets a fresh scratch folder (as in
    tests); a cluster session must name one.
    """
    sc = spark.sparkContext
    value = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if value:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def open_partitions(spark: SparkSession, files: int = 40) -> Iterator[None]:
    """Writes in this block keep a file open for each of up to ``files`` partitions a task meets.

    Otherwise a task sorts all its rows by partition first, which takes as much
    memory, or disk, as the rows need.
    """
    before = spark.conf.get(WRITERS_CONF)
    spark.conf.set(WRITERS_CONF, str(files))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_CONF, before)
