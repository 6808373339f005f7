"""Watch over a staging area: one alert for every hourly file that does not arrive in time.

Each micro-batch of the listing adds, per hour, the first arrival of a file of
sufficient size to a small log.  Minimum and maximum merge these rows, so it
does not matter in which order files are read or whether a batch is repeated.
Alerts go to a second log, which takes an hour only once.  Both logs outlive a
stop of the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import hour_start
from tidewater.sources.archive import MIN_BYTES

WAIT = dt.timedelta(hours=3)
ARRIVALS = "hour_start timestamp, arrived_at timestamp, seen_at timestamp"
ALERTS = "hour_start timestamp, due_at timestamp, status string, arrived_at timestamp"


def hourly_arrivals(files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Per hour, when its first file of at least ``min_bytes`` and its last file of any size arrived."""
    arrived = F.when(F.col("size_bytes") >= min_bytes, F.col("staged_at"))
    hours = files.groupBy(hour_start(F.col("hour_start")).alias("hour_start"))
    return hours.agg(F.min(arrived).alias("arrived_at"), F.max("staged_at").alias("seen_at"))


def overdue_hours(arrivals: DataFrame, wait: dt.timedelta = WAIT) -> DataFrame:
    """Hours without a file of sufficient size ``wait`` after their end: ``late``, ``too_small`` or ``missing``.

    The time is that of the newest arrival.  Watched are all hours since the
    first one that has a file, those without any file included.
    """
    known = arrivals.groupBy("hour_start").agg(F.min("arrived_at").alias("arrived_at"), F.max("seen_at").alias("seen_at"))
    span = known.agg(F.min("hour_start").alias("first"), F.max("seen_at").alias("now"))
    last = F.greatest("first", hour_start(F.col("now")))
    hours = span.select("now", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    due = hours.withColumn("due_at", F.col("hour_start") + F.lit(wait + dt.timedelta(hours=1))).filter("due_at < now")
    status = F.when(F.col("arrived_at").isNotNull(), "late").when(F.col("seen_at").isNotNull(), "too_small").otherwise("missing")
    found = due.join(known, "hour_start", "left").filter("arrived_at IS NULL OR arrived_at > due_at")
    return found.select("hour_start", "due_at", status.alias("status"), "arrived_at")


def watch_arrivals(listing: DataFrame, folder: str, wait: dt.timedelta = WAIT, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Read what is new in a streamed ``listing`` of files and return the hours that were not there in time.

    ``folder`` keeps the progress of the stream and its two logs; the next call
    with it goes on from there.  `raised_alerts` reads the alerts as they were
    raised, when a late file had not arrived yet.
    """
    spark = listing.sparkSession
    arrivals, alerts = f"{folder}/arrivals", f"{folder}/alerts"
    for path, schema in ((arrivals, ARRIVALS), (alerts, ALERTS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)

    def note(files: DataFrame, _: int) -> None:
        # One file for each write, so a stop leaves either all of it or nothing.
        hourly_arrivals(files, min_bytes).coalesce(1).write.mode("append").parquet(arrivals)
        overdue = overdue_hours(spark.read.schema(ARRIVALS).parquet(arrivals), wait)
        new = overdue.join(raised_alerts(spark, folder), "hour_start", "left_anti")
        new.select(overdue.columns).coalesce(1).write.mode("append").parquet(alerts)

    stream = listing.writeStream.foreachBatch(note).option("checkpointLocation", f"{folder}/progress")
    stream.trigger(availableNow=True).start().awaitTermination()
    return overdue_hours(spark.read.schema(ARRIVALS).parquet(arrivals), wait)


def raised_alerts(spark, folder: str) -> DataFrame:
    """The alerts that `watch_arrivals` has raised in ``folder``, one for each hour."""
    return spark.read.schema(ALERTS).parquet(f"{folder}/alerts")
