"""Hours with far fewer or far more events than the same hour of other days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import event_time, hour_start


def _median(values: Column) -> Column:
    """Median of an array of numbers, null if it is empty."""
    ordered, size = F.array_sort(values), F.size(values)
    low, high = (F.get(ordered, F.floor(place).cast("int")) for place in ((size - 1) / 2, size / 2))
    return F.when(size > 0, (low + high) / 2)


def hourly_volume_alerts(events: DataFrame, first_day: dt.date | str, last_day: dt.date | str, factor: float = 2) -> DataFrame:
    """Every hour of the days, its events, what is usual for it, and ``drop``, ``spike`` or ``normal``.

    Usual is the median over the same hour of all other days, so an outage does
    not change what it is measured by.  Hours without events count as zero.
    """
    days = events.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    hours = days.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.timestamp_add("HOUR", h, F.col("day").cast("timestamp")))).alias("hour"))
    counts = events.groupBy(hour_start(event_time(F.col("created_at"))).alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    every = hours.join(counts, "hour", "left").select("hour", F.coalesce("events", F.lit(0).cast("long")).alias("events"))
    # One array for each hour of the day, as long as the range has days.
    same = every.groupBy(F.hour("hour").alias("clock")).agg(F.collect_list(F.struct("hour", "events")).alias("all"))
    each = same.select("all", F.explode("all").alias("one")).select("one.*", "all")
    others = F.transform(F.filter("all", lambda x: x["hour"] != F.col("hour")), lambda x: x["events"])
    judged = each.select("hour", "events", _median(others).alias("usual_events"))
    drop, spike = F.col("events") * factor < F.col("usual_events"), F.col("events") > F.col("usual_events") * factor
    return judged.withColumn("status", F.when(drop, "drop").when(spike, "spike").otherwise("normal"))
