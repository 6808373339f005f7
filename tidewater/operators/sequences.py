"""Values carried along ordered events, with long sequences split into days.

A window over all events of a key is one task's work, however many the key has.
Here windows cover a key's events of one day, and what earlier days hand over is
one row for each key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, keys: Sequence[str], day: str, order: Sequence[str], value: str) -> DataFrame:
    """Add ``previous_<value>``: ``value`` of the row before, null for a key's first row.

    ``keys`` and ``value`` are never null, and ``day`` ascends with ``order``.
    """
    last = rows.groupBy(*keys, day).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy(day))
    handed = last.select(*keys, day, before.alias("_before"))
    local = F.lag(value).over(Window.partitionBy(*keys, day).orderBy(*order))
    found = rows.withColumn("_local", local).join(handed, [*keys, day])
    return found.withColumn(f"previous_{value}", F.coalesce("_local", "_before")).drop("_local", "_before")


def with_running_count(rows: DataFrame, keys: Sequence[str], day: str, order: Sequence[str], flag: Column, name: str) -> DataFrame:
    """Add ``name``: how many of a key's rows up to this one satisfy ``flag``; rows equal in ``order`` count together."""
    marked = rows.withColumn("_flag", flag.cast("long"))
    days = marked.groupBy(*keys, day).agg(F.sum("_flag").alias("_day"))
    before = F.sum("_day").over(Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1))
    handed = days.select(*keys, day, F.coalesce(before, F.lit(0)).alias("_before"))
    local = F.sum("_flag").over(Window.partitionBy(*keys, day).orderBy(*order))
    return marked.withColumn("_local", local).join(handed, [*keys, day]).withColumn(name, F.col("_local") + F.col("_before")).drop("_flag", "_local", "_before")
