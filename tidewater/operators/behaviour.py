"""Automated actors, told by when they act instead of by their login."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.actors import is_bot
from tidewater.functions.time import event_time
from tidewater.operators.sequences import with_previous

#: Fewer pauses than this tell nothing about an actor.
MIN_GAPS = 20
#: Regular: the middle half of the pauses differs by at most this share of the median pause.
REGULAR_SPREAD = 0.2
#: Restless: no pause of this many hours within at least this many days, though people sleep.
REST_HOURS, RESTLESS_DAYS = 5, 3


def acting_patterns(events: DataFrame) -> DataFrame:
    """Each actor's pauses between events, and whether they look automated.

    ``regular`` actors pause for nearly the same time again and again, as
    schedules do; ``restless`` ones never stop for a night.  Either makes an
    actor ``automated``.  Events of one instant count once; those without a
    login or a readable time are left out, as are actors with a single event.
    """
    acts = events.select(F.col("actor.login").alias("actor_login"), event_time(F.col("created_at")).alias("time")).dropna().distinct()
    steps = with_previous(acts.withColumn("day", F.to_date("time")), ["actor_login"], "day", ["time"], "time")
    gap = (F.unix_micros("time") - F.unix_micros("previous_time")) / 1e6
    gaps = steps.filter(F.col("previous_time").isNotNull()).withColumn("gap", gap)
    found = gaps.groupBy("actor_login").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("gap").alias("seconds"), (F.max("gap") / 3600).alias("longest_rest_hours"),
        F.percentile_approx("gap", [0.25, 0.5, 0.75], 1000).alias("q"),
    ).withColumn("gap_spread", (F.col("q")[2] - F.col("q")[0]) / F.col("q")[1])
    enough = F.col("gaps") >= MIN_GAPS
    regular = enough & (F.col("gap_spread") <= REGULAR_SPREAD)
    restless = enough & (F.col("seconds") >= RESTLESS_DAYS * 86400) & (F.col("longest_rest_hours") < REST_HOURS)
    return found.select(
        "actor_login", "gaps", F.col("q")[1].alias("median_gap_seconds"), "gap_spread", "longest_rest_hours",
        regular.alias("regular"), restless.alias("restless"), (regular | restless).alias("automated"),
        is_bot(F.col("actor_login")).alias("named_bot"),
    )


def agreement_with_names(patterns: DataFrame) -> DataFrame:
    """One row: which share of the automated actors has a bot's name (``precision``), and how many of those named are found (``recall``)."""
    judged = patterns.filter(F.col("gaps") >= MIN_GAPS)
    both = F.count_if(F.col("automated") & F.col("named_bot"))
    return judged.agg(
        F.try_divide(both, F.count_if("automated")).alias("precision"), F.try_divide(both, F.count_if("named_bot")).alias("recall")
    )
